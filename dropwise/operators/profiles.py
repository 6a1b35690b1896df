"""Operational profiles: delays by hub, zip, vendor, lane and lead time; feed and input audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.functions.dates import parse_day_first
from dropwise.functions.joins import look_up
from dropwise.operators import vendors as vendors_sql


def _delay_profile(df: DataFrame, key: str) -> DataFrame:
    late = F.col("delay") > 0
    return (
        df.where(F.col("delay").isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, F.lit(1))).alias("late_lines"),
            F.avg(F.when(late, F.col("delay"))).alias("avg_late_delay"),
        )
        .select(key, "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_share"), "avg_late_delay")
    )


def hub_delay_summary(lines: DataFrame) -> DataFrame:
    """Lines, late lines, late share and mean late delay per last-mile hub (exact text)."""
    return _delay_profile(lines, "hub")


def zip_delay_summary(lines: DataFrame, customers: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """The same profile per customer locality zip; unknown customers fall in the NULL zip.

    ``frequent`` names the customers with the most lines (see ``look_up``).
    """
    with_zip = look_up(lines.select("customer_id", "delay"), customers.select("customer_id", "zip_code"), "customer_id", frequent)
    return _delay_profile(with_zip, "zip_code")


def vendor_scorecard(split: DataFrame, company: DataFrame) -> DataFrame:
    """Per incumbent vendor: lines, late lines and the store/vendor split of lateness."""
    blamed = company.select("awb_number").distinct().withColumn("__company", F.lit(True))
    df = split.join(blamed, "awb_number", "left")
    late = F.col("delay") > 0
    return (
        df.groupBy("orig_vendor_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, F.lit(1))).alias("late_lines"),
            F.count(F.when(late & F.col("__company").isNotNull(), F.lit(1))).alias("company_fault_lines"),
            F.avg(F.when(late, F.col("delay"))).alias("avg_late_delay"),
        )
        .select(
            "orig_vendor_id",
            "lines",
            "late_lines",
            "company_fault_lines",
            (F.col("late_lines") - F.col("company_fault_lines")).alias("vendor_fault_lines"),
            "avg_late_delay",
        )
    )


def vendor_volume_shift(alloc: DataFrame) -> DataFrame:
    """How late lines move between vendors, with delivery cost before and after."""
    return (
        alloc.where(F.col("delay_status").isin(1, 2))
        .groupBy("orig_vendor_id", "new_vendor_id", "delay_status")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_number").alias("orders"),
            F.sum("orig_order_delivery_price").cast("decimal(22,2)").alias("orig_cost"),
            F.sum("new_order_delivery_price").cast("decimal(22,2)").alias("new_cost"),
        )
    )


def lane_offer_coverage(offers: DataFrame) -> DataFrame:
    """Per lane: offers, vendors, rated vendors, cheapest price and shortest lead time."""
    return offers.groupBy("weight_bucket", "distance_category").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("vendor_id").alias("vendors"),
        F.count_distinct(F.when(F.col("vendor_rating").isNotNull(), F.col("vendor_id"))).alias("rated_vendors"),
        F.min("price_per_delivery").alias("min_price"),
        F.min("lead_time").alias("min_lead_time"),
    )


def lane_volume_matrix(baseline: DataFrame) -> DataFrame:
    """Lines, orders and late lines per lane, lines outside every lane included."""
    return baseline.groupBy("weight_bucket", "distance_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.when(F.col("delay") > 0, F.lit(1))).alias("late_lines"),
    )


def lead_time_reliability(timed: DataFrame) -> DataFrame:
    """Per promised lead time: actual lead time and how often the promise was kept."""
    return (
        timed.where(F.col("promised_lead_time").isNotNull() & F.col("actual_lead_time").isNotNull())
        .groupBy("promised_lead_time")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("actual_lead_time").alias("avg_actual_lead_time"),
            F.avg((F.col("actual_lead_time") <= F.col("promised_lead_time")).cast("double")).alias("kept_share"),
        )
    )


def feed_correction_audit(feed: DataFrame) -> DataFrame:
    """AWBs re-sent with changed content: versions, first and last time and delay."""
    distinct_rows = feed.distinct()
    return (
        distinct_rows.groupBy("awb_number")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("recorded_at").alias("first_recorded_at"),
            F.max("recorded_at").alias("last_recorded_at"),
            F.min_by("delay", "recorded_at").alias("first_delay"),
            F.max_by("delay", "recorded_at").alias("last_delay"),
        )
        .where(F.col("versions") >= 2)
    )


def feed_lateness_profile(feed: DataFrame) -> DataFrame:
    """Days from out-for-delivery to the feed's recording, with the share of rows per value."""
    out_day = parse_day_first("out_for_delivery_date")
    days = feed.select(F.datediff(F.to_date("recorded_at"), out_day).alias("lateness_days")).where(
        F.col("lateness_days").isNotNull()
    )
    counts = days.groupBy("lateness_days").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "lateness_days", "rows", (F.col("rows") / F.col("__total")).alias("share")
    )


def order_delay_consistency(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders whose header delay disagrees with their largest line delay."""
    per_order = lines.groupBy("order_number").agg(
        F.max("delay").alias("max_line_delay"), F.count(F.lit(1)).alias("lines")
    )
    heads = headers.select("order_number", F.col("delay").alias("header_delay"))
    joined = per_order.join(heads, "order_number")
    differs = ~F.col("header_delay").eqNullSafe(F.col("max_line_delay"))
    return joined.where(differs).select("order_number", "header_delay", "max_line_delay", "lines")


def input_integrity_report(
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    distances: DataFrame,
    fleet: DataFrame,
    rate_card: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Violations per (table, rule) before an allocation run; zero counts included."""
    orders = headers.select("order_number").distinct()
    cust_keys = customers.select("customer_id", "hub_code", "zip_code")
    skus = products.select("sku_code").distinct()
    drivers = fleet.select("driver_id").distinct()
    dist = distances.select("hub_code", "zip_code").distinct()

    flagged = (
        lines.select("order_number", "customer_id", "sku_code", "driver_id")
        .join(orders.withColumn("__o", F.lit(1)), "order_number", "left")
        .join(cust_keys.withColumn("__c", F.lit(1)), "customer_id", "left")
        .join(skus.withColumn("__s", F.lit(1)), "sku_code", "left")
        .join(drivers.withColumn("__d", F.lit(1)), "driver_id", "left")
        .join(dist.withColumn("__z", F.lit(1)), ["hub_code", "zip_code"], "left")
    )
    ship = flagged.agg(
        F.count(F.when(F.col("__o").isNull(), 1)).alias("unknown_order"),
        F.count(F.when(F.col("__c").isNull(), 1)).alias("unknown_customer"),
        F.count(F.when(F.col("sku_code").isNotNull() & F.col("__s").isNull(), 1)).alias("unknown_sku"),
        F.count(F.when(F.col("driver_id").isNotNull() & F.col("__d").isNull(), 1)).alias("unknown_driver"),
        F.count(F.when(F.col("__z").isNull(), 1)).alias("no_distance"),
    )
    prod = products.agg(
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_price"),
        F.count(F.when(F.col("volume").isNull() | (F.col("volume") <= 0), 1)).alias("bad_volume"),
    )
    rated = F.col("vendor_id").isin(*settings.rated_vendors)
    fl = fleet.agg(
        F.count(F.when(F.col("vendor_id").isNull() | ~rated, 1)).alias("unrated_vendor"),
        F.count(F.when(F.col("capacity").isNull(), 1)).alias("null_capacity"),
    )
    cu = customers.agg(
        F.count(F.when(F.col("zip_code").isNull() | ~F.col("zip_code").rlike(r"^[0-9]{6}$"), 1)).alias("bad_zip")
    )
    rc = rate_card.agg(F.count(F.when(F.col("price_per_delivery").isNull(), 1)).alias("null_price"))

    def unpivot(df: DataFrame, table: str) -> DataFrame:
        stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in df.columns)
        return df.selectExpr(f"stack({len(df.columns)}, {stack}) AS (rule, violations)").select(
            F.lit(table).alias("table_name"), "rule", "violations"
        )

    parts = [unpivot(ship, "shipments"), unpivot(prod, "products"), unpivot(fl, "fleet"), unpivot(cu, "customers"), unpivot(rc, "rate_card")]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) of the profiles, written from the definitions above.
def _profile_sql(source: str, key: str) -> str:
    return (
        f"SELECT {key}, count(*) AS lines, count(CASE WHEN delay > 0 THEN 1 END) AS late_lines, "
        f"count(CASE WHEN delay > 0 THEN 1 END) / count(*) AS late_share, avg(CASE WHEN delay > 0 THEN delay END) AS avg_late_delay "
        f"FROM {source} WHERE delay IS NOT NULL GROUP BY {key}"
    )


HUB_DELAY_SUMMARY_SQL = f"WITH {vendors_sql.VENDOR_CTES} {_profile_sql('current_lines', 'hub')}"
ZIP_DELAY_SUMMARY_SQL = (
    f"WITH {vendors_sql.VENDOR_CTES}, z AS (SELECT l.delay, c.zip_code FROM current_lines l "
    f"LEFT JOIN customers c ON l.customer_id = c.customer_id) {_profile_sql('z', 'zip_code')}"
)
LANE_VOLUME_MATRIX_SQL = (
    f"WITH {vendors_sql.VENDOR_CTES} SELECT weight_bucket, distance_category, count(*) AS lines, "
    "count(DISTINCT order_number) AS orders, count(CASE WHEN delay > 0 THEN 1 END) AS late_lines FROM base GROUP BY ALL"
)
LANE_OFFER_COVERAGE_SQL = (
    f"WITH {vendors_sql.VENDOR_CTES} SELECT weight_bucket, distance_category, count(*) AS offers, count(DISTINCT vendor_id) AS vendors, "
    "count(DISTINCT CASE WHEN vendor_rating IS NOT NULL THEN vendor_id END) AS rated_vendors, "
    "min(price_per_delivery) AS min_price, min(lead_time) AS min_lead_time FROM offers GROUP BY ALL"
)
LEAD_TIME_RELIABILITY_SQL = (
    f"WITH {vendors_sql.VENDOR_CTES} SELECT promised_lead_time, count(*) AS lines, avg(actual_lead_time) AS avg_actual_lead_time, "
    "avg(CASE WHEN actual_lead_time <= promised_lead_time THEN 1.0 ELSE 0.0 END) AS kept_share FROM timed "
    "WHERE promised_lead_time IS NOT NULL AND actual_lead_time IS NOT NULL GROUP BY promised_lead_time"
)
VENDOR_SCORECARD_SQL = f"""WITH {vendors_sql.VENDOR_CTES}
SELECT orig_vendor_id, count(*) AS lines, count(CASE WHEN delay > 0 THEN 1 END) AS late_lines,
       count(CASE WHEN delay > 0 AND awb_number IN (SELECT awb_number FROM comp) THEN 1 END) AS company_fault_lines,
       count(CASE WHEN delay > 0 THEN 1 END) - count(CASE WHEN delay > 0 AND awb_number IN (SELECT awb_number FROM comp) THEN 1 END) AS vendor_fault_lines,
       avg(CASE WHEN delay > 0 THEN delay END) AS avg_late_delay
FROM split GROUP BY orig_vendor_id"""
VENDOR_VOLUME_SHIFT_SQL = f"""WITH {vendors_sql.VENDOR_CTES}
SELECT orig_vendor_id, new_vendor_id, delay_status, count(*) AS lines, count(DISTINCT order_number) AS orders,
       CAST(sum(orig_order_delivery_price) AS DECIMAL(22,2)) AS orig_cost, CAST(sum(new_order_delivery_price) AS DECIMAL(22,2)) AS new_cost
FROM alloc WHERE delay_status IN (1, 2) GROUP BY ALL"""
FEED_CORRECTION_AUDIT_SQL = """SELECT awb_number, count(*) AS versions, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
       arg_min_null(delay, recorded_at) AS first_delay, arg_max_null(delay, recorded_at) AS last_delay
FROM (SELECT DISTINCT * FROM shipments) GROUP BY awb_number HAVING count(*) >= 2"""
ORDER_DELAY_CONSISTENCY_SQL = f"""WITH {vendors_sql.VENDOR_CTES}
SELECT l.order_number, h.delay AS header_delay, max(l.delay) AS max_line_delay, count(*) AS lines
FROM current_lines l JOIN (SELECT DISTINCT order_number, delay FROM order_headers) h ON l.order_number = h.order_number
GROUP BY l.order_number, h.delay HAVING h.delay IS DISTINCT FROM max(l.delay)"""
