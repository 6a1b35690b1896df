"""Driver allocation for reallocated late orders.

Late orders are rolled up per order, sequenced per (day, vendor) by hub and
volume, and matched to the vendor's drivers by comparing the day's running
volume with the fleet's running capacity (best-rated drivers first). In every
hub after the day's first, the hub's rank-1 orders are handed to its rank-2
driver. The matching compares running totals; it is not bin packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.joins import look_up, null_safe_join
from dropwise.functions.running import Keep, previous_row, running_sum, sum_or_null
from dropwise.operators import vendors as vendors_sql

ROLLUP_MAX = ("net_volume", "hub", "order_placed_date", "customer_id", "new_vendor_id", "weight_bucket", "distance_category", "zip_code")
#: What matching drivers reads of an order.
LOAD_COLUMNS = ("order_number", "new_vendor_id", "hub", "order_placed_date", "net_volume")
MATCH_COLUMNS = (
    "order_number",
    "new_vendor_id",
    "hub",
    "order_placed_date",
    "net_volume",
    "driver_id",
    "hub_cum_volume",
    "day_cum_volume",
    "cumul_capacity",
    "lag_hub",
    "hub_index",
)
HANDOFF_COLUMNS = (*MATCH_COLUMNS, "hub_driver_rank", "new_driver_id")
#: Drivers whose ids share this many first characters are summed together.
RANGE_CHARS = 10
DAY_VENDOR = ("order_placed_date", "new_vendor_id")
DAY_VENDOR_HUB = ("order_placed_date", "new_vendor_id", "hub")


def delayed_order_rollup(alloc: DataFrame, customers: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """One row per reallocated late order; every column is its own maximum.

    Lines are first reduced per (order, customer) so the customer join touches
    orders, not lines; the maxima compose, so the result is unchanged. ``frequent``
    names the customers with the most rows (see ``look_up``).
    """
    late = alloc.where(F.col("delay_status") != 0)
    per_customer = late.groupBy("order_number", "customer_id").agg(
        *[F.max(c).alias(c) for c in ROLLUP_MAX if c not in ("customer_id", "zip_code")]
    )
    with_zip = look_up(per_customer, customers.select("customer_id", "zip_code"), "customer_id", frequent)
    return with_zip.groupBy("order_number").agg(*[F.max(c).alias(c) for c in ROLLUP_MAX])


def order_load_sequence(rollup: DataFrame, keep: Keep = lambda df, name: df) -> DataFrame:
    """Running volumes within each hub and across the day's hubs, per (day, vendor).

    The day's running volume is the hub's running volume plus the totals of the
    hubs before it, taken from a small per-hub table. The hub's running volume is
    summed over sub-ranges of volume, so even one very busy hub is spread over
    many tasks. ``keep`` stores their bounds and the small tables, so that all branches share them.
    """
    seq = running_sum(
        rollup,
        list(DAY_VENDOR_HUB),
        "net_volume",
        [F.col(c).asc_nulls_first() for c in ("order_number", "customer_id") if c in rollup.columns],
        "__run",
        "__first",
        keep=keep,
    )
    hubs = rollup.groupBy(*DAY_VENDOR_HUB).agg(F.sum("net_volume").alias("__hub_total"))
    hub_order = Window.partitionBy(*DAY_VENDOR).orderBy(F.col("hub").asc_nulls_first())
    hubs = hubs.select(
        *DAY_VENDOR_HUB,
        F.sum("__hub_total").over(hub_order.rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
        F.expr("lag(hub, 1, hub)").over(hub_order).alias("__prev_hub"),
        F.dense_rank().over(hub_order).alias("hub_index"),
    )
    out = null_safe_join(seq, keep(hubs, "hub-offsets"), list(DAY_VENDOR_HUB), "left")
    day_cum = sum_or_null(F.col("__offset"), F.col("__run"))
    return out.select(
        *rollup.columns,
        F.round(F.col("__run"), 2).cast("decimal(22,2)").alias("hub_cum_volume"),
        F.round(day_cum, 2).cast("decimal(22,2)").alias("day_cum_volume"),
        F.when(F.col("__first"), F.col("__prev_hub")).otherwise(F.col("hub")).alias("lag_hub"),
        F.col("hub_index").cast("int").alias("hub_index"),
    )


def fleet_capacity_ladder(prepared_fleet: DataFrame) -> DataFrame:
    """Running capacity per vendor, best rating first then driver id; repeats share a value.

    Drivers of one rating whose ids start alike are neighbours in that order. Each such range is summed on its own and
    shifted by the totals of the ranges before it, so no task sorts a whole vendor.
    """
    part = ["vendor_id", "driver_rating", "__range"]
    ranged = prepared_fleet.select("vendor_id", "driver_id", "driver_rating", "capacity", F.left("driver_id", F.lit(RANGE_CHARS)).alias("__range"))
    before = Window.partitionBy("vendor_id").orderBy(F.col("driver_rating").desc(), F.col("__range").asc())
    offsets = ranged.groupBy(*part).agg(F.sum("capacity").alias("__total")).select(
        *part, F.sum("__total").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("__offset")
    )
    within = ranged.withColumn("__run", F.sum("capacity").over(Window.partitionBy(*part).orderBy("driver_id")))
    total = sum_or_null(F.col("__offset"), F.col("__run"))
    return null_safe_join(within, offsets, part, "left").select(
        "vendor_id", "driver_id", "driver_rating", "capacity", total.cast("decimal(22,4)").alias("cumul_capacity")
    )


def _ladder_intervals(ladder: DataFrame) -> DataFrame:
    """Per vendor, each distinct running capacity with its best driver and the interval it covers.

    A running volume v is covered by the smallest capacity c >= v, i.e. by the
    interval (previous c, c]; the first interval is open below.
    """
    points = (
        ladder.where(F.col("vendor_id").isNotNull() & F.col("cumul_capacity").isNotNull())
        .groupBy("vendor_id", "cumul_capacity")
        .agg(F.min(F.struct(-F.col("driver_rating"), F.col("driver_id"))).alias("__best"))
        .select("vendor_id", "cumul_capacity", F.col("__best.driver_id").alias("driver_id"))
    )
    w = Window.partitionBy("vendor_id").orderBy("cumul_capacity")
    return points.withColumn("__lo", F.lag("cumul_capacity").over(w))


def _bucket(value, low, width):
    return F.floor((value.cast("double") - low) / width).cast("long")


def match_drivers(seq: DataFrame, ladder: DataFrame, volume_col: str) -> DataFrame:
    """Interval join of each order's running volume onto its vendor's capacity ladder.

    Intervals and orders share an equi-join key (vendor, bucket), where buckets cut
    each vendor's capacity range into about as many pieces as it has intervals;
    an interval is listed in every bucket it overlaps. Each order matches at most
    one interval, so no ranking over candidate pairs is needed, and no side has to
    fit in memory.
    """
    iv = _ladder_intervals(ladder)
    stats = iv.groupBy("vendor_id").agg(
        F.min("cumul_capacity").cast("double").alias("__min"),
        F.max("cumul_capacity").cast("double").alias("__max"),
        F.count(F.lit(1)).alias("__n"),
    )
    stats = stats.withColumn(
        "__w", F.when(F.col("__max") > F.col("__min"), (F.col("__max") - F.col("__min")) / F.col("__n")).otherwise(F.lit(1.0))
    ).withColumn("__last", _bucket(F.col("__max"), F.col("__min"), F.col("__w")))
    spans = iv.join(stats, "vendor_id").select(
        F.col("vendor_id").alias("__vendor"),
        "cumul_capacity",
        "driver_id",
        "__lo",
        F.explode(
            F.sequence(
                F.coalesce(_bucket(F.col("__lo"), F.col("__min"), F.col("__w")), F.lit(0).cast("long")),
                _bucket(F.col("cumul_capacity"), F.col("__min"), F.col("__w")),
            )
        ).alias("__bkt"),
    )
    v = F.col(volume_col)
    keyed = seq.join(stats.withColumnRenamed("vendor_id", "new_vendor_id"), "new_vendor_id", "left").withColumn(
        "__bkt", F.least(F.greatest(_bucket(v, F.col("__min"), F.col("__w")), F.lit(0).cast("long")), F.col("__last"))
    )
    cond = (
        (keyed["new_vendor_id"] == spans["__vendor"])
        & (keyed["__bkt"] == spans["__bkt"])
        & (spans["__lo"].isNull() | (v > spans["__lo"]))
        & (v <= spans["cumul_capacity"])
    )
    matched = keyed.join(spans, cond, "left")
    return matched.select(*MATCH_COLUMNS)


def driver_match(seq: DataFrame, ladder: DataFrame) -> DataFrame:
    """First driver whose running fleet capacity covers the day's running volume."""
    return match_drivers(seq, ladder, "day_cum_volume")


def driver_match_per_hub(seq: DataFrame, ladder: DataFrame) -> DataFrame:
    """As ``driver_match`` but every hub starts again from the best driver."""
    return match_drivers(seq, ladder, "hub_cum_volume")


def driver_hub_rank(matched: DataFrame) -> DataFrame:
    """Dense rank of the matched capacity within (day, vendor, hub), NULL first.

    Ranked on the distinct (day, vendor, hub, capacity) values, which number about
    the drivers used, then joined back.
    """
    keys = list(DAY_VENDOR_HUB) + ["cumul_capacity"]
    distinct = matched.select(*keys).distinct()
    w = Window.partitionBy(*DAY_VENDOR_HUB).orderBy(F.col("cumul_capacity").asc_nulls_first())
    ranks = distinct.withColumn("hub_driver_rank", F.dense_rank().over(w).cast("int"))
    return null_safe_join(matched, ranks, keys, "left").select(*MATCH_COLUMNS, "hub_driver_rank")


def driver_hub_handoff(ranked: DataFrame, keep: Keep = lambda df, name: df) -> DataFrame:
    """Hubs after the day's first hand their rank-1 orders to their rank-2 driver. ``keep`` stores the hubs' rank-2 drivers."""
    second = (
        ranked.where(F.col("hub_driver_rank") == 2)
        .groupBy(*DAY_VENDOR_HUB)
        .agg(F.max("driver_id").alias("__second"))
    )
    out = ranked.join(keep(second, "second-drivers"), list(DAY_VENDOR_HUB), "left")
    new = F.when(
        (F.col("hub_index") > 1) & (F.col("hub_driver_rank") == 1), F.coalesce(F.col("__second"), F.col("driver_id"))
    ).otherwise(F.col("driver_id"))
    return out.select(*ranked.columns, new.alias("new_driver_id"))


def final_allocation(alloc: DataFrame, handoff: DataFrame) -> DataFrame:
    """Late lines take their order's new driver; on-time lines keep their own, and so are neither joined nor shuffled."""
    drivers = handoff.select("order_number", "new_driver_id")
    late = F.coalesce(F.col("delay_status") != 0, F.lit(False))
    on_time = alloc.where(~late).withColumn("new_driver_id", F.col("orig_driver_id"))
    return on_time.unionByName(alloc.where(late).join(drivers, "order_number", "left").select(*on_time.columns))


def driver_change_markers(matched: DataFrame, keep: Keep = lambda df, name: df) -> DataFrame:
    """Previous capacity along the day's sequence, and the running volume where the driver changes.

    The day's sequence runs by hub, then running volume, then order. The previous
    row is looked up per hub and volume sub-range, so no (day, vendor) sorts in one task.
    """
    prev = previous_row(
        matched, list(DAY_VENDOR), "hub", "day_cum_volume", "order_number", ["driver_id", "cumul_capacity"], keep=keep
    )
    changed = F.col("prev_driver_id").isNotNull() & F.col("driver_id").isNotNull() & (F.col("prev_driver_id") != F.col("driver_id"))
    return prev.select(
        *matched.columns,
        "prev_cumul_capacity",
        F.when(changed, F.col("day_cum_volume").cast("decimal(22,4)")).otherwise(F.col("cumul_capacity")).alias("adjusted_capacity"),
    )


def drivers_per_hub_day(handoff: DataFrame) -> DataFrame:
    """Distinct matched drivers (before hand-off) per vendor, hub and day."""
    return handoff.groupBy("new_vendor_id", "hub", "order_placed_date").agg(
        F.count_distinct("driver_id").alias("driver_count")
    )


def driver_manifest(handoff: DataFrame, vendor: str, day, hub: str | None = None, driver: str | None = None) -> DataFrame:
    """One vendor's assignments for one day, optionally one hub or one new driver."""
    cond = (F.col("new_vendor_id") == vendor) & (F.col("order_placed_date") == F.lit(day).cast("date"))
    if hub is not None:
        cond = cond & (F.col("hub") == hub)
    if driver is not None:
        cond = cond & (F.col("new_driver_id") == driver)
    return handoff.where(cond)


def allocation_reconciliation(alloc: DataFrame, handoff: DataFrame) -> DataFrame:
    """Distinct late orders against driver-allocation rows; the two should agree."""
    late = alloc.where(F.col("delay_status") != 0).select("order_number", F.lit(False).alias("__allocated"))
    rows = handoff.select(F.lit(None).cast(late.schema["order_number"].dataType).alias("order_number"), F.lit(True).alias("__allocated"))
    both = late.unionByName(rows)
    return both.agg(
        F.count_distinct(F.when(~F.col("__allocated"), F.col("order_number"))).alias("late_orders"),
        F.count(F.when(F.col("__allocated"), F.lit(1))).alias("allocated_rows"),
    )


def driver_load_report(handoff: DataFrame, prepared_fleet: DataFrame) -> DataFrame:
    """Orders and volume per new driver and day against the driver's prepared capacity."""
    loads = (
        handoff.where(F.col("new_driver_id").isNotNull())
        .groupBy("order_placed_date", "new_vendor_id", "new_driver_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_volume").cast("decimal(22,2)").alias("assigned_volume"))
    )
    caps = prepared_fleet.groupBy(F.col("driver_id").alias("new_driver_id")).agg(F.max("capacity").alias("capacity"))
    out = loads.join(caps, "new_driver_id", "left")
    return out.select(
        "order_placed_date",
        "new_vendor_id",
        "new_driver_id",
        "orders",
        "assigned_volume",
        "capacity",
        (F.col("assigned_volume") > F.col("capacity")).alias("over_capacity"),
    )


# Reference SQL (DuckDB) of driver loading. It matches drivers by scanning every
# candidate, an independent check of the interval join above.
DRIVER_CTES = f"""{vendors_sql.VENDOR_CTES},
roll AS (SELECT order_number, max(net_volume) AS net_volume, max(hub) AS hub, max(order_placed_date) AS order_placed_date,
                max(a.customer_id) AS customer_id, max(new_vendor_id) AS new_vendor_id, max(weight_bucket) AS weight_bucket,
                max(distance_category) AS distance_category, max(c.zip_code) AS zip_code
         FROM alloc a LEFT JOIN customers c ON a.customer_id = c.customer_id
         WHERE delay_status <> 0 GROUP BY order_number),
seq AS (SELECT *,
          CAST(round(sum(net_volume) OVER (PARTITION BY order_placed_date, new_vendor_id, hub
               ORDER BY net_volume ASC NULLS FIRST, order_number, customer_id), 2) AS DECIMAL(22,2)) AS hub_cum_volume,
          CAST(round(sum(net_volume) OVER (PARTITION BY order_placed_date, new_vendor_id
               ORDER BY hub ASC NULLS FIRST, net_volume ASC NULLS FIRST, order_number, customer_id), 2) AS DECIMAL(22,2)) AS day_cum_volume,
          lag(hub, 1, hub) OVER (PARTITION BY order_placed_date, new_vendor_id
               ORDER BY hub ASC NULLS FIRST, net_volume ASC NULLS FIRST, order_number, customer_id) AS lag_hub,
          CAST(dense_rank() OVER (PARTITION BY order_placed_date, new_vendor_id ORDER BY hub ASC NULLS FIRST) AS INT) AS hub_index
        FROM roll),
fleet_p AS (SELECT vendor_id, driver_id, CAST(round(capacity / 3, 4) AS DECIMAL(12,4)) AS capacity,
                   CAST(4 + ('0x' || substr(md5('40:' || driver_id), 1, 8))::UBIGINT % 7 AS INT) AS driver_rating FROM fleet),
ladder AS (SELECT vendor_id, driver_id, driver_rating, capacity,
                  CAST(sum(capacity) OVER (PARTITION BY vendor_id ORDER BY driver_rating DESC, driver_id ASC) AS DECIMAL(22,4)) AS cumul_capacity
           FROM fleet_p),
matched AS (SELECT order_number, new_vendor_id, hub, order_placed_date, net_volume, driver_id, hub_cum_volume, day_cum_volume,
                   cumul_capacity, lag_hub, hub_index FROM (
              SELECT s.*, l.driver_id, l.cumul_capacity,
                     row_number() OVER (PARTITION BY s.order_number ORDER BY l.cumul_capacity ASC NULLS LAST,
                                        l.driver_rating DESC, l.driver_id) AS rn
              FROM seq s LEFT JOIN ladder l ON s.new_vendor_id = l.vendor_id AND s.day_cum_volume <= l.cumul_capacity)
            WHERE rn = 1),
ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY order_placed_date, new_vendor_id, hub
                                           ORDER BY cumul_capacity ASC NULLS FIRST) AS INT) AS hub_driver_rank FROM matched),
handoff AS (SELECT r.*, CASE WHEN r.hub_index > 1 AND r.hub_driver_rank = 1 THEN coalesce(s.d2, r.driver_id)
                             ELSE r.driver_id END AS new_driver_id
            FROM ranked r LEFT JOIN (SELECT order_placed_date, new_vendor_id, hub, max(driver_id) AS d2 FROM ranked
                                     WHERE hub_driver_rank = 2 GROUP BY ALL) s
              ON r.order_placed_date = s.order_placed_date AND r.new_vendor_id = s.new_vendor_id AND r.hub = s.hub),
final AS (SELECT a.*, CASE WHEN a.delay_status <> 0 THEN h.new_driver_id ELSE a.orig_driver_id END AS new_driver_id
          FROM alloc a LEFT JOIN handoff h ON a.order_number = h.order_number)"""

DELAYED_ORDER_ROLLUP_SQL = f"WITH {DRIVER_CTES} SELECT * FROM roll"
ORDER_LOAD_SEQUENCE_SQL = f"WITH {DRIVER_CTES} SELECT * FROM seq"
FLEET_CAPACITY_LADDER_SQL = f"WITH {DRIVER_CTES} SELECT * FROM ladder"
DRIVER_MATCH_SQL = f"WITH {DRIVER_CTES} SELECT * FROM matched"
DRIVER_HUB_RANK_SQL = f"WITH {DRIVER_CTES} SELECT * FROM ranked"
DRIVER_HUB_HANDOFF_SQL = f"WITH {DRIVER_CTES} SELECT * FROM handoff"
FINAL_ALLOCATION_SQL = f"WITH {DRIVER_CTES} SELECT * FROM final"
DRIVERS_PER_HUB_DAY_SQL = (
    f"WITH {DRIVER_CTES} SELECT new_vendor_id, hub, order_placed_date, count(DISTINCT driver_id) AS driver_count "
    "FROM handoff GROUP BY ALL"
)
ALLOCATION_RECONCILIATION_SQL = (
    f"WITH {DRIVER_CTES} SELECT (SELECT count(DISTINCT order_number) FROM alloc WHERE delay_status <> 0) AS late_orders, "
    "(SELECT count(*) FROM handoff) AS allocated_rows"
)
DAILY_DRIVER_COUNTS_SQL = (
    f"WITH {DRIVER_CTES} SELECT order_placed_date, "
    "count(DISTINCT orig_driver_id) + max(CASE WHEN orig_driver_id IS NULL THEN 1 ELSE 0 END) AS driver_count_orig, "
    "count(DISTINCT new_driver_id) + max(CASE WHEN new_driver_id IS NULL THEN 1 ELSE 0 END) AS driver_count_new "
    "FROM final GROUP BY order_placed_date"
)
