"""Blame for late lines and reallocation of late lines to delivery vendors.

A late order is the store's fault when any of its late lines was promised
sooner than the incumbent vendor's lead time; otherwise the vendor is blamed.
Store-fault lines move to the best feasible offer on their lane (cheapest,
fastest, best rated). Vendor-fault lines move away from the failing incumbents
when alternatives exist (cheapest, best rated, fastest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.operators import enrich as enrich_sql

NEW_OFFER = ("new_vendor_id", "new_order_delivery_price", "new_vendor_lead_time")


def delay_split(baseline: DataFrame) -> DataFrame:
    """Lines with a known delay and ``is_late`` = delay > 0; NULL delays drop out."""
    return baseline.where(F.col("delay").isNotNull()).withColumn("is_late", F.col("delay") > 0)


def late_lines(split: DataFrame) -> DataFrame:
    return split.where("is_late").drop("is_late")


def company_fault_orders(split: DataFrame) -> DataFrame:
    """Orders with a late line promised sooner than the incumbent's lead time."""
    return (
        split.where(F.col("is_late") & (F.col("promised_lead_time") < F.col("orig_vendor_lead_time")))
        .select("order_number")
        .distinct()
    )


def company_fault_shipments(split: DataFrame, orders: DataFrame) -> DataFrame:
    """All late lines of store-fault orders."""
    late = late_lines(split)
    return late.join(orders, "order_number", "left_semi").select(*late.columns)


def vendor_fault_shipments(split: DataFrame, orders: DataFrame) -> DataFrame:
    """All other late lines; a NULL lead time never proves store fault."""
    late = late_lines(split)
    return late.join(orders, "order_number", "left_anti").select(*late.columns)


def _with_menu(lines: DataFrame, offers: DataFrame, *order_by: str) -> DataFrame:
    """Add `menu`: the ranked offers on each line's lane that keep its promise, NULL when there are none.

    Offers are ranked by the columns `order_by` (low first, but for the rating) and gathered once per lane, so lines are
    never multiplied by offers. A menu holds at most the rate card's rows of one lane.
    """
    order = [F.col(c).desc_nulls_last() if c == "vendor_rating" else F.col(c).asc_nulls_first() for c in order_by]
    lane = Window.partitionBy("weight_bucket", "distance_category").orderBy(*order)
    offer = F.struct(
        F.dense_rank().over(lane).alias("rank"),
        F.col("vendor_id").alias("new_vendor_id"),
        F.col("price_per_delivery").alias("new_order_delivery_price"),
        F.col("lead_time").alias("new_vendor_lead_time"),
    )
    menus = (
        offers.select(F.col("weight_bucket").alias("__wb"), F.col("distance_category").alias("__dc"), offer.alias("offer"))
        .groupBy("__wb", "__dc")
        .agg(F.collect_list("offer").alias("menu"))
    )
    on_lane = (lines["weight_bucket"] == menus["__wb"]) & (lines["distance_category"] == menus["__dc"])
    feasible = F.filter("menu", lambda o: o["new_vendor_lead_time"] <= F.col("promised_lead_time"))
    joined = lines.join(menus, on_lane, "left").withColumn("menu", feasible)
    return joined.select(*lines.columns, F.when(F.size("menu") > 0, F.col("menu")).alias("menu"))


def _take_best(lines: DataFrame, columns: list[str]) -> DataFrame:
    """A row for each best-ranked offer of a line's menu: ties are all kept, a NULL menu gives NULLs, an empty one no row."""
    least = F.array_min(F.transform("menu", lambda o: o["rank"]))
    best = F.filter("menu", lambda o: o["rank"] == F.col("least"))
    none = F.array(F.lit(None))
    taken = lines.withColumn("least", least).select(*columns, F.explode(F.coalesce(best, none)).alias("offer"))
    return taken.select(*columns, *[F.col("offer")[c].alias(c) for c in NEW_OFFER])


def realloc_company_fault(company: DataFrame, offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Best feasible offer per line by price, lead time, then rating; full ties all kept."""
    return _take_best(_with_menu(company, offers, "price_per_delivery", "lead_time", "vendor_rating"), company.columns)


def _order_vendors(with_menu: DataFrame) -> DataFrame:
    """Per order: its distinct feasible vendors, its incumbents, and the incumbents that are feasible on a line they serve.

    Lines on one lane share few different menus, so what is gathered for an order of any size is bounded by the rate card.
    """
    vendors = F.coalesce(F.array_distinct(F.transform("menu", lambda o: o["new_vendor_id"])), F.array().cast("array<string>"))
    served = F.exists("menu", lambda o: o["new_vendor_id"] == F.col("orig_vendor_id"))
    return with_menu.where("order_number IS NOT NULL").groupBy("order_number").agg(
        F.array_compact(F.array_distinct(F.flatten(F.collect_set(vendors)))).alias("feasible"),
        F.collect_set("orig_vendor_id").alias("incumbents"),
        F.collect_set(F.when(served, F.col("orig_vendor_id"))).alias("failing"),
    )


def vendor_choice_counts(vendor: DataFrame, offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per vendor-fault order: distinct feasible vendors (n) and distinct incumbents (o)."""
    return _order_vendors(_with_menu(vendor, offers, "price_per_delivery")).select(
        "order_number", F.size("feasible").cast("long").alias("n_count"), F.size("incumbents").cast("long").alias("o_count")
    )


def realloc_vendor_fault(vendor: DataFrame, offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Move vendor-fault lines away from failing incumbents, then pick the best offer.

    When an order has fewer incumbents than feasible vendors, every vendor that is
    feasible incumbent of some line of the order is excluded for the whole order.
    A line whose candidates are all excluded gives no row.
    """
    with_menu = _with_menu(vendor, offers, "price_per_delivery", "vendor_rating", "lead_time")
    choosy = _order_vendors(with_menu).where(F.size("incumbents") < F.size("feasible")).select("order_number", "failing")
    kept = F.filter("menu", lambda o: ~F.coalesce(F.array_contains("failing", o["new_vendor_id"]), F.lit(False)))
    joined = with_menu.join(choosy, "order_number", "left")
    return _take_best(joined.withColumn("menu", F.when(F.col("failing").isNull(), F.col("menu")).otherwise(kept)), vendor.columns)


def on_time_allocation(split: DataFrame) -> DataFrame:
    """On-time lines, which keep their vendor (status 0)."""
    kept = {
        "new_vendor_id": F.col("orig_vendor_id"),
        "new_order_delivery_price": F.col("orig_order_delivery_price"),
        "new_vendor_lead_time": F.col("orig_vendor_lead_time"),
        "delay_status": F.lit(0),
    }
    return split.where(~F.col("is_late")).drop("is_late").withColumns(kept)


def vendor_allocation(split: DataFrame, company_alloc: DataFrame, vendor_alloc: DataFrame) -> DataFrame:
    """On-time lines (status 0, keep their vendor), store-fault (1) and vendor-fault (2) lines."""
    cols = [c for c in split.columns if c != "is_late"] + list(NEW_OFFER)
    return (
        on_time_allocation(split)
        .unionByName(company_alloc.select(*cols).withColumn("delay_status", F.lit(1)))
        .unionByName(vendor_alloc.select(*cols).withColumn("delay_status", F.lit(2)))
    )


def allocate_vendors(split: DataFrame, offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Full vendor allocation from the split lines and the enriched rate card."""
    faulty = company_fault_orders(split)
    company = realloc_company_fault(company_fault_shipments(split, faulty), offers, settings)
    vendor = realloc_vendor_fault(vendor_fault_shipments(split, faulty), offers, settings)
    return vendor_allocation(split, company, vendor)


# Reference SQL (DuckDB) of blame and vendor reallocation, written from the definitions above.
_OFFER_JOIN = """LEFT JOIN offers o ON l.weight_bucket = o.weight_bucket AND l.distance_category = o.distance_category
                 AND l.promised_lead_time >= o.lead_time"""
_NEW = "o.vendor_id AS new_vendor_id, o.price_per_delivery AS new_order_delivery_price, o.lead_time AS new_vendor_lead_time, o.vendor_rating AS rt"

VENDOR_CTES = f"""{enrich_sql.ENRICH_CTES},
split AS (SELECT *, delay > 0 AS is_late FROM base WHERE delay IS NOT NULL),
late AS (SELECT * EXCLUDE (is_late) FROM split WHERE is_late),
cfo AS (SELECT DISTINCT order_number FROM late WHERE promised_lead_time < orig_vendor_lead_time),
comp AS (SELECT * FROM late WHERE order_number IN (SELECT order_number FROM cfo)),
vend AS (SELECT * FROM late WHERE order_number NOT IN (SELECT order_number FROM cfo)),
comp_c AS (SELECT l.*, {_NEW} FROM comp l {_OFFER_JOIN}),
comp_a AS (SELECT * EXCLUDE (rt, rk) FROM (
             SELECT *, dense_rank() OVER (PARTITION BY awb_number ORDER BY new_order_delivery_price ASC NULLS FIRST,
                                          new_vendor_lead_time ASC NULLS FIRST, rt DESC NULLS LAST) AS rk FROM comp_c) WHERE rk = 1),
vend_c AS (SELECT l.*, {_NEW} FROM vend l {_OFFER_JOIN}),
counts AS (SELECT order_number, n_count, o_count FROM
             (SELECT order_number, count(DISTINCT new_vendor_id) AS n_count FROM vend_c GROUP BY order_number)
             JOIN (SELECT order_number, count(DISTINCT orig_vendor_id) AS o_count FROM vend GROUP BY order_number) USING (order_number)),
excl AS (SELECT DISTINCT v.order_number, v.new_vendor_id FROM vend_c v JOIN counts k USING (order_number)
         WHERE k.o_count < k.n_count AND v.new_vendor_id = v.orig_vendor_id),
vend_k AS (SELECT * FROM vend_c v WHERE NOT EXISTS (
             SELECT 1 FROM excl e WHERE e.order_number = v.order_number AND e.new_vendor_id = v.new_vendor_id)),
vend_a AS (SELECT * EXCLUDE (rt, rk) FROM (
             SELECT *, dense_rank() OVER (PARTITION BY awb_number ORDER BY new_order_delivery_price ASC NULLS FIRST,
                                          rt DESC NULLS LAST, new_vendor_lead_time ASC NULLS FIRST) AS rk FROM vend_k) WHERE rk = 1),
alloc AS (SELECT * EXCLUDE (is_late), orig_vendor_id AS new_vendor_id, orig_order_delivery_price AS new_order_delivery_price,
                 orig_vendor_lead_time AS new_vendor_lead_time, 0 AS delay_status FROM split WHERE NOT is_late
          UNION ALL SELECT *, 1 FROM comp_a
          UNION ALL SELECT *, 2 FROM vend_a)"""

DELAY_SPLIT_SQL = f"WITH {VENDOR_CTES} SELECT * FROM split"
COMPANY_FAULT_ORDERS_SQL = f"WITH {VENDOR_CTES} SELECT * FROM cfo"
COMPANY_FAULT_SHIPMENTS_SQL = f"WITH {VENDOR_CTES} SELECT * FROM comp"
VENDOR_FAULT_SHIPMENTS_SQL = f"WITH {VENDOR_CTES} SELECT * FROM vend"
REALLOC_COMPANY_FAULT_SQL = f"WITH {VENDOR_CTES} SELECT * FROM comp_a"
VENDOR_CHOICE_COUNTS_SQL = f"WITH {VENDOR_CTES} SELECT * FROM counts"
REALLOC_VENDOR_FAULT_SQL = f"WITH {VENDOR_CTES} SELECT * FROM vend_a"
VENDOR_ALLOCATION_SQL = f"WITH {VENDOR_CTES} SELECT * FROM alloc"
