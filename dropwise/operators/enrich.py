"""Enrichment of shipment lines: volume, lead times, distance, incumbent and baseline price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.sources import feed as feed_sql
from dropwise.functions.hashing import seeded_int
from dropwise.functions.joins import look_up

FLEET_COLUMNS = ("driver_id", "vehicle_type", "vehicle_number", "fuel_chip_code", "capacity", "vehicle_model", "vendor_id")


def _banded(value: Column, bands) -> Column:
    """First label whose inclusive [low, high] holds ``value``; NULL outside every band."""
    expr = None
    for label, low, high in bands:
        cond = value.between(F.lit(low).cast("decimal(20,6)"), F.lit(high).cast("decimal(20,6)"))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def fleet_prepare(fleet: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each driver with a reproducible rating 4..10 and a third of the vehicle capacity."""
    rating = F.lit(settings.rating_min) + seeded_int(settings.rating_seed, "driver_id", settings.rating_span)
    capacity = F.round(F.col("capacity") / F.lit(settings.capacity_divisor), 4).cast("decimal(12,4)")
    return fleet.select(*FLEET_COLUMNS).withColumns({"capacity": capacity, "driver_rating": rating.cast("int")})


def rate_card_enrich(rate_card: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Offers labelled with their volume range and their vendor's fixed rating."""
    wr = None
    for bucket, label in settings.weight_ranges:
        c = F.col("weight_bucket") == bucket
        wr = F.when(c, label) if wr is None else wr.when(c, label)
    vr = None
    for vendor, rating in settings.vendor_ratings:
        c = F.col("vendor_id") == vendor
        vr = F.when(c, F.lit(rating).cast("decimal(3,1)")) if vr is None else vr.when(c, F.lit(rating).cast("decimal(3,1)"))
    return rate_card.withColumns({"weight_range": wr, "vendor_rating": vr.cast("decimal(3,1)")})


def shipment_volume(lines: DataFrame, products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each line with its product volume, its order's total volume and the volume bucket."""
    with_volume = line_volume(lines, products)
    return order_volume(with_volume, settings).select(*lines.columns, "volume", "net_volume", "weight_bucket")


def line_volume(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its product's volume."""
    return lines.join(products.select("sku_code", "volume"), "sku_code", "left")


def order_volume(with_volume: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each line that has its volume, with its order's total volume and the volume bucket.

    The order total is a grouped sum (partial aggregation absorbs very large
    orders) joined back by order_number, rather than a window that would hold a
    whole order in one task.
    """
    totals = with_volume.groupBy("order_number").agg(
        F.round(F.sum("volume"), 2).cast("decimal(22,2)").alias("net_volume")
    )
    out = with_volume.join(totals, "order_number", "left")
    return out.withColumn("weight_bucket", _banded(F.col("net_volume"), settings.weight_buckets))


def shipment_lead_times(df: DataFrame) -> DataFrame:
    """Revised delivery date = out for delivery + delay; promised and actual lead times in days."""
    revised = F.date_add(F.col("out_for_delivery_date"), F.col("delay"))
    return df.withColumn("revised_delivery_date", revised).withColumns(
        {
            "promised_lead_time": F.datediff("promised_delivery_date", "order_placed_date"),
            "actual_lead_time": F.datediff("revised_delivery_date", "order_placed_date"),
        }
    )


def shipment_distance(
    df: DataFrame, customers: DataFrame, distances: DataFrame, settings: Settings = DEFAULTS, frequent: DataFrame | None = None
) -> DataFrame:
    """Each line with its customer's hub-to-zip distance and distance band.

    Repeated distances rows repeat the line, as a plain join does. Whether the
    distances side is broadcast is left to Spark's size check (the planner's
    estimate, then the measured size under adaptive execution). One bulk buyer may
    hold a large share of the lines, so customers are looked up with ``look_up``,
    which takes the most ``frequent`` ones.
    """
    cust = customers.select("customer_id", F.col("hub_code").alias("__hub"), F.col("zip_code").alias("__zip"))
    dist = distances.select(F.col("hub_code").alias("__hub"), F.col("zip_code").alias("__zip"), "distance_km")
    spread_by = tuple(c for c in ("order_number", "sku_code") if c in df.columns)
    out = look_up(df, cust, "customer_id", frequent, spread_by).join(dist, ["__hub", "__zip"], "left")
    return out.withColumn("distance_category", _banded(F.col("distance_km"), settings.distance_bands)).select(
        *df.columns, "distance_km", "distance_category"
    )


def shipment_incumbent(df: DataFrame, prepared_fleet: DataFrame) -> DataFrame:
    """Rename driver_id to orig_driver_id and add that driver's vendor (the incumbent)."""
    vendors = prepared_fleet.select(F.col("driver_id").alias("orig_driver_id"), F.col("vendor_id").alias("orig_vendor_id"))
    cols = ["orig_driver_id" if c == "driver_id" else c for c in df.columns]
    return df.withColumnRenamed("driver_id", "orig_driver_id").join(vendors, "orig_driver_id", "left").select(*cols, "orig_vendor_id")


def cheapest_offers(offers: DataFrame) -> DataFrame:
    """The cheapest offer of each (vendor, lane): NULL price first, then shortest lead time."""
    w = Window.partitionBy("vendor_id", "weight_bucket", "distance_category").orderBy(
        F.col("price_per_delivery").asc_nulls_first(), F.col("lead_time").asc_nulls_first()
    )
    return (
        offers.where(F.col("weight_bucket").isNotNull() & F.col("distance_category").isNotNull() & F.col("vendor_id").isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select(
            F.col("vendor_id").alias("orig_vendor_id"),
            "weight_bucket",
            "distance_category",
            F.col("lead_time").alias("orig_vendor_lead_time"),
            F.col("price_per_delivery").alias("orig_order_delivery_price"),
        )
    )


def shipment_baseline_price(df: DataFrame, offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Price every line at its incumbent's cheapest offer on its lane, one row per AWB.

    The rate card is reduced to one best offer per (vendor, lane) first, so the
    per-line work is a broadcast equi-join and needs no shuffle. Lines must already
    be one row per AWB: ``enriched_lines`` guarantees that by joining reference
    tables whose repeated rows were collapsed (repeats there are exact copies).
    """
    best = cheapest_offers(offers)
    priced = df.join(best, ["orig_vendor_id", "weight_bucket", "distance_category"], "left")
    return priced.select(*df.columns, "orig_vendor_lead_time", "orig_order_delivery_price")


def enriched_lines(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    distances: DataFrame,
    fleet: DataFrame,
    rate_card: DataFrame,
    settings: Settings = DEFAULTS,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Current lines through volume, lead times, distance, incumbent and baseline price.

    One row per AWB. Repeated distances and fleet rows are exact copies, so they
    are collapsed on the small reference tables before joining instead of
    deduplicating the (much larger) lines afterwards.
    """
    vol = shipment_volume(lines, products, settings)
    timed = shipment_lead_times(vol)
    dist = shipment_distance(timed, customers, distances.dropDuplicates(["hub_code", "zip_code"]), settings, frequent)
    inc = shipment_incumbent(dist, fleet_prepare(fleet, settings).dropDuplicates(["driver_id"]))
    return shipment_baseline_price(inc, rate_card_enrich(rate_card, settings), settings)


# Reference SQL (DuckDB) of the enrichment chain, written from the definitions above.
_RATINGS = "CASE vendor_id WHEN 'VEN-1000' THEN 7.8 WHEN 'VEN-2000' THEN 8.1 WHEN 'VEN-3000' THEN 8.3 WHEN 'VEN-4000' THEN 7.2 WHEN 'VEN-5000' THEN 7.6 END"

ENRICH_CTES = f"""{feed_sql.CURRENT_LINES_CTE},
offers AS (SELECT *, CASE weight_bucket WHEN 'A' THEN '0-15' WHEN 'B' THEN '15-30' WHEN 'C' THEN '30-45' WHEN 'D' THEN '45+' END AS weight_range,
                  CAST({_RATINGS} AS DECIMAL(3,1)) AS vendor_rating FROM rate_card),
vol0 AS (SELECT l.*, p.volume FROM current_lines l LEFT JOIN products p ON l.sku_code = p.sku_code),
vol AS (SELECT v.*, CAST(round(t.s, 2) AS DECIMAL(22,2)) AS net_volume,
               CASE WHEN round(t.s, 2) BETWEEN 0 AND 15 THEN 'A' WHEN round(t.s, 2) BETWEEN 15.001 AND 30 THEN 'B'
                    WHEN round(t.s, 2) BETWEEN 30.001 AND 45 THEN 'C' WHEN round(t.s, 2) BETWEEN 45.001 AND 100 THEN 'D' END AS weight_bucket
        FROM vol0 v LEFT JOIN (SELECT order_number, sum(volume) AS s FROM vol0 GROUP BY order_number) t USING (order_number)),
timed AS (SELECT *, CAST(out_for_delivery_date + delay AS DATE) AS revised_delivery_date,
                 CAST(datediff('day', order_placed_date, promised_delivery_date) AS INT) AS promised_lead_time,
                 CAST(datediff('day', order_placed_date, CAST(out_for_delivery_date + delay AS DATE)) AS INT) AS actual_lead_time
          FROM vol),
dist AS (SELECT t.*, d.distance_km,
                CASE WHEN d.distance_km BETWEEN 0 AND 5 THEN '0-5' WHEN d.distance_km BETWEEN 5.001 AND 10 THEN '5-10'
                     WHEN d.distance_km BETWEEN 10.001 AND 25 THEN '10+' END AS distance_category
         FROM timed t LEFT JOIN customers c ON t.customer_id = c.customer_id
         LEFT JOIN distances d ON d.hub_code = c.hub_code AND d.zip_code = c.zip_code),
inc AS (SELECT d.* RENAME (driver_id AS orig_driver_id), f.vendor_id AS orig_vendor_id
        FROM dist d LEFT JOIN fleet f ON d.driver_id = f.driver_id),
best AS (SELECT vendor_id, weight_bucket, distance_category, lead_time, price_per_delivery FROM (
           SELECT *, row_number() OVER (PARTITION BY vendor_id, weight_bucket, distance_category
                                        ORDER BY price_per_delivery ASC NULLS FIRST, lead_time ASC NULLS FIRST) AS rn
           FROM rate_card) WHERE rn = 1),
base AS (SELECT DISTINCT i.*, b.lead_time AS orig_vendor_lead_time, b.price_per_delivery AS orig_order_delivery_price
         FROM inc i LEFT JOIN best b ON i.orig_vendor_id = b.vendor_id AND i.weight_bucket = b.weight_bucket
                                     AND i.distance_category = b.distance_category)"""

FLEET_PREPARE_SQL = """SELECT driver_id, vehicle_type, vehicle_number, fuel_chip_code,
       CAST(round(capacity / 3, 4) AS DECIMAL(12,4)) AS capacity, vehicle_model, vendor_id,
       CAST(4 + ('0x' || substr(md5('40:' || driver_id), 1, 8))::UBIGINT % 7 AS INT) AS driver_rating
FROM fleet"""
RATE_CARD_ENRICH_SQL = f"WITH {ENRICH_CTES} SELECT * FROM offers"
SHIPMENT_VOLUME_SQL = f"WITH {ENRICH_CTES} SELECT * FROM vol"
SHIPMENT_LEAD_TIMES_SQL = f"WITH {ENRICH_CTES} SELECT * FROM timed"
SHIPMENT_DISTANCE_SQL = f"WITH {ENRICH_CTES} SELECT * FROM dist"
SHIPMENT_INCUMBENT_SQL = f"WITH {ENRICH_CTES} SELECT * FROM inc"
SHIPMENT_BASELINE_PRICE_SQL = f"WITH {ENRICH_CTES} SELECT * FROM base"
