"""Bounded-memory estimates for large-scale monitoring: percentiles, distinct counts, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts; 1% keeps
# every group well inside a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile sketch (error about 1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def delay_percentiles_by_vendor(split: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile delay of late lines per incumbent vendor."""
    p = F.percentile_approx("delay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = split.where(F.col("delay") > 0).groupBy("orig_vendor_id").agg(
        F.count(F.lit(1)).alias("late_lines"), p.alias("__p")
    )
    return agg.select(
        "orig_vendor_id",
        "late_lines",
        F.col("__p")[0].cast("int").alias("p50"),
        F.col("__p")[1].cast("int").alias("p90"),
        F.col("__p")[2].cast("int").alias("p99"),
    )


def daily_active_drivers(final: DataFrame) -> DataFrame:
    """Estimated distinct drivers per day before and after reallocation."""
    return final.groupBy("order_placed_date").agg(
        F.approx_count_distinct("orig_driver_id", DISTINCT_RSD).alias("est_drivers_orig"),
        F.approx_count_distinct("new_driver_id", DISTINCT_RSD).alias("est_drivers_new"),
    )


def active_customers_by_zip(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per zip code (unknown customers in the NULL zip)."""
    ordering = headers.select("customer_id")
    with_zip = ordering.join(customers.select("customer_id", "zip_code"), "customer_id", "left")
    return with_zip.groupBy("zip_code").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("est_customers")
    )


def heavy_delayed_skus(joined: DataFrame, share: float = 0.0045) -> DataFrame:
    """SKUs carrying at least ``share`` of the lines in late orders.

    Counting per SKU is a hash aggregate with map-side combining, so memory per
    task is bounded by the SKUs seen in that task; only SKUs above the share
    threshold are kept, and counts are exact.
    """
    counts = joined.groupBy("sku_code").agg(
        F.count(F.lit(1)).alias("est_count"), F.max("product_type").alias("product_type")
    )
    total = joined.agg(F.count(F.lit(1)).alias("__n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("est_count") >= F.lit(share) * F.col("__n"))
        .select("sku_code", "product_type", "est_count")
    )
