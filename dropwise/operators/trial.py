"""What a reallocation trial changed, measured from its actual deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.joins import null_safe_join
from dropwise.functions.numeric import mean_of_cents

GROUP = ["hub", "allocation"]


def reallocation_trial_report(trial: DataFrame) -> DataFrame:
    """Delays, cost per order and drivers per day of both allocations, per hub and over all hubs (hub NULL).

    The reduction of the mean delay comes with its standard error, so that a reader can tell an effect from chance.
    Orders whose allocation is neither current nor reallocated are left out; orders without a hub count overall only.
    """
    arm = F.lower(F.trim("allocation"))
    late = F.datediff(F.to_date("delivered_at"), F.col("promised_delivery_date"))
    orders = trial.distinct().withColumn("allocation", arm).where(F.col("allocation").isin("current", "reallocated")).select(
        F.explode(F.array_distinct(F.array(F.col("hub"), F.lit(None).cast("string")))).alias("hub"),
        "allocation",
        "driver_id",
        "delivery_price",
        F.to_date("delivered_at").alias("day"),
        F.when(late.isNotNull(), F.greatest(late, F.lit(0))).alias("delay"),
    )
    figures = orders.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("day").isNull()).alias("undelivered"),
        F.avg((F.col("delay") > 0).cast("double")).alias("late_share"),
        F.avg("delay").alias("avg_delay"),
        (F.var_samp("delay") / F.count("delay")).alias("variance"),
        F.sum("delivery_price").alias("price"),
        F.count("delivery_price").alias("priced"),
    )
    daily = orders.where("day IS NOT NULL AND driver_id IS NOT NULL").groupBy(*GROUP, "day").agg(F.count_distinct("driver_id").alias("drivers"))
    drivers = daily.groupBy(*GROUP).agg(F.avg("drivers").alias("drivers_per_day"))

    # A handful of rows per hub from here on.
    current = lambda c: F.max(F.when(F.col("allocation") == "current", F.col(c))).over(Window.partitionBy("hub"))
    on_new = lambda value: F.when(F.col("allocation") == "reallocated", value)
    return null_safe_join(figures, drivers, GROUP, "left").select(
        *GROUP,
        "orders",
        "undelivered",
        "late_share",
        "avg_delay",
        mean_of_cents("price", "priced").alias("cost_per_order"),
        "drivers_per_day",
        on_new(current("avg_delay") - F.col("avg_delay")).alias("delay_reduction"),
        on_new(F.sqrt(current("variance") + F.col("variance"))).alias("reduction_error"),
    )
