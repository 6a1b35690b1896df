"""Planning reports: rate-card negotiation, fleet size, a vendor's exit and next week's demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LANE = ("weight_bucket", "distance_category")


def _with_feasible_offers(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Grouped lines beside each priced offer (column ``offer``) that keeps their promise; NULL if there is none."""
    o = offers.where("price_per_delivery IS NOT NULL").select(*[F.col(c).alias(f"__{c}") for c in LANE], F.struct(*offers.columns).alias("offer"))
    on = [F.col(c) == F.col(f"__{c}") for c in LANE] + [F.col("offer.lead_time") <= F.col("promised_lead_time")]
    return lines.join(o, on, "left")


def lane_cost_curve(baseline: DataFrame, offers: DataFrame) -> DataFrame:
    """Lines per lane and promised lead time, with the cheapest offer that keeps the promise.

    Lines are counted before they meet the offers. Ties go to the shorter lead time, then the better rated vendor,
    then the first vendor_id.
    """
    keys = [*LANE, "promised_lead_time"]
    counted = baseline.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))
    rating = F.coalesce(-F.col("offer.vendor_rating"), F.lit(0))  # ratings are positive, so a missing one comes last
    order = F.struct("offer.price_per_delivery", "offer.lead_time", rating.alias("rating"), "offer.vendor_id")
    best = F.min(F.when(F.col("offer").isNotNull(), order)).alias("best")
    return _with_feasible_offers(counted, offers).groupBy(*keys, "lines").agg(best).select(
        *keys, "lines", "best.vendor_id", "best.price_per_delivery", "best.lead_time"
    )


def vendor_exit_impact(baseline: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Per incumbent vendor: lines that others could take over in time, lines that only it can serve, and the extra price."""
    vendor = F.upper("orig_vendor_id").alias("vendor_id")
    keys = ["vendor_id", *LANE, "promised_lead_time", "orig_order_delivery_price"]
    counted = baseline.where("orig_vendor_id IS NOT NULL").groupBy(vendor, *keys[1:]).agg(F.count(F.lit(1)).alias("n"))
    own = F.upper("offer.vendor_id") == F.col("vendor_id")
    served = _with_feasible_offers(counted, rate_card).groupBy(*keys, "n").agg(
        F.coalesce(F.max(own), F.lit(False)).alias("own"), F.min(F.when(~own, F.col("offer.price_per_delivery"))).alias("other_price")
    )
    lines_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    extra = F.sum(F.col("n") * (F.col("other_price") - F.col("orig_order_delivery_price"))).cast("decimal(22,2)")
    replaceable = F.col("other_price").isNotNull()
    return served.groupBy("vendor_id").agg(
        F.sum("n").alias("lines"),
        lines_where(replaceable).alias("replaceable_lines"),
        lines_where(F.col("own") & ~replaceable).alias("sole_lines"),
        extra.alias("extra_cost"),
    )


def hub_capacity_gap(handoff: DataFrame, prepared_fleet: DataFrame) -> DataFrame:
    """Late-order volume per hub and day against the capacity of the drivers given to it; above 0 the hub is short.

    Orders are summed per driver before they meet the fleet, so a busy hub or day is never one task's work.
    """
    day = ["hub", "order_placed_date"]
    loads = handoff.groupBy(*day, F.col("new_driver_id").alias("driver_id")).agg(F.count(F.lit(1)).alias("orders"), F.sum("net_volume").alias("volume"))
    capacity = prepared_fleet.groupBy("driver_id").agg(F.max("capacity").alias("capacity"))
    total = lambda column, scale: F.coalesce(F.sum(column), F.lit(0)).cast(f"decimal(22,{scale})")
    return (
        loads.join(capacity, "driver_id", "left")
        .groupBy(*day)
        .agg(
            F.sum("orders").alias("late_orders"),
            total("volume", 2).alias("late_volume"),
            total(F.when(F.col("driver_id").isNull(), F.col("volume")), 2).alias("unassigned_volume"),
            F.count("driver_id").alias("drivers"),
            total("capacity", 4).alias("driver_capacity"),
        )
        .withColumn("capacity_gap", (F.col("late_volume") - F.col("driver_capacity")).cast("decimal(22,4)"))
    )


def hub_demand_forecast(lines: DataFrame, first_day: str = "2023-07-01", last_day: str = "2023-12-31") -> DataFrame:
    """Lines per hub and day beside a forecast made a week ahead: the daily mean of the latest whole week known by then.

    That week ends 7 days before the forecast day and holds every weekday once. Hubs are compared in upper case; lines
    without a hub or date are left out. Days without lines are listed with 0.
    """
    placed = lines.where("hub IS NOT NULL AND order_placed_date IS NOT NULL")
    counts = placed.groupBy(F.upper("hub").alias("hub"), "order_placed_date").agg(F.count(F.lit(1)).alias("actual_lines"))
    calendar = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    every_day = placed.select(F.upper("hub").alias("hub")).distinct().select("hub", calendar.alias("order_placed_date"), F.lit(0).cast("long").alias("actual_lines"))
    daily = counts.unionByName(every_day).groupBy("hub", "order_placed_date").agg(F.sum("actual_lines").alias("actual_lines"))
    known_week = Window.partitionBy("hub").orderBy(F.unix_date("order_placed_date")).rangeBetween(-13, -7)
    expected = F.coalesce(F.sum("actual_lines").over(known_week), F.lit(0)) / 7.0
    return daily.withColumn("expected_lines", expected.cast("double")).where(F.col("order_placed_date").between(first_day, last_day))
