"""Running the allocation again on refreshed feed data, and what that changes for dispatch."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.functions.joins import describe_in_place
from dropwise.operators import drivers, enrich, vendors
from dropwise.plans.flow import DeliveryFlow
from dropwise.plans.storage import SUBDIR, intermediate_tables, work_root
from dropwise.plans.versions import publish, read_version
from dropwise.sources.feed import LINE_COLUMNS, lines_before_and_after

#: What dispatch acts on: where a line goes, by whom and at which price.
DECISION = ("awb_number", "delay_status", "new_vendor_id", "new_order_delivery_price", "new_vendor_lead_time", "new_driver_id")


def publish_allocation(spark: SparkSession, base: str, table: str, until: datetime | None = None, settings: Settings = DEFAULTS) -> int:
    """Run the allocation over the inputs in `base` and publish it as the next version of `table`.

    With `until`, only feed rows recorded before that time count. Readers of `table` keep the version before until this one
    is complete. The run's intermediate tables are removed, also if it fails.
    """
    with intermediate_tables(spark) as keep:
        return publish(DeliveryFlow(spark, base, settings, keep=keep, until=until).final_allocation, table)


def allocation_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Decisions that only one of two allocations holds: `removed` if only `before` has it, `added` if only `after` has.

    Null equals null, and repeated rows count once. Both allocations are combined before the only shuffle.
    """
    sides = before.select(*DECISION, F.lit(1).alias("side")).unionByName(after.select(*DECISION, F.lit(2).alias("side")))
    found = sides.groupBy(*DECISION).agg(F.bit_or("side").alias("side")).where("side < 3")
    return found.select(*DECISION, F.when(F.col("side") == 1, "removed").otherwise("added").alias("change"))


def publish_before_and_after(spark: SparkSession, base: str, table: str, until: datetime, settings: Settings = DEFAULTS) -> tuple[int, int]:
    """Publish two versions: what `publish_allocation` does with `until`, and without it. What both share is computed once.

    Vendors depend on an order's own lines, so orders whose lines are the same in both keep their vendors. Drivers depend on all
    late orders of a day and are matched for each version. Whole lines are shuffled once and then stored in buckets of orders.
    The versions have one more column, `moment`: 'both' on lines of orders that have the same lines in both.
    """
    with intermediate_tables(spark) as keep:
        flow = DeliveryFlow(spark, base, settings, keep=keep)
        lines = keep(_looked_up(flow, until), "lines", "order_number")
        first, second = (_allocated(flow, lines.where(kind)) for kind in ("moment != 'after'", "moment = 'after'"))
        before = publish(_with_drivers(flow, [first]), table)
        return before, publish(_with_drivers(flow, [[part.where("moment = 'both'") for part in first], second]), table)


def _looked_up(flow: DeliveryFlow, until: datetime) -> DataFrame:
    """Lines before and after `until`, dealt out by order, with all that doesn't depend on their orders: volume, distance, incumbent."""
    i = flow.inputs
    rows = enrich.line_volume(i.shipments.select(*LINE_COLUMNS), i.products).select(*LINE_COLUMNS, "volume")
    distances = i.distances.dropDuplicates(["hub_code", "zip_code"])
    lines = describe_in_place(
        lines_before_and_after(rows, until, flow.keep),
        "order_number",
        "customer_id",
        lambda found: enrich.shipment_distance(found, i.customers, distances, flow.settings, flow.frequent_customers),
    )
    return enrich.shipment_incumbent(lines, flow.prepared_fleet.dropDuplicates(["driver_id"]))


def _allocated(flow: DeliveryFlow, lines: DataFrame) -> list[DataFrame]:
    """On-time and late lines with their vendors. Late lines are stored."""
    timed = enrich.shipment_lead_times(enrich.order_volume(lines, flow.settings))
    baseline = enrich.shipment_baseline_price(timed, flow.offers, flow.settings)
    split = vendors.delay_split(baseline.select(*flow.baseline.columns, "moment"))
    late = flow.keep(split.where("is_late"), "late", "order_number")
    return [vendors.on_time_allocation(split), flow.keep(vendors.allocate_vendors(late, flow.offers, flow.settings), "allocated", "order_number")]


def _with_drivers(flow: DeliveryFlow, parts: list[list[DataFrame]]) -> DataFrame:
    """The final allocation of the given pairs of on-time and late lines."""
    late = reduce(DataFrame.unionByName, [late for _, late in parts])
    plan = flow.over(late)
    plan.rollup = drivers.delayed_order_rollup(late, flow.inputs.customers, flow.frequent_customers).select(*drivers.LOAD_COLUMNS)
    plan.ladder = flow.keep(flow.ladder, "ladder")
    ranked = flow.keep(plan.ranked, "ranked")
    handoff = flow.keep(drivers.driver_hub_handoff(ranked, flow.keep).select("order_number", "new_driver_id"), "handoff")
    return reduce(DataFrame.unionByName, [drivers.final_allocation(on_time.unionByName(late), handoff) for on_time, late in parts])


def allocation_refresh(spark: SparkSession, base: str, until: datetime = datetime(2023, 12, 1)) -> DataFrame:
    """What changes when an allocation of the feed as it was before `until` is refreshed with all feed rows.

    On-time lines of orders that have the same lines in both keep vendor and driver, so they are not compared.
    """
    table = f"{work_root(spark)}/{SUBDIR}/allocations/{uuid.uuid4().hex}"
    versions = publish_before_and_after(spark, base, table, until)
    return allocation_changes(*(read_version(spark, table, n).where("moment != 'both' OR delay_status != 0") for n in versions))
