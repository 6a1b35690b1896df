"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every job reads the whole input tables and returns its result as a DataFrame.
Jobs that publish a table write it to a new folder below the shared work folder
(see ``storage``) and return the stored rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS
from dropwise.operators import approx, dispatch, drivers, enrich, planning, profiles, reorder, reports, rfm, risk, segments, trial, vendors
from dropwise.operators.sampling import shipment_sample as _sample
from dropwise.plans.flow import DeliveryFlow
from dropwise.plans.storage import SUBDIR, input_mark, intermediate_tables, store_table, work_root
from dropwise.plans.versions import complete_versions, publish, read_version
from dropwise.sources import cleaning, feed
from dropwise.sources.tables import Inputs

ORDER_COSTS_COLUMNS = ("order_number", "order_price", "opportunity_cost", "orig_order_delivery_price", "new_order_delivery_price", "zip_code")

#: Options of flows for driver plans and order costs, which rest on late lines alone.
LATE_PLAN = {"late_only": True, "plan_only": True}


def _stored(spark: SparkSession, base: str, name: str, build: Callable[[DeliveryFlow], DataFrame], **options) -> DataFrame:
    """Store what `build` makes of a flow as table `name`. The stages that the flow stored on the way are removed then."""
    with intermediate_tables(spark) as keep:
        return store_table(build(DeliveryFlow(spark, base, keep=keep, **options)), name)


# -- loading -------------------------------------------------------------------
def current_shipment_lines(spark: SparkSession, base: str) -> DataFrame:
    """One typed current row per AWB."""
    return feed.current_lines(Inputs(spark, base).shipments)


def load_shipments_feed(spark: SparkSession, base: str) -> DataFrame:
    """Store the clean current lines and the quarantine; return the quarantine."""
    raw = Inputs(spark, base).shipments
    bad = store_table(feed.quarantine(raw), "shipment_quarantine")
    store_table(feed.clean_lines(feed.current_lines(raw), bad), "shipment_lines")
    return bad


def load_order_headers(spark: SparkSession, base: str) -> DataFrame:
    """Store one header row per order."""
    return store_table(feed.order_headers(Inputs(spark, base).order_headers), "order_headers")


def standardize_delivery_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Store a cleaned copy of each table that an allocation reads; return the log of corrected values."""
    tables = {name: getattr(Inputs(spark, base), name) for name in ("shipments", "products", "customers", "distances", "fleet", "rate_card")}
    for name, table in tables.items():
        store_table(cleaning.cleaned(name, table), f"clean_{name}")
    return reduce(DataFrame.unionByName, [cleaning.corrections(name, table) for name, table in tables.items()])


def shipment_sample(spark: SparkSession, base: str) -> DataFrame:
    """The seeded fixed-size sample of current lines."""
    return _sample(feed.current_lines(Inputs(spark, base).shipments), DEFAULTS)


# -- RFM -------------------------------------------------------------------------
def rfm_recency(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "rfm_recency", lambda flow: flow.recency)


def rfm_frequency(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "rfm_frequency", lambda flow: flow.frequency)


def rfm_monetary(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "rfm_monetary", lambda flow: flow.monetary)


def rfm_customer_ranks(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "rfm_customer_ranks", lambda flow: flow.customer_ranks)


def rfm_score(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "rfm_score", lambda flow: flow.rfm_score)


def rfm_score_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Store and return the customer RFM table."""
    return _stored(spark, base, "customer_rfm", lambda flow: flow.rfm_normalized)


def zip_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Store and return the zip score table."""
    return _stored(spark, base, "zip_rfm", lambda flow: flow.zip_rfm)


def zip_rfm_highest(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "zip_rfm_highest", lambda flow: rfm.highest_zips(flow.zip_rfm, flow.settings))


def priority_zips(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "priority_zips", lambda flow: flow.priority_zips)


def priority_zip_customers(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "priority_zip_customers", lambda flow: rfm.priority_customers(flow.rfm_normalized, flow.priority_zips))


def rfm_customer_segments(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "customer_segments", lambda flow: segments.rfm_customer_segments(flow.customer_ranks))


def rfm_kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "customer_clusters", lambda flow: segments.rfm_kmeans_segments(flow.rfm_features()))


# -- enrichment ------------------------------------------------------------------
def fleet_prepare(spark: SparkSession, base: str) -> DataFrame:
    return enrich.fleet_prepare(Inputs(spark, base).fleet)


def rate_card_enrich(spark: SparkSession, base: str) -> DataFrame:
    return enrich.rate_card_enrich(Inputs(spark, base).rate_card)


def shipment_volume(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base).volume


def shipment_lead_times(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base).lead_times


def shipment_distance(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    return enrich.shipment_distance(flow.lead_times, flow.inputs.customers, flow.inputs.distances, frequent=flow.frequent_customers)


def shipment_incumbent(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    dist = enrich.shipment_distance(flow.lead_times, flow.inputs.customers, flow.inputs.distances, frequent=flow.frequent_customers)
    return enrich.shipment_incumbent(dist, flow.prepared_fleet)


def shipment_baseline_price(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base).baseline


# -- blame and vendor allocation -------------------------------------------------
def delay_split(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base, reuse=False).split


def company_fault_orders(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base, reuse=False).company_orders


def company_fault_shipments(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base, reuse=False).company_lines


def vendor_fault_shipments(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base, reuse=False).vendor_lines


def realloc_company_fault(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base, reuse=False).company_alloc


def vendor_choice_counts(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base, reuse=False)
    return vendors.vendor_choice_counts(flow.vendor_lines, flow.offers, flow.settings)


def realloc_vendor_fault(spark: SparkSession, base: str) -> DataFrame:
    return DeliveryFlow(spark, base, reuse=False).vendor_alloc


def vendor_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Store and return the vendor allocation."""
    return _stored(spark, base, "vendor_allocation", lambda flow: flow.vendor_allocation)


# -- drivers ---------------------------------------------------------------------
def delayed_order_rollup(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "delayed_order_rollup", lambda flow: flow.rollup, **LATE_PLAN)


def order_load_sequence(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "order_load_sequence", lambda flow: flow.load_sequence, **LATE_PLAN)


def fleet_capacity_ladder(spark: SparkSession, base: str) -> DataFrame:
    return drivers.fleet_capacity_ladder(enrich.fleet_prepare(Inputs(spark, base).fleet))


def driver_match(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "driver_match", lambda flow: flow.matched, **LATE_PLAN)


def driver_match_per_hub(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "driver_match_per_hub", lambda flow: drivers.driver_match_per_hub(flow.load_sequence, flow.ladder), **LATE_PLAN)


def driver_change_markers(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "driver_change_markers", lambda flow: drivers.driver_change_markers(flow.matched, flow.keep), **LATE_PLAN)


def driver_hub_rank(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "driver_hub_rank", lambda flow: flow.ranked, **LATE_PLAN)


def driver_hub_handoff(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "driver_hub_handoff", lambda flow: flow.handoff, **LATE_PLAN)


def drivers_per_hub_day(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "drivers_per_hub_day", lambda flow: drivers.drivers_per_hub_day(flow.handoff), **LATE_PLAN)


def driver_manifest(
    spark: SparkSession, base: str, vendor: str = "VEN-2000", day: str = "2023-02-01", hub: str | None = None, driver: str | None = None
) -> DataFrame:
    """Who drives what for one vendor on one day.

    The first lookup stores the driver plan of these inputs by day; it and all later ones read the one day they ask for.
    """
    plan = f"{work_root(spark)}/{SUBDIR}/driver-plans/{hashlib.sha1(input_mark(spark, base).encode()).hexdigest()[:16]}"
    if not complete_versions(spark, plan):
        with intermediate_tables(spark) as keep:
            handoff = DeliveryFlow(spark, base, keep=keep, **LATE_PLAN).handoff
            publish(handoff.hint("rebalance", F.col("order_placed_date")), plan, ["order_placed_date"])
    return drivers.driver_manifest(read_version(spark, plan), vendor, day, hub, driver).select(*drivers.HANDOFF_COLUMNS)


def capacity_safe_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Plan each day's late orders onto drivers without overloading a vehicle or sharing a driver between hubs."""
    return _stored(spark, base, "capacity_safe_dispatch", lambda flow: dispatch.capacity_safe_dispatch(flow.rollup, flow.prepared_fleet), **LATE_PLAN)


def allocation_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return _stored(
        spark,
        base,
        "allocation_reconciliation",
        lambda flow: drivers.allocation_reconciliation(flow.vendor_allocation_reused, flow.handoff_reused),
        **LATE_PLAN,
    )


def driver_load_report(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "driver_load_report", lambda flow: drivers.driver_load_report(flow.handoff, flow.prepared_fleet), **LATE_PLAN)


def final_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Store and return the final allocation."""
    return _stored(spark, base, "final_allocation", lambda flow: flow.final_allocation)


def reference_sample_allocation(spark: SparkSession, base: str) -> DataFrame:
    """The final allocation computed on the seeded sample instead of all current lines."""
    return _stored(spark, base, "reference_sample_allocation", lambda flow: flow.final_allocation, sampled=True)


# -- reports ---------------------------------------------------------------------
def priority_zip_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Store and return the priority-zip lines."""
    return _stored(spark, base, "priority_zip_shipments", lambda flow: flow.priority_zip_final())


def order_costs(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "order_costs", lambda flow: flow.order_costs().select(*ORDER_COSTS_COLUMNS), **LATE_PLAN)


def zip_cost_savings(spark: SparkSession, base: str) -> DataFrame:
    """Publish and return the per-zip cost table."""
    return _stored(spark, base, "zip_cost_savings", lambda flow: flow.zip_cost_savings(), **LATE_PLAN)


def net_cost_savings(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "net_cost_savings", lambda flow: reports.net_cost_savings(flow.zip_cost_savings()), **LATE_PLAN)


def zip_delay_spend_share(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "zip_delay_spend_share", lambda flow: flow.zip_delay_spend_share(), plan_only=True)


def zip_company_delay(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "zip_company_delay", lambda flow: flow.zip_company_delay(), **LATE_PLAN)


def zip_delay_report(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "zip_delay_report", lambda flow: flow.zip_delay_report(), plan_only=True)


def top_delayed_skus(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_delayed_skus(DeliveryFlow(spark, base).late_order_lines)


def delay_by_product_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.delay_by_product_type(DeliveryFlow(spark, base).late_order_lines).orderBy(
        F.col("delayed_orders").desc(), F.col("product_type")
    )


def daily_driver_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = _stored(spark, base, "daily_driver_counts", lambda flow: reports.daily_driver_counts(flow.final_allocation), plan_only=True)
    return counts.orderBy("order_placed_date")


def cost_per_order_summary(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "cost_per_order_summary", lambda flow: reports.cost_per_order_summary(flow.vendor_allocation), **LATE_PLAN)


def daily_cost_savings(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_cost_savings(DeliveryFlow(spark, base, reuse=False).vendor_allocation)


def vendor_volume_shift(spark: SparkSession, base: str) -> DataFrame:
    return profiles.vendor_volume_shift(DeliveryFlow(spark, base, reuse=False).vendor_allocation)


def delay_reduction_metric(spark: SparkSession, base: str) -> DataFrame:
    """Late lines and delay days before reallocation, and what the new vendors' records let expect after it."""
    return _stored(spark, base, "delay_reduction_metric", lambda flow: risk.delay_reduction(flow.vendor_allocation, flow.split_reused))


def reallocation_trial_report(spark: SparkSession, base: str) -> DataFrame:
    return trial.reallocation_trial_report(Inputs(spark, base).trial_deliveries)


# -- planning --------------------------------------------------------------------
def lane_cost_curve(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    return planning.lane_cost_curve(flow.baseline, flow.offers)


def vendor_exit_impact(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    return planning.vendor_exit_impact(flow.baseline, flow.inputs.rate_card)


def hub_capacity_gap(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "hub_capacity_gap", lambda flow: planning.hub_capacity_gap(flow.handoff, flow.prepared_fleet), **LATE_PLAN)


def hub_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return planning.hub_demand_forecast(DeliveryFlow(spark, base).current_lines)


# -- profiles and audits ---------------------------------------------------------
def hub_delay_summary(spark: SparkSession, base: str) -> DataFrame:
    return profiles.hub_delay_summary(DeliveryFlow(spark, base).current_lines)


def zip_delay_summary(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    return profiles.zip_delay_summary(flow.current_lines, flow.inputs.customers, flow.frequent_customers)


def vendor_scorecard(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base, reuse=False)
    return profiles.vendor_scorecard(flow.split, flow.company_lines)


def lane_offer_coverage(spark: SparkSession, base: str) -> DataFrame:
    return profiles.lane_offer_coverage(enrich.rate_card_enrich(Inputs(spark, base).rate_card))


def lane_volume_matrix(spark: SparkSession, base: str) -> DataFrame:
    return profiles.lane_volume_matrix(DeliveryFlow(spark, base).baseline)


def lead_time_reliability(spark: SparkSession, base: str) -> DataFrame:
    return profiles.lead_time_reliability(DeliveryFlow(spark, base).lead_times)


def feed_correction_audit(spark: SparkSession, base: str) -> DataFrame:
    return profiles.feed_correction_audit(Inputs(spark, base).shipments)


def feed_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.feed_lateness_profile(Inputs(spark, base).shipments)


def order_delay_consistency(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    return profiles.order_delay_consistency(flow.current_lines, flow.headers)


def input_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    i = flow.inputs
    return profiles.input_integrity_report(
        flow.current_lines, flow.headers, i.customers, i.products, i.distances, i.fleet, i.rate_card
    )


# -- estimates and models --------------------------------------------------------
def approx_delay_percentiles_by_vendor(spark: SparkSession, base: str) -> DataFrame:
    return approx.delay_percentiles_by_vendor(DeliveryFlow(spark, base, reuse=False).split)


def approx_daily_active_drivers(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, base, "approx_daily_active_drivers", lambda flow: approx.daily_active_drivers(flow.final_allocation), plan_only=True)


def approx_top_delayed_skus(spark: SparkSession, base: str) -> DataFrame:
    return approx.heavy_delayed_skus(DeliveryFlow(spark, base).late_order_lines)


def approx_active_customers_by_zip(spark: SparkSession, base: str) -> DataFrame:
    flow = DeliveryFlow(spark, base)
    return approx.active_customers_by_zip(flow.inputs.order_headers, flow.inputs.customers)


def late_line_risk_model(spark: SparkSession, base: str) -> DataFrame:
    features = _stored(spark, base, "risk_features", lambda flow: risk.risk_features(flow.split, flow.inputs.products))
    return risk.late_line_risk(features)


def customer_reorder_model(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each held-out customer orders within 30 days of 2023-10-01."""
    flow = DeliveryFlow(spark, base)
    features = reorder.reorder_features(flow.headers, flow.current_lines, flow.inputs.products)
    return reorder.reorder_probability(store_table(features, "reorder_features"))
