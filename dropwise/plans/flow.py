"""The delivery optimisation as one lazily built chain of stages.

``DeliveryFlow`` wires the operators together for one set of inputs. Every stage
is a DataFrame built on first use; stages that several later stages read (the
split lines, the vendor allocation and the driver hand-off) are checkpointed to
the shared folder so their lineage is computed once and cut there.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.functions.joins import frequent_keys, null_safe_join
from dropwise.operators import drivers, enrich, reports, rfm, vendors
from dropwise.operators.sampling import shipment_sample
from dropwise.plans.storage import new_table_path, store
from dropwise.sources import feed
from dropwise.sources.tables import Inputs


#: What driver plans and reports read of a line; the rest is only shown in tables of whole lines.
PLAN_COLUMNS = (
    "order_number",
    "customer_id",
    "sku_code",
    "orig_driver_id",
    "hub",
    "order_placed_date",
    "delay",
    "net_volume",
    "weight_bucket",
    "promised_lead_time",
    "distance_category",
    "orig_vendor_id",
    "orig_vendor_lead_time",
    "orig_order_delivery_price",
    "is_late",
)


class DeliveryFlow:
    def __init__(
        self,
        spark: SparkSession,
        base: str,
        settings: Settings = DEFAULTS,
        sampled: bool = False,
        reuse: bool = True,
        keep: Callable[[DataFrame, str], DataFrame] | None = None,
        until: datetime | None = None,
        late_only: bool = False,
        plan_only: bool = False,
    ):
        """`keep` stores shared stages (see `intermediate_tables`); `until` leaves out feed rows recorded at that time or later.

        Jobs whose result doesn't depend on on-time lines set `late_only`, and those that need no more than `PLAN_COLUMNS` of
        a line set `plan_only`, so that nothing else is shuffled and stored.
        """
        self.spark = spark
        self.inputs = Inputs(spark, base)
        self.settings = settings
        self.sampled = sampled
        self.reuse = reuse
        self.keep = keep
        self.until = until
        self.late_only = late_only
        self.plan_only = plan_only

    def over(self, lines: DataFrame, **options) -> DeliveryFlow:
        """A flow over the same inputs that allocates the given current lines. Both store their stages in one place."""
        flow = DeliveryFlow(self.spark, self.inputs.base, self.settings, reuse=self.reuse, keep=self.keep, **options)
        flow.lines, flow.frequent_customers = lines, self.frequent_customers
        return flow

    # -- shared stages ---------------------------------------------------
    def _reused(self, df: DataFrame, name: str) -> DataFrame:
        """Store a stage read by several later stages in the shared folder and read it back.

        The stage is computed once, its lineage is cut, and a lost executor only
        costs re-reading files, not recomputing the upstream chain.
        """
        if not self.reuse:
            return df
        if self.keep is not None:
            return self.keep(df, name)
        return store(df, new_table_path(self.spark, f"stage-{name}"))

    @cached_property
    def feed_rows(self) -> DataFrame:
        shipments = self.inputs.shipments
        return shipments if self.until is None else shipments.where(feed.recorded_before(self.until))

    @cached_property
    def current_lines(self) -> DataFrame:
        return feed.current_lines(self.feed_rows)

    @cached_property
    def headers(self) -> DataFrame:
        return feed.order_headers(self.inputs.order_headers)

    @cached_property
    def lines(self) -> DataFrame:
        """The lines every allocation reads: all current lines, or the seeded sample.

        Volumes, lines and customer values are all computed from them. If plans need few columns, these are stored.
        """
        if self.sampled:
            return shipment_sample(self.current_lines, self.settings)
        if self.plan_only:
            return self._reused(self.current_lines.drop("awb_number", "recorded_at"), "lines")
        return self.current_lines

    @cached_property
    def frequent_customers(self) -> DataFrame:
        """Customers with the most feed rows, whom joins treat apart."""
        frequent = frequent_keys(self.inputs.shipments, "customer_id")
        return self.keep(frequent, "frequent_customers") if self.keep else frequent

    @cached_property
    def prepared_fleet(self) -> DataFrame:
        return enrich.fleet_prepare(self.inputs.fleet, self.settings)

    @cached_property
    def offers(self) -> DataFrame:
        return enrich.rate_card_enrich(self.inputs.rate_card, self.settings)

    # -- RFM ---------------------------------------------------------------
    @cached_property
    def customer_orders(self) -> DataFrame:
        return self._reused(rfm.customer_orders(self.headers), "customer_orders")

    @cached_property
    def recency(self) -> DataFrame:
        return rfm.recency(self.customer_orders)

    @cached_property
    def frequency(self) -> DataFrame:
        return rfm.frequency(self.customer_orders)

    @cached_property
    def monetary(self) -> DataFrame:
        bought = self.lines if self.sampled or self.plan_only else feed.latest_versions(self.feed_rows.select("awb_number", *rfm.BOUGHT, "recorded_at"))
        return rfm.monetary(bought, self.inputs.products, self._reused)

    @cached_property
    def customer_ranks(self) -> DataFrame:
        return rfm.customer_ranks(self.inputs.customers, self.recency, self.frequency, self.monetary)

    @cached_property
    def rfm_score(self) -> DataFrame:
        return rfm.score(self.customer_ranks)

    @cached_property
    def rfm_normalized(self) -> DataFrame:
        return rfm.normalized(self.rfm_score)

    @cached_property
    def zip_rfm(self) -> DataFrame:
        return rfm.zip_scores(self.rfm_normalized)

    @cached_property
    def priority_zips(self) -> DataFrame:
        return rfm.priority_zips(self.zip_rfm, self.settings)

    # -- enrichment ------------------------------------------------------
    @cached_property
    def volume(self) -> DataFrame:
        return enrich.shipment_volume(self.lines, self.inputs.products, self.settings)

    @cached_property
    def lead_times(self) -> DataFrame:
        return enrich.shipment_lead_times(self.volume)

    @cached_property
    def baseline(self) -> DataFrame:
        i = self.inputs
        return enrich.enriched_lines(
            self.lines, i.products, i.customers, i.distances, i.fleet, i.rate_card, self.settings, self.frequent_customers
        )

    @cached_property
    def split(self) -> DataFrame:
        split = vendors.delay_split(self.baseline)
        split = split.where("is_late") if self.late_only else split
        return split.select(*PLAN_COLUMNS) if self.plan_only else split

    @cached_property
    def split_reused(self) -> DataFrame:
        return self._reused(self.split, "split")

    @cached_property
    def company_orders(self) -> DataFrame:
        return vendors.company_fault_orders(self.split_reused)

    @cached_property
    def company_lines(self) -> DataFrame:
        return vendors.company_fault_shipments(self.split_reused, self.company_orders)

    @cached_property
    def vendor_lines(self) -> DataFrame:
        return vendors.vendor_fault_shipments(self.split_reused, self.company_orders)

    @cached_property
    def company_alloc(self) -> DataFrame:
        return vendors.realloc_company_fault(self.company_lines, self.offers, self.settings)

    @cached_property
    def vendor_alloc(self) -> DataFrame:
        return vendors.realloc_vendor_fault(self.vendor_lines, self.offers, self.settings)

    @cached_property
    def vendor_allocation(self) -> DataFrame:
        return vendors.vendor_allocation(self.split_reused, self.company_alloc, self.vendor_alloc)

    @cached_property
    def vendor_allocation_reused(self) -> DataFrame:
        """As `vendor_allocation`. Only late lines are stored: on-time lines are read from the split, which is stored already."""
        company, vendor = self._reused(self.company_alloc, "company_allocation"), self._reused(self.vendor_alloc, "vendor_allocation")
        return vendors.vendor_allocation(self.split_reused, company, vendor)

    # -- drivers ---------------------------------------------------------
    @cached_property
    def rollup(self) -> DataFrame:
        return drivers.delayed_order_rollup(self.vendor_allocation_reused, self.inputs.customers, self.frequent_customers)

    @cached_property
    def load_sequence(self) -> DataFrame:
        return drivers.order_load_sequence(self._reused(self.rollup, "rollup"), self._reused)

    @cached_property
    def ladder(self) -> DataFrame:
        return drivers.fleet_capacity_ladder(self.prepared_fleet)

    @cached_property
    def matched(self) -> DataFrame:
        return drivers.driver_match(self.load_sequence, self.ladder)

    @cached_property
    def ranked(self) -> DataFrame:
        return drivers.driver_hub_rank(self.matched)

    @cached_property
    def handoff(self) -> DataFrame:
        return drivers.driver_hub_handoff(self.ranked)

    @cached_property
    def handoff_reused(self) -> DataFrame:
        return self.handoff

    @cached_property
    def final_allocation(self) -> DataFrame:
        return drivers.final_allocation(self.vendor_allocation_reused, self.handoff_reused)

    # -- reports ---------------------------------------------------------
    def priority_zip_shipments(self, final: DataFrame | None = None) -> DataFrame:
        final = self.final_allocation if final is None else final
        return reports.priority_zip_shipments(final, self.inputs.customers, self.priority_zips, self.frequent_customers)

    def priority_zip_final(self) -> DataFrame:
        """As `priority_zip_shipments`. Drivers depend on all late orders, but whole lines are only allocated for the orders that
        have a line of a customer in a priority zip: with all their lines, as volumes and failing vendors are those of the order.
        """
        lines = self._reused(self.current_lines, "lines")
        plan = self.over(lines, late_only=True, plan_only=True)
        zips = self._reused(plan.priority_zips, "priority_zips")
        theirs = reports.priority_zip_shipments(lines.select("order_number", "customer_id"), self.inputs.customers, zips, self.frequent_customers)
        orders = self._reused(theirs.select("order_number").distinct(), "priority_orders")
        few = self.over(null_safe_join(lines, orders, ["order_number"], "left_semi"))
        final = drivers.final_allocation(few.vendor_allocation_reused, plan.handoff)
        return reports.priority_zip_shipments(final, self.inputs.customers, zips, self.frequent_customers)

    def priority_zip_allocation(self) -> DataFrame:
        """Lines of the priority zips with their vendors: all that cost and delay reports need, without the drivers."""
        return self.priority_zip_shipments(self.vendor_allocation_reused)

    def order_costs(self, prio: DataFrame | None = None) -> DataFrame:
        prio = self.priority_zip_allocation() if prio is None else prio
        return reports.order_costs(prio, self.inputs.products, self.settings)

    def zip_cost_savings(self, prio: DataFrame | None = None) -> DataFrame:
        return reports.zip_cost_savings(self.order_costs(prio))

    def zip_delay_spend_share(self, prio: DataFrame | None = None) -> DataFrame:
        prio = self.priority_zip_allocation() if prio is None else prio
        return reports.zip_delay_spend_share(prio, self.inputs.products)

    def zip_company_delay(self) -> DataFrame:
        return reports.zip_company_delay(self.company_lines, self.inputs.customers, self.priority_zips, self.frequent_customers)

    def zip_delay_report(self, prio: DataFrame | None = None) -> DataFrame:
        return reports.zip_delay_report(self.zip_delay_spend_share(prio), self.zip_company_delay())

    @cached_property
    def late_order_lines(self) -> DataFrame:
        return reports.late_order_lines(self.lines, self.headers, self.inputs.products)

    def rfm_features(self) -> DataFrame:
        """Per customer: days since the last order (to the latest order day), orders and monetary value."""
        latest = self.headers.agg(F.max("order_placed_date").alias("__today"))
        return (
            self.recency.join(self.frequency, "customer_id")
            .join(self.monetary, "customer_id", "left")
            .crossJoin(F.broadcast(latest))
            .select(
                "customer_id",
                F.datediff("__today", "last_order_date").alias("recency_days"),
                "order_count",
                F.coalesce(F.col("total_monetary_value"), F.lit(0)).alias("monetary"),
            )
        )
