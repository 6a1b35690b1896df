"""The end-to-end delivery optimisation run, restartable stage by stage.

Each stage is stored below the run folder as ``<stage>/attempt-<id>``. A stage
whose write committed (``_SUCCESS`` present) is read back instead of being
recomputed, so a run stopped at any point resumes at the first unfinished stage
and no stage is applied twice. Later stages read the stored earlier stages, so
every stage boundary also cuts the lineage.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from dropwise.config import DEFAULTS, Settings
from dropwise.functions.joins import frequent_keys
from dropwise.operators import drivers, enrich, reports, rfm, vendors
from dropwise.plans.storage import completed_attempt, input_mark, store, work_root
from dropwise.sources import feed
from dropwise.sources.tables import Inputs

STAGES = (
    "current_lines",
    "customer_rfm",
    "zip_rfm",
    "priority_zips",
    "vendor_allocation",
    "final_allocation",
    "priority_zip_shipments",
    "zip_cost_savings",
    "net_cost_savings",
    "zip_delay_report",
    "top_delayed_skus",
    "delay_by_product_type",
    "daily_driver_counts",
)


class Run:
    """One restartable run over the tables in ``base``, stored in ``run_dir``."""

    def __init__(self, spark: SparkSession, base: str, run_dir: str | None = None, settings: Settings = DEFAULTS):
        self.spark = spark
        self.inputs = Inputs(spark, base)
        self.settings = settings
        if run_dir is None:
            # New input files or settings start a new run; the same ones resume the run that they began.
            tag = hashlib.sha1(f"{base}\n{settings}\n{input_mark(spark, base)}".encode()).hexdigest()[:12]
            run_dir = f"{work_root(spark)}/dropwise/runs/{tag}"
        self.run_dir = run_dir.rstrip("/")
        self.computed: list[str] = []

    def stage(self, name: str, build) -> DataFrame:
        """Read a committed stage, or build, store and read it."""
        stage_dir = f"{self.run_dir}/{name}"
        done = completed_attempt(self.spark, stage_dir)
        if done is None:
            store(build(), f"{stage_dir}/attempt-{uuid.uuid4().hex}")
            self.computed.append(name)
            done = completed_attempt(self.spark, stage_dir)
        return self.spark.read.parquet(done)

    def execute(self, stop_after: str | None = None) -> DataFrame | None:
        i, s = self.inputs, self.settings
        lines = self.stage("current_lines", lambda: feed.current_lines(i.shipments))
        headers = feed.order_headers(i.order_headers)

        orders = self.stage("customer_orders", lambda: rfm.customer_orders(headers))
        frequent = self.stage("frequent_customers", lambda: frequent_keys(lines, "customer_id"))

        def customer_rfm():
            spend = rfm.monetary(lines, i.products, lambda totals, name: self.stage(name, lambda: totals))
            ranks = rfm.customer_ranks(i.customers, rfm.recency(orders), rfm.frequency(orders), spend)
            return rfm.normalized(rfm.score(ranks))

        norm = self.stage("customer_rfm", customer_rfm)
        if stop_after == "customer_rfm":
            return None
        zips = self.stage("zip_rfm", lambda: rfm.zip_scores(norm))
        prio = self.stage("priority_zips", lambda: rfm.priority_zips(zips, s))
        if stop_after == "priority_zips":
            return None

        def split():
            return vendors.delay_split(enrich.enriched_lines(lines, i.products, i.customers, i.distances, i.fleet, i.rate_card, s, frequent))

        late_split = self.stage("delay_split", split)
        offers = enrich.rate_card_enrich(i.rate_card, s)
        alloc = self.stage("vendor_allocation", lambda: vendors.allocate_vendors(late_split, offers, s))
        if stop_after == "vendor_allocation":
            return None

        def final():
            rollup = self.stage("delayed_orders", lambda: drivers.delayed_order_rollup(alloc, i.customers, frequent))
            seq = drivers.order_load_sequence(rollup, lambda bounds, name: self.stage(name, lambda: bounds))
            ladder = drivers.fleet_capacity_ladder(enrich.fleet_prepare(i.fleet, s))
            handoff = drivers.driver_hub_handoff(drivers.driver_hub_rank(drivers.driver_match(seq, ladder)))
            return drivers.final_allocation(alloc, handoff)

        final_alloc = self.stage("final_allocation", final)
        if stop_after == "final_allocation":
            return None
        prio_lines = self.stage("priority_zip_shipments", lambda: reports.priority_zip_shipments(final_alloc, i.customers, prio, frequent))
        per_zip = self.stage("zip_cost_savings", lambda: reports.zip_cost_savings(reports.order_costs(prio_lines, i.products, s)))
        self.stage("net_cost_savings", lambda: reports.net_cost_savings(per_zip))

        def zip_delay():
            faulty = vendors.company_fault_orders(late_split)
            company = vendors.company_fault_shipments(late_split, faulty)
            share = reports.zip_delay_spend_share(prio_lines, i.products)
            return reports.zip_delay_report(share, reports.zip_company_delay(company, i.customers, prio, frequent))

        self.stage("zip_delay_report", zip_delay)
        late_lines = reports.late_order_lines(lines, headers, i.products)
        self.stage("top_delayed_skus", lambda: reports.top_delayed_skus(late_lines, s))
        self.stage("delay_by_product_type", lambda: reports.delay_by_product_type(late_lines))
        self.stage("daily_driver_counts", lambda: reports.daily_driver_counts(final_alloc))
        return final_alloc


def delivery_optimization_run(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Run every stage over the whole input (no sample) and return the final allocation."""
    return Run(spark, base, run_dir).execute()
