"""Versions of stored tables, intermediate tables of a run, and what a refreshed allocation changes."""

import os
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dropwise.plans import jobs
from dropwise.plans.flow import DeliveryFlow
from dropwise.plans.refresh import DECISION, allocation_changes, publish_allocation
from dropwise.plans.storage import child_dirs, intermediate_tables, work_root
from dropwise.plans.versions import complete_versions, publish, read_version


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_readers_see_complete_versions_only(spark, table):
    with pytest.raises(FileNotFoundError):
        read_version(spark, table)
    assert publish(spark.range(3), table) == 0 and publish(spark.range(5), table) == 1
    fails = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id").cast("string")))
    with pytest.raises(Exception, match="stopped"):
        publish(fails, table)
    assert read_version(spark, table).count() == 5 and read_version(spark, table, 0).count() == 3
    assert publish(spark.range(7), table) == 2 and list(complete_versions(spark, table)) == [0, 1, 2]


def test_intermediate_tables_go_when_a_run_ends_or_fails(spark):
    folder = f"{work_root(spark)}/dropwise/intermediate"
    before = child_dirs(spark, folder)
    with pytest.raises(ValueError):
        with intermediate_tables(spark) as keep:
            assert keep(spark.range(4), "x").count() == 4 and len(child_dirs(spark, folder)) == len(before) + 1
            raise ValueError
    assert child_dirs(spark, folder) == before


def decisions(df):
    return {tuple(r) for r in df.select(*DECISION).collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_turn_one_allocation_into_the_next(spark, data_root, table, name):
    base = os.path.join(data_root, name)
    folder = f"{work_root(spark)}/dropwise/intermediate"
    before = child_dirs(spark, folder)
    publish_allocation(spark, base, table, datetime(2023, 9, 1))
    publish_allocation(spark, base, table)
    old, new = read_version(spark, table, 0), read_version(spark, table, 1)
    changes = allocation_changes(old, new).collect()
    rows = {kind: Counter(tuple(r)[:-1] for r in changes if r.change == kind) for kind in ("added", "removed")}
    assert set(rows["added"]) == decisions(new) - decisions(old) and set(rows["removed"]) == decisions(old) - decisions(new)
    assert max([*rows["added"].values(), *rows["removed"].values()]) == 1
    assert decisions(new) == decisions(DeliveryFlow(spark, base, reuse=False).final_allocation)
    assert allocation_changes(new, new.unionByName(new)).isEmpty()
    assert child_dirs(spark, folder) == before


def test_manifest_reads_one_day(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    handoff = jobs.driver_hub_handoff(spark, base)
    day, vendor, hub, driver = handoff.where("new_driver_id IS NOT NULL AND hub IS NOT NULL").select("order_placed_date", "new_vendor_id", "hub", "new_driver_id").first()
    expected = [r for r in handoff.collect() if r.order_placed_date == day and r.new_vendor_id == vendor]
    got = jobs.driver_manifest(spark, base, vendor, str(day))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected)) and got.columns == handoff.columns
    one = jobs.driver_manifest(spark, base, vendor, str(day), hub, driver)
    assert sorted(r.order_number for r in one.collect()) == sorted(r.order_number for r in expected if r.hub == hub and r.new_driver_id == driver)
    assert "PartitionFilters: [isnotnull(order_placed_date" in got._jdf.queryExecution().toString()


def test_driver_plans_carry_late_lines_and_few_columns(spark, sf0001):
    """The plan is that of the whole allocation, but stored stages hold neither on-time lines nor columns that it doesn't need."""
    with intermediate_tables(spark) as keep:
        whole, lean = DeliveryFlow(spark, sf0001, keep=keep), DeliveryFlow(spark, sf0001, keep=keep, late_only=True, plan_only=True)
        assert sorted(map(str, lean.handoff.collect())) == sorted(map(str, whole.handoff.collect())) != []
        assert lean.split_reused.where("NOT is_late").isEmpty() and "awb_number" not in lean.split_reused.columns
