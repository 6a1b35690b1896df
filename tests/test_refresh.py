"""Two allocations of one feed, published together, equal those that are published one by one."""

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dropwise.functions.joins import describe_in_place
from dropwise.plans.refresh import allocation_changes, publish_allocation, publish_before_and_after
from dropwise.plans.storage import child_dirs, intermediate_tables, work_root
from dropwise.plans.versions import read_version
from dropwise.sources.feed import LINE_COLUMNS, current_lines, lines_before_and_after
from dropwise.sources.schemas import SCHEMAS

UNTIL = datetime(2023, 9, 1)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def base(spark, sf0001, tmp_path_factory):
    """The small tables, with made-up later versions that move AWBs to other orders, before and after UNTIL."""
    folder = str(tmp_path_factory.mktemp("moved"))
    for name in ("customers", "products", "distances", "fleet", "rate_card"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    feed = spark.read.schema(SCHEMAS["shipments"]).parquet(os.path.join(sf0001, "shipments.parquet"))
    some = feed.where(F.crc32("awb_number") % 40 == 0)
    moved = some.withColumns({"order_number": F.col("order_number") + 1, "recorded_at": F.col("recorded_at") + F.expr("INTERVAL 30 DAYS")})
    feed.unionByName(moved).write.parquet(os.path.join(folder, "shipments.parquet"))
    return folder


def test_lines_of_two_moments_are_those_of_each(spark, base):
    feed = spark.read.parquet(os.path.join(base, "shipments.parquet")).select(*LINE_COLUMNS)
    with intermediate_tables(spark) as keep:
        lines = lines_before_and_after(feed, UNTIL, keep)
        assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        before = lines.where("moment != 'after'").drop("moment")
        assert rows(before) == rows(current_lines(feed.where(F.col("recorded_at") < F.lit(str(UNTIL)).cast("timestamp_ntz")))) != []
        assert rows(lines.where("moment != 'before'").drop("moment")) == rows(current_lines(feed))
        moments = lines.groupBy("order_number").agg(F.collect_set("moment").alias("m"))
        assert moments.where("array_contains(m, 'both') AND size(m) > 1").isEmpty() and not moments.where("array_contains(m, 'both')").isEmpty()


def test_versions_published_together_equal_single_ones(spark, base, tmp_path):
    together, single = (str(tmp_path / uuid.uuid4().hex) for _ in range(2))
    folder, tables = f"{work_root(spark)}/dropwise/intermediate", spark.catalog.listTables()
    left = child_dirs(spark, folder)
    assert publish_before_and_after(spark, base, together, UNTIL) == (0, 1)
    assert child_dirs(spark, folder) == left and spark.catalog.listTables() == tables
    publish_allocation(spark, base, single, UNTIL)
    publish_allocation(spark, base, single)
    both, each = [[read_version(spark, t, n) for n in (0, 1)] for t in (together, single)]
    for a, b in zip(both, each):
        assert a.drop("moment").columns == b.columns and rows(a.drop("moment")) == rows(b)
    compared = [v.where("moment != 'both' OR delay_status != 0") for v in both]
    assert rows(allocation_changes(*compared)) == rows(allocation_changes(*each)) != []


def test_rows_are_described_in_place(spark):
    """Keys that repeat, are unknown or null, and rows without a place; two descriptions of a key give two rows."""
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, "b", 3), (2, None, 4), (2, "c", 5), (None, "a", 6)], "place int, key string, id int")
    table = spark.createDataFrame([("a", 10), ("b", 20), ("b", 21)], "key string, value int")
    got = describe_in_place(df, "place", "key", lambda d: d.join(table, "key", "left"))
    assert sorted((r.id, r.value) for r in got.where("value IS NOT NULL").collect()) == [(1, 10), (2, 10), (3, 20), (3, 21), (6, 10)]
    assert sorted(r.id for r in got.where("value IS NULL").collect()) == [4, 5]
