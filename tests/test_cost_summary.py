"""The cost summary stores what its stages share, and returns what computing every stage anew gives."""

import os

import pytest
from pyspark.sql import functions as F

from dropwise.operators import reports
from dropwise.plans import jobs
from dropwise.plans.flow import DeliveryFlow
from dropwise.sources.schemas import SCHEMAS


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    for name in ("customers", "products", "distances", "fleet", "rate_card"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return tmp_path


def _rows(df):
    return sorted(map(str, df.collect()))


def test_odd_lines_count_as_before(spark, sf0001, folder):
    """Made-up feed: rows that come twice, and rows without product, driver, delay, hub or promised day."""
    feed = spark.read.schema(SCHEMAS["shipments"]).parquet(os.path.join(sf0001, "shipments.parquet"))
    odd = ("sku_code", "driver_id", "delay", "hub", "promised_delivery_date")
    row = F.pmod(F.crc32("awb_number"), F.lit(40))
    feed = feed.withColumns({c: F.when(row != k, F.col(c)) for k, c in enumerate(odd)})
    feed.unionByName(feed.where(row > 30)).write.parquet(str(folder / "shipments.parquet"))
    got = jobs.cost_per_order_summary(spark, str(folder))
    assert not [f for f in got.inputFiles() if "shipments" in f]
    expect = reports.cost_per_order_summary(DeliveryFlow(spark, str(folder), reuse=False).vendor_allocation)
    assert got.columns == expect.columns and _rows(got) == _rows(expect) != []


def test_no_lines_give_no_rows(spark, folder):
    spark.createDataFrame([], SCHEMAS["shipments"]).write.parquet(str(folder / "shipments.parquet"))
    assert jobs.cost_per_order_summary(spark, str(folder)).isEmpty()
