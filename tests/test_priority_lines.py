"""Priority-zip lines are allocated as part of all lines, though only their own orders' lines are kept whole."""

from __future__ import annotations

from dataclasses import replace

from dropwise.config import DEFAULTS
from dropwise.plans.flow import DeliveryFlow


def test_lines_of_priority_zips_are_those_of_the_whole_allocation(spark, sf0001):
    settings = replace(DEFAULTS, top_zips=spark.read.parquet(f"{sf0001}/customers.parquet").select("zip_code").distinct().count() * 9 // 10)
    whole_splits = []

    def keep(df, name):
        stored = df.localCheckpoint()
        if name == "split" and "awb_number" in df.columns:
            whole_splits.append(stored.count())
        return stored

    flow = DeliveryFlow(spark, sf0001, settings, keep=keep)
    found = flow.priority_zip_final()
    rows = sorted(map(repr, found.collect()))
    assert len(whole_splits) == 1 and len(rows) <= whole_splits[0] < flow.current_lines.where("delay IS NOT NULL").count()
    whole = DeliveryFlow(spark, sf0001, settings, keep=lambda df, name: df.localCheckpoint()).priority_zip_shipments()
    assert found.columns == whole.columns
    assert any("delay_status=1" in row or "delay_status=2" in row for row in rows)
    assert rows == sorted(map(repr, whole.collect()))
