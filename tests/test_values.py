"""Values of profiles, audits, estimates and models on small cases. All rows are made up here."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dropwise.operators import approx, drivers, profiles, reports, risk
from dropwise.plans import jobs
from dropwise.plans.pipeline import Run
from dropwise.sources import feed
from dropwise.sources.schemas import SHIPMENTS_RAW


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_feed_lateness(spark):
    at = dt.datetime(2023, 2, 5, 23, 59)
    raw = [(f"A{i}", 1, 1, "S", "d", "H", "01/02/23", "01/02/23", out, 1, at) for i, out in enumerate(["05/02/23", "5/2/2023", "01/02/23", "06/02/23", "junk", None])]
    assert rows(profiles.feed_lateness_profile(spark.createDataFrame(raw, SHIPMENTS_RAW))) == [(-1, 1, 0.25), (0, 2, 0.5), (4, 1, 0.25)]


def test_clean_lines_leave_out_quarantined_ones(spark):
    at = dt.datetime(2023, 2, 5)
    day = ("01/02/23", "03/02/23", "02/02/23")
    raw = [("A1", 1, 1, "S", "d", "H", *day, 1, at), ("A2", 1, 1, None, "d", "H", *day, 1, at), ("A3", 1, 1, "S", "d", "H", *day, None, at),
           ("A3", 1, 1, "S", "d", "H", *day, 0, at + dt.timedelta(1)), ("A4", 1, 1, "S", "d", "H", *day, 2, at), ("A4", 1, 1, "S", None, "H", *day, 2, at + dt.timedelta(1))]
    lines = spark.createDataFrame(raw, SHIPMENTS_RAW)
    clean = feed.clean_lines(feed.current_lines(lines), feed.quarantine(lines))
    assert rows(clean.select("awb_number", "delay")) == [("A1", 1), ("A3", 0)]


def test_integrity_counts(spark):
    make = spark.createDataFrame
    report = profiles.input_integrity_report(
        make([(1, 1, "S1", "d1"), (2, 1, "S9", None), (9, 2, None, "d9"), (1, 9, "S1", "d1")], "order_number long, customer_id long, sku_code string, driver_id string"),
        make([(1,), (2,)], "order_number long"),
        make([(1, "H1", "110001"), (2, "H1", " 110002"), (3, None, None)], "customer_id long, hub_code string, zip_code string"),
        make([("S1", D(1), D(0)), ("S2", None, None)], "sku_code string, price decimal(12,2), volume decimal(12,4)"),
        make([("H1", "110001"), ("H1", "110001")], "hub_code string, zip_code string"),
        make([("d1", "VEN-1000", D(3)), ("d2", "ven-1000", None), ("d3", None, D(3))], "driver_id string, vendor_id string, capacity decimal(12,4)"),
        make([(None,), (D(2),)], "price_per_delivery decimal(12,2)"),
    )
    assert {(r[0], r[1]): r[2] for r in report.collect()} == {
        ("shipments", "unknown_order"): 1, ("shipments", "unknown_customer"): 1, ("shipments", "unknown_sku"): 1, ("shipments", "unknown_driver"): 1,
        ("shipments", "no_distance"): 2, ("products", "null_price"): 1, ("products", "bad_volume"): 2, ("fleet", "unrated_vendor"): 2,
        ("fleet", "null_capacity"): 1, ("customers", "bad_zip"): 2, ("rate_card", "null_price"): 1,
    }


def test_estimates_are_close(spark):
    late = spark.range(1, 1001).select(F.lit("V").alias("orig_vendor_id"), F.col("id").cast("int").alias("delay")).unionByName(spark.createDataFrame([("V", 0), ("W", None)], "orig_vendor_id string, delay int"))
    assert rows(approx.delay_percentiles_by_vendor(late)) == [("V", 1000, 500, 900, 990)]
    seen = spark.range(20_000).select(F.lit(dt.date(2023, 5, 1)).alias("order_placed_date"), (F.col("id") % 5000).cast("string").alias("orig_driver_id"), (F.col("id") % 800).cast("string").alias("new_driver_id"))
    before, after = approx.daily_active_drivers(seen).first()[1:]
    assert before == pytest.approx(5000, rel=0.05) and after == pytest.approx(800, rel=0.05)
    headers = spark.range(9000).select((F.col("id") % 3000).alias("customer_id"))
    zips = spark.range(2000).select(F.col("id").alias("customer_id"), F.lit("110001").alias("zip_code"))
    per_zip = dict(rows(approx.active_customers_by_zip(headers, zips)))
    assert per_zip["110001"] == pytest.approx(2000, rel=0.05) and per_zip[None] == pytest.approx(1000, rel=0.05)
    lines = spark.range(1000).select(F.when(F.col("id") < 5, "A").when(F.col("id") < 9, "B").otherwise(F.concat(F.lit("C"), F.col("id") % 400)).alias("sku_code"), F.lit("t").alias("product_type"))
    assert rows(approx.heavy_delayed_skus(lines)) == [("A", "t", 5)]


def test_zip_delay_report(spark):
    share = spark.createDataFrame([("a", D("0.50")), ("b", D("0.10"))], "zip_code string, delay_spend_share decimal(10,2)")
    delay = spark.createDataFrame([("a", 2.5), ("c", 9.0)], "zip_code string, company_avg_delay double")
    assert rows(reports.zip_delay_report(share, delay)) == [("a", D("0.50"), 2.5), ("b", D("0.10"), None)]


def test_driver_loads(spark):
    day = dt.date(2023, 5, 1)
    handoff = spark.createDataFrame([(day, "V", "d1", D(6)), (day, "V", "d1", D(5)), (day, "V", "d2", None), (day, "V", None, D(1)), (day, "V", "d3", D(10))], "order_placed_date date, new_vendor_id string, new_driver_id string, net_volume decimal(22,2)")
    fleet = spark.createDataFrame([("d1", D(10)), ("d1", D(10)), ("d2", D(1)), ("d3", D(10))], "driver_id string, capacity decimal(12,4)")
    assert [r[2:] for r in rows(drivers.driver_load_report(handoff, fleet))] == [("d1", 2, D(11), D(10), True), ("d2", 1, None, D(1), None), ("d3", 1, D(10), D(10), False)]


def test_risk_model_ranks_held_out_lines(spark):
    rng = random.Random(2)
    data = []
    for i in range(1500):
        levels = {c: rng.choice("ab") for c in risk.CATEGORICAL}
        data.append({"awb_number": f"AWB{i:05d}", **levels, **{c: float(rng.randrange(3)) for c in risk.NUMERIC}, "label": float(rng.random() < (0.8 if levels[risk.CATEGORICAL[0]] == "a" else 0.2))})
    features = spark.createDataFrame(data)
    scored = risk.late_line_risk(features).join(features, "awb_number").collect()
    assert {r["awb_number"] for r in scored} == {r["awb_number"] for r in features.where(risk.is_held_out()).collect()}
    mean = lambda level: sum(r["late_probability"] for r in scored if r[risk.CATEGORICAL[0]] == level) / sum(r[risk.CATEGORICAL[0]] == level for r in scored)
    assert mean("a") == pytest.approx(0.8, abs=0.08) and mean("b") == pytest.approx(0.2, abs=0.08)


def test_a_sample_larger_than_the_table_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert rows(jobs.reference_sample_allocation(spark, base)) == rows(jobs.final_allocation(spark, base))


def test_a_stopped_run_goes_on_where_it_stopped(spark, data_root, tmp_path):
    base, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "run")
    first = Run(spark, base, folder)
    assert first.execute(stop_after="vendor_allocation") is None and "vendor_allocation" in first.computed
    second = Run(spark, base, folder)
    result = second.execute()
    assert not set(first.computed) & set(second.computed) and "final_allocation" in second.computed
    assert rows(result) == rows(jobs.final_allocation(spark, base))
    third = Run(spark, base, folder)
    assert rows(third.execute()) == rows(result) and third.computed == []
