"""Hand-worked cases of vendor choice and driver loading."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from dropwise.operators import drivers, enrich, vendors

LINE_SCHEMA = (
    "awb_number string, order_number bigint, customer_id bigint, sku_code string, orig_driver_id string, "
    "hub string, order_placed_date date, delay int, net_volume decimal(22,2), weight_bucket string, "
    "distance_category string, promised_lead_time int, orig_vendor_id string"
)

# Offers on the single lane (A, 0-5): vendor, price, lead time.
OFFERS = [("VEN-1000", "50", 2), ("VEN-2000", "40", 5), ("VEN-3000", "50", 3), ("VEN-4000", "90", 1)]


def _offers(spark, extra=()):
    rows = [(v, "A", "0-5", lt, D(p)) for v, p, lt in list(OFFERS) + list(extra)]
    card = spark.createDataFrame(
        rows, "vendor_id string, weight_bucket string, distance_category string, lead_time int, price_per_delivery decimal(12,2)"
    )
    return enrich.rate_card_enrich(card)


def _lines(spark, rows):
    full = [(f"AWB{i}", order, 1, "S", "d", "H", None, delay, D("1"), "A", "0-5", promised, inc) for i, (order, inc, promised, delay) in enumerate(rows)]
    return spark.createDataFrame(full, LINE_SCHEMA)


def _allocate(spark, rows, extra=()):
    offers = _offers(spark, extra)
    baseline = enrich.shipment_baseline_price(_lines(spark, rows), offers)
    return vendors.allocate_vendors(vendors.delay_split(baseline), offers)


def test_vendor_choice_one_line_per_order(spark):
    rows = [
        (1, "VEN-2000", 3, 0),
        (2, "VEN-2000", 3, 2),
        (3, "VEN-4000", 3, 2),
        (4, "VEN-2000", 5, 1),
        (5, "VEN-4000", 1, 1),
        (6, "VEN-2000", 0, 1),
        (7, "VEN-5000", 5, 1),
        (8, "VEN-2000", 3, None),
    ]
    got = {r["order_number"]: (r["delay_status"], r["new_vendor_id"]) for r in _allocate(spark, rows).collect()}
    assert got == {
        1: (0, "VEN-2000"),
        2: (1, "VEN-1000"),
        3: (2, "VEN-3000"),
        4: (2, "VEN-3000"),
        5: (2, "VEN-4000"),
        6: (1, None),
        7: (2, "VEN-2000"),
    }


def test_exclusion_covers_the_order(spark):
    got = _allocate(spark, [(1, "VEN-1000", 3, 1), (1, "VEN-3000", 3, 1)]).collect()
    assert sorted(r["new_vendor_id"] for r in got) == ["VEN-4000", "VEN-4000"]


def test_line_vanishes_when_all_candidates_excluded(spark):
    got = _allocate(spark, [(1, "VEN-4000", 1, 1), (1, "VEN-4000", 3, 1)]).collect()
    assert [(r["promised_lead_time"], r["new_vendor_id"]) for r in got] == [(3, "VEN-3000")]


def test_full_tie_duplicates(spark):
    extra = [("VEN-6000", "10", 1), ("VEN-7000", "10", 1)]
    got = _allocate(spark, [(2, "VEN-2000", 3, 2)], extra).collect()
    assert sorted(r["new_vendor_id"] for r in got) == ["VEN-6000", "VEN-7000"]


def _ladder(spark):
    fleet = spark.createDataFrame(
        [("VEN-1", "d1", 9, D("30"), None), ("VEN-1", "d2", 8, D("30"), None), ("VEN-1", "d3", 7, D("30"), None)],
        "vendor_id string, driver_id string, driver_rating int, capacity decimal(12,4), x string",
    )
    return drivers.fleet_capacity_ladder(fleet)


def test_ladder_in_ranges_equals_the_plain_window(spark):
    """One vendor, ids of several lengths, repeated drivers and missing capacities."""
    ids = [f"driver{i * 37 % 5000:07d}" for i in range(400)] + ["a", "driver", "driver00001"]
    rows = [("V" if i % 50 else None, d, 4 + i % 3, None if i % 9 == 0 else D(i % 23)) for i, d in enumerate(ids)]
    fleet = spark.createDataFrame(rows + rows[5:30], "vendor_id string, driver_id string, driver_rating int, capacity decimal(12,4)")
    w = Window.partitionBy("vendor_id").orderBy(F.col("driver_rating").desc(), F.col("driver_id").asc())
    expected = fleet.withColumn("cumul_capacity", F.sum("capacity").over(w).cast("decimal(22,4)"))
    got = drivers.fleet_capacity_ladder(fleet)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def _rollup(spark, day=dt.date(2023, 2, 1)):
    rows = [(1, "H1", 10), (2, "H1", 12), (3, "H2", 5), (4, "H2", 28), (5, "H3", 30), (6, "H3", 40)]
    return spark.createDataFrame(
        [(o, D(v), h, day, 1, "VEN-1", "A", "0-5", "Z") for o, h, v in rows],
        "order_number bigint, net_volume decimal(22,2), hub string, order_placed_date date, customer_id bigint, "
        "new_vendor_id string, weight_bucket string, distance_category string, zip_code string",
    )


def test_driver_loading(spark):
    seq = drivers.order_load_sequence(_rollup(spark))
    handoff = drivers.driver_hub_handoff(drivers.driver_hub_rank(drivers.driver_match(seq, _ladder(spark))))
    got = {r["order_number"]: r for r in handoff.collect()}
    assert [float(got[o]["day_cum_volume"]) for o in range(1, 7)] == [10, 22, 27, 55, 85, 125]
    assert [got[o]["driver_id"] for o in range(1, 7)] == ["d1", "d1", "d1", "d2", "d3", None]
    assert [got[o]["hub_driver_rank"] for o in range(1, 7)] == [1, 1, 1, 2, 2, 1]
    assert [got[o]["new_driver_id"] for o in range(1, 7)] == ["d1", "d1", "d2", "d2", "d3", "d3"]
    assert [got[o]["lag_hub"] for o in range(1, 7)] == ["H1", "H1", "H1", "H2", "H2", "H3"]
    per_hub = {r["order_number"]: r["driver_id"] for r in drivers.driver_match_per_hub(seq, _ladder(spark)).collect()}
    assert [per_hub[o] for o in range(1, 7)] == ["d1", "d1", "d1", "d2", "d1", "d3"]


def test_null_day_hands_nothing_off(spark):
    seq = drivers.order_load_sequence(_rollup(spark, day=None))
    handoff = drivers.driver_hub_handoff(drivers.driver_hub_rank(drivers.driver_match(seq, _ladder(spark))))
    got = {r["order_number"]: r for r in handoff.collect()}
    assert [got[o]["new_driver_id"] for o in range(1, 7)] == [got[o]["driver_id"] for o in range(1, 7)]


def test_interval_join_equals_brute_force(spark):
    """The bucketed interval join picks the same driver as scanning every candidate."""
    import random

    rnd = random.Random(5)
    fleet_rows = []
    for v in ("V1", "V2"):
        for i in range(40):
            cap = None if rnd.random() < 0.1 else D(str(rnd.choice([0, 1, 5, 30, 250])))
            fleet_rows.append((v, f"{v}-d{i:02d}", rnd.randint(4, 10), cap, None))
    fleet_rows.append(fleet_rows[3])  # a repeated fleet row
    fleet = spark.createDataFrame(fleet_rows, "vendor_id string, driver_id string, driver_rating int, capacity decimal(12,4), x string")
    ladder = drivers.fleet_capacity_ladder(fleet)
    orders = [(i, rnd.choice(["V1", "V2", "V3", None]), D(str(rnd.randint(-5, 3000))) if rnd.random() > 0.05 else None) for i in range(300)]
    seq = spark.createDataFrame(
        [(o, v, "H", None, vol, vol, vol, "H", 1) for o, v, vol in orders],
        "order_number bigint, new_vendor_id string, hub string, order_placed_date date, net_volume decimal(22,2), "
        "hub_cum_volume decimal(22,2), day_cum_volume decimal(22,2), lag_hub string, hub_index int",
    )
    got = {r["order_number"]: (r["driver_id"], r["cumul_capacity"]) for r in drivers.driver_match(seq, ladder).collect()}
    lad = [r.asDict() for r in ladder.collect()]
    for o, v, vol in orders:
        cands = [r for r in lad if v is not None and r["vendor_id"] == v and vol is not None and r["cumul_capacity"] is not None and r["cumul_capacity"] >= vol]
        if not cands:
            assert got[o] == (None, None), o
            continue
        best = min(cands, key=lambda r: (r["cumul_capacity"], -r["driver_rating"], r["driver_id"]))
        assert got[o] == (best["driver_id"], best["cumul_capacity"]), o
