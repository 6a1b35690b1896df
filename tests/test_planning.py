"""Hand-worked cases of the planning reports, the trial report, input cleaning and the reorder model."""

import datetime as dt
from decimal import Decimal as D

from dropwise.operators import planning, reorder
from dropwise.operators.trial import reallocation_trial_report
from dropwise.sources import cleaning
from dropwise.sources.schemas import CUSTOMERS, ORDER_HEADERS, PRODUCTS, TRIAL_DELIVERIES

BASELINE = "orig_vendor_id string, weight_bucket string, distance_category string, promised_lead_time int, orig_order_delivery_price decimal(12,2)"
OFFERS = "vendor_id string, weight_bucket string, distance_category string, lead_time int, price_per_delivery decimal(12,2), vendor_rating decimal(3,1)"


def _offers(spark):
    return spark.createDataFrame(
        [
            ("V1", "A", "0-5", 3, D("10.00"), D("4.0")),
            ("V2", "A", "0-5", 3, D("10.00"), D("4.5")),  # wins the tie by its rating
            ("V0", "A", "0-5", 3, D("10.00"), None),
            ("V3", "A", "0-5", 1, D("20.00"), D("3.0")),
            ("V3", "A", "0-5", 1, None, D("3.0")),
            ("V1", "B", "0-5", 2, D("7.00"), D("4.0")),
        ],
        OFFERS,
    )


def test_cheapest_offer_keeps_the_promise(spark):
    lines = [("V1", "A", "0-5", p, None) for p in (0, 1, 2, 3, 3, None)] + [("V1", None, "0-5", 3, None)]
    got = {tuple(r) for r in planning.lane_cost_curve(spark.createDataFrame(lines, BASELINE), _offers(spark)).collect()}
    assert got == {
        ("A", "0-5", 0, 1, None, None, None),
        ("A", "0-5", 1, 1, "V3", D("20.00"), 1),
        ("A", "0-5", 2, 1, "V3", D("20.00"), 1),
        ("A", "0-5", 3, 2, "V2", D("10.00"), 3),
        ("A", "0-5", None, 1, None, None, None),
        (None, "0-5", 3, 1, None, None, None),
    }


def test_vendor_exit_counts_lines_without_another_vendor(spark):
    lines = [
        ("v1", "A", "0-5", 3, D("12.00")),  # V2 or V0 for 10
        ("V1", "A", "0-5", 1, D("12.00")),  # V3 for 20
        ("V1", "A", "0-5", 3, None),
        ("V1", "B", "0-5", 2, D("7.00")),  # only V1
        ("V1", "B", "0-5", 1, D("7.00")),  # nobody in time
        ("V9", "C", "0-5", 9, D("7.00")),
        (None, "A", "0-5", 3, D("7.00")),
    ]
    got = {tuple(r) for r in planning.vendor_exit_impact(spark.createDataFrame(lines, BASELINE), _offers(spark)).collect()}
    assert got == {("V1", 5, 3, 1, D("6.00")), ("V9", 1, 0, 0, None)}


def test_capacity_counts_each_driver_once_a_hub(spark):
    day = dt.date(2023, 5, 1)
    orders = [("H1", day, "d1", D("5.00")), ("H1", day, "d1", D("6.50")), ("H1", day, None, D("2.00")), ("H2", day, "d1", None), (None, None, "d9", D("1.00"))]
    handoff = spark.createDataFrame(orders, "hub string, order_placed_date date, new_driver_id string, net_volume decimal(22,2)")
    fleet = spark.createDataFrame([("d1", D("10.0000")), ("d1", D("10.0000")), ("d2", D("99.0000"))], "driver_id string, capacity decimal(12,4)")
    got = {tuple(r) for r in planning.hub_capacity_gap(handoff, fleet).collect()}
    assert got == {
        ("H1", day, 3, D("13.50"), D("2.00"), 1, D("10.0000"), D("3.5000")),
        ("H2", day, 1, D("0.00"), D("0.00"), 1, D("10.0000"), D("-10.0000")),
        (None, None, 1, D("1.00"), D("0.00"), 1, D("0.0000"), D("1.0000")),
    }


def test_forecast_knows_nothing_of_the_last_six_days(spark):
    first = dt.date(2023, 7, 1)
    placed = lambda days: spark.createDataFrame([("h1" if k % 2 else "H1", first + dt.timedelta(d)) for k, d in enumerate(days)] + [(None, first)], "hub string, order_placed_date date")
    run = lambda days: {r["order_placed_date"]: r for r in planning.hub_demand_forecast(placed(days), "2023-07-01", "2023-07-20").collect()}
    base, changed = run([-7, -7, -13, -14, 0, 5]), run([-7, -7, -13, -14, 0, 5, 6, 6, 6])
    assert len(base) == 20 and base[first]["actual_lines"] == 1
    assert base[first]["expected_lines"] == 3 / 7
    same = [d for d in base if base[d]["expected_lines"] == changed[d]["expected_lines"]]
    assert same == [d for d in base if not 7 <= (d - first).days - 6 <= 13]


def test_trial_report(spark):
    def order(n, arm, hub, driver, day, late, price="10.00"):
        promised = dt.date(2024, 1, day)
        return (n, 1, arm, hub, "V", driver, promised, promised, None if late is None else dt.datetime(2024, 1, day + late, 9), D(price))

    rows = [
        order(1, "current", "H1", "a", 5, 2),
        order(1, "current", "H1", "a", 5, 2),  # repeated row
        order(2, " Current ", "H1", "b", 3, 4, "10.01"),
        order(3, "reallocated", "H1", "a", 5, 1),
        order(4, "reallocated", "H1", "a", 7, -1),
        order(5, "reallocated", "H2", "a", 5, None),
        order(6, "manual", "H1", "c", 5, 3),
    ]
    got = {(r["hub"], r["allocation"]): tuple(r)[2:] for r in reallocation_trial_report(spark.createDataFrame(rows, TRIAL_DELIVERIES)).collect()}
    error = (2 / 2 + 0.5 / 2) ** 0.5
    assert got == {
        ("H1", "current"): (2, 0, 1.0, 3.0, D("10.01"), 2.0, None, None),
        ("H1", "reallocated"): (2, 0, 0.5, 0.5, D("10.00"), 1.0, 2.5, error),
        ("H2", "reallocated"): (1, 1, None, None, D("10.00"), None, None, None),
        (None, "current"): (2, 0, 1.0, 3.0, D("10.01"), 2.0, None, None),
        (None, "reallocated"): (3, 1, 0.5, 0.5, D("10.00"), 1.0, 2.5, error),
    }


def test_cleaning_logs_every_correction_once(spark):
    customers = spark.createDataFrame([(1, "110011 ", "in-01"), (2, "110011 ", "IN-01"), (3, "\t", None), (4, "11 0011", "IN-02\r\n")], CUSTOMERS)
    log = {tuple(r) for r in cleaning.corrections("customers", customers).collect()}
    assert log == {
        ("customers", "zip_code", "110011 ", "110011", 2),
        ("customers", "zip_code", "\t", None, 1),
        ("customers", "hub_code", "in-01", "IN-01", 1),
        ("customers", "hub_code", "IN-02\r\n", "IN-02", 1),
    }
    products = spark.createDataFrame([(str(k), t, None, None, None) for k, t in enumerate(["Phones", "phones ", "phones", "Phones", "PHONES", "tv", "TV", None])], PRODUCTS)
    clean = cleaning.cleaned("products", products)
    assert [r["product_type"] for r in clean.orderBy("sku_code").collect()] == ["Phones"] * 5 + ["TV", "TV", None]
    assert cleaning.corrections("products", clean).isEmpty()


def test_reorder_features_use_earlier_orders_only(spark):
    day = dt.date.fromisoformat
    orders = [(1, 1, day("2023-09-30"), 0), (1, 1, day("2023-09-30"), 0), (2, 1, day("2023-10-30"), 0), (3, 2, day("2023-09-01"), 0), (4, 2, day("2023-10-31"), 0), (5, 3, day("2023-10-01"), 0)]
    lines = spark.createDataFrame([(1, "s", day("2023-09-30")), (1, "s", day("2023-10-05"))], "customer_id long, sku_code string, order_placed_date date")
    products = spark.createDataFrame([("s", None, None, D("1.00"), None)], PRODUCTS)
    got = {r["customer_id"]: r for r in reorder.reorder_features(spark.createDataFrame(orders, ORDER_HEADERS), lines, products).collect()}
    assert {k: r["label"] for k, r in got.items()} == {1: 1.0, 2: 0.0}
    assert round(got[1]["monetary"], 6) == round(got[1]["frequency"], 6) == 0.693147 and got[2]["monetary"] == 0
