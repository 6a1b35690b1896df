"""Hand-worked cost, delay and driver-count cases, plus RFM on a tiny catalogue."""

import datetime as dt
from decimal import Decimal as D

from dropwise.operators import reports, rfm

PRIO_SCHEMA = (
    "order_number bigint, sku_code string, delay int, delay_status int, orig_order_delivery_price decimal(12,2), "
    "new_order_delivery_price decimal(12,2), zip_code string"
)


def _products(spark, prices):
    return spark.createDataFrame(
        [(s, "T", "n", D(p), D("1")) for s, p in prices.items()],
        "sku_code string, product_type string, product_name string, price decimal(12,2), volume decimal(12,4)",
    )


def test_cost_savings(spark):
    prod = _products(spark, {"P100": "100", "P300": "300", "P200": "200"})
    lines = spark.createDataFrame(
        [
            (1, "P100", 2, 1, D("40"), D("30"), "A"),
            (1, "P300", 2, 1, D("60"), D("45"), "A"),
            (2, "P200", 2, 2, D("70"), None, "A"),
            (3, "P100", 1, 2, D("40"), D("50"), "B"),
        ],
        PRIO_SCHEMA,
    )
    per_zip = reports.zip_cost_savings(reports.order_costs(lines, prod))
    got = {r["zip_code"]: r for r in per_zip.collect()}
    a, b = got["A"], got["B"]
    assert (a["order_count"], a["avg_opportunity_cost"], a["avg_initial_cost"], a["avg_final_cost"], a["avg_savings"]) == (
        2, D("15.00"), D("60.00"), D("45.00"), D("15.00"))
    assert (b["avg_opportunity_cost"], b["avg_initial_cost"], b["avg_final_cost"], b["avg_savings"]) == (
        D("5.00"), D("40.00"), D("50.00"), D("-10.00"))
    net = reports.net_cost_savings(per_zip).collect()[0]
    assert tuple(net) == (D("10.00"), D("50.00"), D("47.50"), D("2.50"))


def test_cents_rounding_halves_away_from_zero(spark):
    from dropwise.functions.numeric import mean_of_cents

    df = spark.createDataFrame([(D("0.01"), 2), (D("-0.01"), 2), (D("0.05"), 3), (D("1.00"), 0)], "s decimal(22,2), n long")
    got = [r[0] for r in df.select(mean_of_cents("s", "n")).collect()]
    assert got == [D("0.01"), D("-0.01"), D("0.02"), None]


def test_means_of_order_means_are_rounded_once(spark):
    """Three orders of three lines cost 3.01 in all and one 3.03, so their mean is exactly 1.005."""
    day = dt.date(2023, 3, 1)
    rows = [(o, "P", 2, 1, D("1.00") if k < 2 else D("1.01") if o < 4 else D("1.03"), D("1.00"), "A", day) for o in (1, 2, 3, 4) for k in range(3)]
    lines = spark.createDataFrame(rows, PRIO_SCHEMA + ", order_placed_date date")
    per_zip = reports.zip_cost_savings(reports.order_costs(lines, _products(spark, {"P": "1"}))).collect()[0]
    by_status, by_day = reports.cost_per_order_summary(lines).collect()[0], reports.daily_cost_savings(lines).collect()[0]
    for r in (per_zip, by_status, by_day):
        assert (r["avg_initial_cost"], r["avg_final_cost"], r["avg_savings"]) == (D("1.01"), D("1.00"), D("0.01"))


def test_exact_means_against_fractions(spark):
    import random
    from fractions import Fraction

    from dropwise.functions.numeric import mean_of_means, mean_parts

    rng = random.Random(5)
    rows = [(k, D(rng.randrange(-500 if k % 5 == 0 else 0, 900 if k % 5 else 1)) / 100, rng.choice([1, 2, 3, 6, 7])) for k in range(200) for _ in range(rng.randrange(1, 7))]
    df = spark.createDataFrame(rows, "k long, s decimal(22,2), n long").withColumn("m", mean_parts("s", "n"))
    got = {r["k"]: r["mean"] for r in df.groupBy("k").agg(mean_of_means("m").alias("mean")).collect()}
    for k in got:
        means = [Fraction(s) / n for i, s, n in rows if i == k]
        cents = sum(means) / len(means) * 100
        assert got[k] * 100 == (int(abs(cents) + Fraction(1, 2)) * (1 if cents >= 0 else -1)), k


def test_spend_share_is_rounded_once(spark):
    prod = _products(spark, {"L": "3349999.97", "T": "6650000.03"})
    lines = spark.createDataFrame([(1, "L", 3, 1, None, None, "Z"), (2, "T", 0, 0, None, None, "Z")], PRIO_SCHEMA)
    assert reports.zip_delay_spend_share(lines, prod).collect()[0]["delay_spend_share"] == D("0.33")


def test_delay_spend_share_and_driver_counts(spark):
    prod = _products(spark, {"L": "100", "T": "200"})
    lines = spark.createDataFrame(
        [(1, "L", 3, 1, None, None, "Z1"), (2, "T", 0, 0, None, None, "Z1"), (3, "T", 0, 0, None, None, "Z2")], PRIO_SCHEMA
    )
    share = {r["zip_code"]: r["delay_spend_share"] for r in reports.zip_delay_spend_share(lines, prod).collect()}
    assert share == {"Z1": D("0.33")}
    day = dt.date(2023, 2, 1)
    final = spark.createDataFrame(
        [(day, "d1", "d1"), (day, "d2", "d1"), (day, "d3", None)], "order_placed_date date, orig_driver_id string, new_driver_id string"
    )
    row = reports.daily_driver_counts(final).collect()[0]
    assert (row["driver_count_orig"], row["driver_count_new"]) == (3, 2)


def test_rfm_hand_case(spark):
    """Customer 1 pays 200 not 300 (equal prices count once per order); customer 4 never orders."""
    headers = spark.createDataFrame(
        [(11, 1, dt.date(2023, 2, 1), 0), (12, 1, dt.date(2023, 1, 5), 0), (21, 2, dt.date(2023, 1, 31), 0), (31, 3, dt.date(2023, 1, 31), 0)],
        "order_number bigint, customer_id bigint, order_placed_date date, delay int",
    )
    lines = spark.createDataFrame(
        [(11, 1, "P"), (11, 1, "Q"), (12, 1, "P"), (21, 2, "R"), (31, 3, "P")], "order_number bigint, customer_id bigint, sku_code string"
    )
    prod = _products(spark, {"P": "100", "Q": "100", "R": "250"})
    customers = spark.createDataFrame([(1, "A", "H"), (2, "A", "H"), (3, "B", "H"), (4, "C", "H")], "customer_id bigint, zip_code string, hub_code string")
    orders = rfm.customer_orders(headers)
    ranks = rfm.customer_ranks(customers, rfm.recency(orders), rfm.frequency(orders), rfm.monetary(lines, prod))
    norm = rfm.normalized(rfm.score(ranks))
    got = {r["customer_id"]: (r["recency_rank"], r["frequency_rank"], r["monetary_rank"], r["rfm_metric"]) for r in norm.collect()}
    assert got[1][:3] == (1, 1, 2) and abs(got[1][3] - 1 / 6) < 1e-12
    assert got[2][:3] == (2, 2, 1) and abs(got[2][3] - 1 / 3) < 1e-12
    assert got[3] == (2, 2, 3, 1.0)
    assert got[4] == (None, None, None, 0.0)
    zips = {r["zip_code"]: r["avg_metric"] for r in rfm.zip_scores(norm).collect()}
    assert abs(zips["A"] - 0.25) < 1e-12 and zips["B"] == 1.0 and zips["C"] == 0.0
    from dropwise.config import Settings

    low = [r["zip_code"] for r in rfm.priority_zips(rfm.zip_scores(norm), Settings(top_zips=2)).collect()]
    high = [r["zip_code"] for r in rfm.highest_zips(rfm.zip_scores(norm), Settings(top_zips=2)).collect()]
    assert low == ["C", "A"] and high == ["B", "A"]


def test_global_rank_matches_sql_rank(spark):
    import random

    from dropwise.functions.ranking import global_rank

    rnd = random.Random(3)
    rows = [(i, None if rnd.random() < 0.05 else D(str(rnd.choice([1, 2, 2, 5, 7, 7, 7, 10, 11.5, 300])))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v decimal(10,2)")
    got = {r["id"]: r["r"] for r in global_rank(df, "v", "r", buckets=8).collect()}
    known = [v for _, v in rows if v is not None]
    for i, v in rows:
        expect = len(known) + 1 if v is None else 1 + sum(1 for x in known if x > v)
        assert got[i] == expect
