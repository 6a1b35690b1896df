"""Split running sums and previous-row lookups equal the plain window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dropwise.functions.ranking import bounds_below
from dropwise.functions.running import previous_row, running_sum


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds most rows; volumes repeat, some are NULL, some groups are NULL.
        g = "hot" if i % 10 < 7 else rnd.choice(["a", "b", None])
        h = rnd.choice(["h1", "h2", "h3", None]) if g != "a" else "h1"
        v = None if i % 37 == 0 else rnd.choice([1, 2, 2, 3, 5, 8, 13, -4]) + rnd.randint(0, 40)
        rows.append((g, h, v, i, f"d{rnd.randint(0, 5)}"))
    rows.append(("solo", None, None, 99999, None))  # a group whose values are all NULL
    return spark.createDataFrame(rows, "g string, h string, v int, o int, d string")


def test_running_sum_matches_window(spark):
    df = _data(spark)
    got = running_sum(df, ["g", "h"], "v", [F.col("o").asc()], "run", "first", splits=5)
    w = Window.partitionBy("g", "h").orderBy(F.col("v").asc_nulls_first(), F.col("o").asc())
    expect = df.withColumns({"run": F.sum("v").over(w), "first": F.row_number().over(w) == 1})
    assert _rows(got) == _rows(expect.select(*got.columns))


def test_previous_row_matches_lag(spark):
    df = _data(spark)
    got = previous_row(df, ["g"], "h", "v", "o", ["d", "v"], splits=4)
    w = Window.partitionBy("g").orderBy(F.col("h").asc_nulls_first(), F.col("v").asc_nulls_first(), F.col("o").asc_nulls_first())
    expect = df.withColumns({"prev_d": F.lag("d").over(w), "prev_v": F.lag("v").over(w)})
    assert _rows(got) == _rows(expect.select(*got.columns))


def test_driver_change_markers_match_plain_lag(spark, data_root):
    import os

    from dropwise.operators import drivers
    from dropwise.plans.flow import DeliveryFlow

    matched = DeliveryFlow(spark, os.path.join(data_root, "sf0.001")).matched
    got = drivers.driver_change_markers(matched)
    w = Window.partitionBy("order_placed_date", "new_vendor_id").orderBy(
        F.col("hub").asc_nulls_first(), F.col("day_cum_volume").asc_nulls_first(), F.col("order_number")
    )
    prev = F.lag("driver_id").over(w)
    changed = prev.isNotNull() & F.col("driver_id").isNotNull() & (prev != F.col("driver_id"))
    expect = matched.withColumns(
        {
            "prev_cumul_capacity": F.lag("cumul_capacity").over(w),
            "adjusted_capacity": F.when(changed, F.col("day_cum_volume").cast("decimal(22,4)")).otherwise(F.col("cumul_capacity")),
        }
    )
    assert _rows(got) == _rows(expect.select(*got.columns))


@pytest.mark.parametrize("most", [1, 3, 63, 255])
def test_bounds_below_counts_smaller_bounds(spark, most):
    """Also with fewer bounds than there may be, repeated ones, none at all, and null values."""
    rng = random.Random(most)
    arrays = [sorted(rng.choices(range(most + 2), k=n)) for n in {0, 1, most // 2, most}]
    rows = [(a, v) for a in arrays for v in [None, *range(-1, most + 3)]]
    got = spark.createDataFrame(rows, "bounds array<int>, value int").select("bounds", "value", bounds_below("bounds", "value", most).alias("n"))
    assert all(r.n == (0 if r.value is None else sum(b < r.value for b in r.bounds)) for r in got.collect())
