"""Hand-worked cases of the seeded sample and of the delay expected after reallocation."""

import hashlib
from dataclasses import replace

import pytest

from dropwise.config import DEFAULTS
from dropwise.operators import risk
from dropwise.operators.sampling import shipment_sample


@pytest.mark.parametrize("size", [0, 1, 40, 1999, 2000, 5000])
def test_sample_holds_the_smallest_keys(spark, size):
    lines = spark.range(2000).selectExpr("concat('AWB', id) AS awb_number", "id AS order_number")
    settings = replace(DEFAULTS, sample_size=size)
    got = {r["awb_number"] for r in shipment_sample(lines, settings).collect()}
    keys = sorted((hashlib.md5(f"{settings.sample_seed}:AWB{k}".encode()).hexdigest(), f"AWB{k}") for k in range(2000))
    assert got == {awb for _, awb in keys[:size]}


def test_expected_delay_follows_the_new_vendor(spark):
    lane = "awb_number string, orig_vendor_id string, weight_bucket string, distance_category string, delay int"
    split = spark.createDataFrame(
        [("a", "V1", "A", "0-5", 4), ("b", "V1", "A", "0-5", 6), ("c", "V2", "A", "0-5", 0), ("d", "V2", "A", "0-5", 1), ("e", "V2", "B", "0-5", 5)],
        lane,
    )
    alloc = spark.createDataFrame(
        [
            ("a", "V1", "A", "0-5", 4, "V2", 1),  # moves: V2 is half a day late on this lane
            ("b", "V1", "A", "0-5", 6, "V1", 2),  # stays
            ("d", "V2", "A", "0-5", 1, None, 2),  # no offer
            ("e", "V2", "B", "0-5", 5, "V1", 1),  # moves: V1 has no lines on this lane, and is 5 days late elsewhere
            ("c", "V2", "A", "0-5", 0, "V2", 0),
        ],
        f"{lane}, new_vendor_id string, delay_status int",
    )
    got = {r["delay_status"]: r for r in risk.delay_reduction(alloc, split, least_lines=2).collect()}
    figures = {k: (r["late_lines"], r["delay_days_before"], r["delay_days_after"], r["delay_days_reduced"], r["lines_on_time_after"]) for k, r in got.items()}
    assert figures == {"1": (2, 9, 5.5, 3.5, 0.5), "2": (2, 7, 7.0, 0.0, 0.0), "all": (4, 16, 12.5, 3.5, 0.5)}
