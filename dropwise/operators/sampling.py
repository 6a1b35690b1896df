"""Seeded fixed-size sample of shipment lines, identical on any cluster layout."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.config import DEFAULTS, Settings
from dropwise.functions.hashing import seeded_md5

_DIGITS = 12


def shipment_sample(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The n lines with the smallest seeded MD5 of their AWB (ties by AWB).

    Keys are spread evenly, so the row count tells below which key slightly more
    than n lines lie. Only these reach the task that picks the n smallest,
    however many tasks read the lines; should they be too few, the bound is
    doubled. The sample is then spread over the cluster again by order, the key
    of every later step.
    """
    n, key = settings.sample_size, seeded_md5(settings.sample_seed, "awb_number")
    rows = lines.select("awb_number").count()
    share = (n + 6 * sqrt(n) + 10) / max(1, rows)
    near = lines
    while share < 1:
        near = lines.where(key < f"{int(share * 16**_DIGITS):0{_DIGITS}x}")
        if near.select("awb_number").count() >= n:
            break
        near, share = lines, 2 * share
    top = near.orderBy(key, F.col("awb_number")).limit(n)
    return top.repartition("order_number")
