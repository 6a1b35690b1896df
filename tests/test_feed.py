import datetime as dt

from pyspark.sql import functions as F

from dropwise.functions.dates import parse_day_first
from dropwise.sources import feed
from dropwise.sources.schemas import SHIPMENTS_RAW


def test_day_first_dates(spark):
    cases = [
        ("01/02/23", dt.date(2023, 2, 1)),
        ("1/2/2023", dt.date(2023, 2, 1)),
        ("01/02/95", dt.date(1995, 2, 1)),
        ("29/02/24", dt.date(2024, 2, 29)),
        ("31/02/2023", None),
        ("31/02/23", None),
        ("junk", None),
        ("", None),
        ("N/A", None),
        ("00/00/00", None),
        ("2023-02-01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["d"] for r in df.select(parse_day_first("t").alias("d")).collect()]
    assert got == [d for _, d in cases]


def _feed_rows():
    ts = dt.datetime
    # made-up feed rows: AWB1 corrected later, AWB2 repeated exactly, AWB3 arrives late
    return [
        ("AWB1", 10, 1, "S1", "d1", "IN-01", "01/02/23", "03/02/23", "02/02/23", 1, ts(2023, 2, 2, 8)),
        ("AWB1", 10, 1, "S1", "d1", "IN-01", "01/02/23", "03/02/23", "02/02/23", 0, ts(2023, 2, 3, 8)),
        ("AWB2", 10, 1, "S2", "d1", "IN-01", "01/02/23", "03/02/23", "02/02/23", 2, ts(2023, 2, 2, 9)),
        ("AWB2", 10, 1, "S2", "d1", "IN-01", "01/02/23", "03/02/23", "02/02/23", 2, ts(2023, 2, 2, 9)),
        ("AWB3", 11, 2, None, None, "in-02", "31/02/23", "03/02/23", "02/02/23", None, ts(2023, 2, 9, 9)),
    ]


def test_current_lines_latest_version_and_laws(spark):
    raw = spark.createDataFrame(_feed_rows(), SHIPMENTS_RAW)
    cur = {r["awb_number"]: r for r in feed.current_lines(raw).collect()}
    assert set(cur) == {"AWB1", "AWB2", "AWB3"}
    assert cur["AWB1"]["delay"] == 0
    assert cur["AWB3"]["order_placed_date"] is None and cur["AWB3"]["hub"] == "in-02"
    shuffled = raw.unionByName(raw).repartition(3, F.rand(7))
    again = sorted(feed.current_lines(shuffled).collect())
    assert again == sorted(feed.current_lines(raw).collect())


def test_quarantine_reasons(spark):
    raw = spark.createDataFrame(_feed_rows(), SHIPMENTS_RAW)
    q = [(r["awb_number"], r["reason"]) for r in feed.quarantine(raw).collect()]
    assert q == [("AWB3", "bad_date")]
