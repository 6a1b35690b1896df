"""Feed merges and streams end in the same state as the batch computation."""

import os

from pyspark.sql import functions as F
from dropwise.sources import feed, upsert
from dropwise.sources.tables import read_table


def _rows(df):
    # NULLs sort first, so rows holding NULL dates or keys stay comparable.
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def _split_by_time(raw, n):
    cuts = raw.agg(F.percentile_approx("recorded_at", [i / n for i in range(1, n)], 1000).alias("c")).first()["c"]
    edges = [None, *cuts, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("recorded_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("recorded_at") <= F.lit(hi))
        parts.append(raw.where(cond))
    return parts


def test_upsert_batches_equal_current_lines(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "shipments")
    table = str(tmp_path / "lines")
    parts = _split_by_time(raw, 3)
    for p in parts:
        upsert.merge_batch(spark, table, p)
    upsert.merge_batch(spark, table, parts[1])  # replaying a batch changes nothing
    assert _rows(upsert.read_current(spark, table)) == _rows(feed.current_lines(raw))


def test_upsert_takes_empty_batches_and_ignores_partial_writes(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "shipments")
    table = str(tmp_path / "lines")
    upsert.merge_batch(spark, table, raw.where("false"))
    assert upsert.read_current(spark, table).count() == 0
    upsert.merge_batch(spark, table, raw)
    # what a crash would leave: a newer version with some of its files and no mark of completion
    partial = tmp_path / "lines" / f"batch-{9:012d}-partial"
    raw.limit(5).selectExpr("*", "0 AS bucket").write.partitionBy("bucket").parquet(str(partial))
    (partial / "_SUCCESS").rename(tmp_path / "mark")
    upsert.merge_batch(spark, table, raw.where("false"))
    assert _rows(upsert.read_current(spark, table)) == _rows(feed.current_lines(raw))


def _land(raw, landing, n):
    for i, p in enumerate(_split_by_time(raw, n)):
        p.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))
