"""Merging feed batches into a stored current-lines table by AWB.

A batch row older than the stored version of its AWB changes nothing, repeats change nothing, and merging a batch again
leaves the table as it is. So the result doesn't depend on how rows are split into batches. Batches may be empty. What a
merge reads and writes is described in `line_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropwise.sources import feed
from dropwise.sources.line_store import LineStore


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current lines stored at ``table``."""
    lines = LineStore(spark, table)
    if not lines.next_batch():
        raise FileNotFoundError(f"no completed batch in {table}")
    return lines.read()


def merge_batch(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Merge raw feed rows into the table; returns the batch's number."""
    lines = LineStore(spark, table)
    number = lines.next_batch()
    lines.append(feed.current_lines(batch), number)
    return number
