"""Tables that are replaced as a whole: every run adds a version, and readers see complete versions only.

A version is a folder of its own below the table's folder. Spark marks the folder once all its files are there, so a
version that is still being written, or whose run was stopped, is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dropwise.plans.storage import child_dirs, exists, store


def complete_versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Numbers and folders of all complete versions, oldest first."""
    found = {}
    for folder in child_dirs(spark, table):
        if exists(spark, f"{folder}/_SUCCESS"):
            found.setdefault(int(folder.rsplit("/", 1)[1].split("-")[1]), folder)
    return found


def publish(df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
    """Store `df` as the next version of `table`, and return its number."""
    number = max(complete_versions(df.sparkSession, table), default=-1) + 1
    store(df, f"{table}/version-{number:012d}-{uuid.uuid4().hex}", partition_by)
    return number


def read_version(spark: SparkSession, table: str, number: int | None = None) -> DataFrame:
    """A complete version of `table`, the newest one unless a number is given."""
    found = complete_versions(spark, table)
    if number is None:
        number = max(found, default=-1)
    if number not in found:
        raise FileNotFoundError(f"no complete version of {table}" + (f" with number {number}" if number >= 0 else ""))
    return spark.read.parquet(found[number])
