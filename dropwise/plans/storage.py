"""Where jobs store their tables, and how stored stages are found again.

Tables live below the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder, so tests
and single-machine runs work out of the box. Nothing is ever overwritten: every
write goes to a new folder and readers pick completed writes. Only a run's own
intermediate tables are removed, at its end.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROOT_CONF = "spark.checkpoint.dir"
SUBDIR = "dropwise"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (a fresh local folder for a local session without one)."""
    sc = spark.sparkContext
    root = spark.conf.get(ROOT_CONF, None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]  # Spark adds a folder for each session
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {ROOT_CONF} to a folder shared by the cluster")
        # The setting is fixed once the session runs, so a local session without it
        # gets its checkpoint folder through the context instead.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dropwise-"))
        root = sc.getCheckpointDir().rsplit("/", 1)[0]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def input_mark(spark: SparkSession, path: str) -> str:
    """Text that changes when files below ``path`` are added, removed or rewritten."""
    fs, p = _fs(spark, path)
    files, found = (fs.listFiles(p, True) if fs.exists(p) else None), []
    while files is not None and files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one write of table ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{SUBDIR}/tables/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_in_buckets(df: DataFrame, path: str, key: str) -> DataFrame:
    """As ``store``, in as many buckets of ``key`` as a shuffle has partitions: grouping and joining by ``key`` then shuffles no rows.

    ``df`` should be dealt out by ``key`` already, or every task writes a file for each bucket. The stored table is in the
    session's catalog under the name of its folder.
    """
    spark, name = df.sparkSession, path.rsplit("/", 1)[1]
    writer = df.write.format("parquet").option("compression", "zstd").option("path", path)
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name)
    return spark.table(name)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a new version of table ``name`` and return what was stored."""
    return store(df, new_table_path(df.sparkSession, name))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Give a function that stores a stage of one run and returns the stored table; all these tables go when the run ends.

    Given a key as well, it stores the stage in buckets (see ``store_in_buckets``). Results have to be stored elsewhere
    before the run ends. The tables lie in a folder of this run alone.
    """
    folder, in_catalog = f"{work_root(spark)}/{SUBDIR}/intermediate/{uuid.uuid4().hex}", []

    def keep(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
        if key is None:
            return store(df, f"{folder}/{name}-{uuid.uuid4().hex[:8]}")
        in_catalog.append(f"{name}_{uuid.uuid4().hex}")
        return store_in_buckets(df, f"{folder}/{in_catalog[-1]}", key)

    try:
        yield keep
    finally:
        for name in in_catalog:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        fs, path = _fs(spark, folder)
        fs.delete(path, True)


def completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """First attempt folder of a stage whose write committed (has ``_SUCCESS``)."""
    for d in child_dirs(spark, stage_dir):
        if exists(spark, f"{d}/_SUCCESS"):
            return d
    return None
