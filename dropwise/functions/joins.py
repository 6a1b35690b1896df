"""Join helpers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Keys that are looked up by broadcast. Any other key holds less than this fraction of the rows: 1 / FREQUENT_KEYS.
FREQUENT_KEYS = 1000


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """The FREQUENT_KEYS values of ``key`` with the most rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    return counts.orderBy(F.desc("count"), key).limit(FREQUENT_KEYS).select(key)


def look_up(df: DataFrame, table: DataFrame, key: str, frequent: DataFrame | None = None, spread_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns of ``table``, which has one row per ``key``; NULLs where it has none.

    A key with a large share of the rows would land in one task of a shuffled join. The most frequent keys (``frequent``, or
    those of ``df``) are looked up by broadcast instead, at most FREQUENT_KEYS rows. Their rows then pass the join of
    all others under made-up keys that match nothing and spread them evenly. These are made from the columns ``spread_by``,
    or from all, which are then read even if nothing else needs them.
    """
    values = [c for c in table.columns if c != key]
    frequent = frequent_keys(df, key) if frequent is None else frequent
    few = frequent.join(table, key, "left").select(F.col(key).alias("__key"), F.lit(True).alias("__few"), *[F.col(c).alias(f"__few_{c}") for c in values])
    marked = df.join(F.broadcast(few), F.col(key) == F.col("__key"), "left")
    spread = F.when(F.col("__few"), 1 + F.pmod(F.xxhash64(*(spread_by or df.columns)), F.lit(4095))).otherwise(0)
    # Always 0, but no literal: the optimizer would take that out of the join's keys.
    zero = F.xxhash64(key).bitwiseAND(F.lit(0).cast("long"))
    rest = table.select(F.col(key).alias("__rest"), zero.alias("__rest_spread"), *[F.col(c).alias(f"__rest_{c}") for c in values])
    joined = marked.withColumn("__spread", spread.cast("long")).join(rest, (F.col(key) == F.col("__rest")) & (F.col("__spread") == F.col("__rest_spread")), "left")
    return joined.select(*df.columns, *[F.when(F.col("__few"), F.col(f"__few_{c}")).otherwise(F.col(f"__rest_{c}")).alias(c) for c in values])


def describe_in_place(df: DataFrame, place: str, key: str, describe: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with the columns that ``describe`` adds to rows by their ``key``; rows dealt out by ``place`` stay where they are.

    Only the distinct pairs of ``place`` and ``key`` are described and shuffled. The descriptions of a place pass each of its
    rows as a list, so it should have few keys. Rows without a place are described one by one.
    """
    here = df.where(F.col(place).isNotNull())
    found = describe(here.select(place, key).distinct())
    added = [c for c in found.columns if c not in (place, key)]
    lists = found.groupBy(place).agg(F.collect_list(F.struct(F.col(key).alias("__key"), *added)).alias("__found"))
    own = F.filter("__found", lambda x: x["__key"].eqNullSafe(F.col(key)))
    placed = here.join(lists, place, "left").select(*df.columns, F.explode_outer(own).alias("__own"))
    others = describe(df.where(F.col(place).isNull()))
    return placed.select(*df.columns, *[f"__own.{c}" for c in added]).unionByName(others.select(*df.columns, *added))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; output keeps one copy of each key."""
    tagged = right.select([F.col(k).alias(f"__r_{k}") for k in keys] + [c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(tagged[f"__r_{k}"]) for k in keys])
    return left.join(tagged, cond, how).drop(*[f"__r_{k}" for k in keys])
