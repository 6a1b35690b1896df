"""Distributed global ranking.

``rank() OVER (ORDER BY v DESC)`` without a partition runs in one task. Here the
rank of a value is 1 + the number of rows with a strictly better value, computed
from per-value counts: values are cut into order-preserving buckets at
approximate quantiles, every bucket is ranked in its own task, and each bucket
adds the broadcast total of all better buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def bounds_below(bounds: str, value: str, most: int) -> Column:
    """How many of the ascending ``bounds`` (an array column of at most ``most``) lie below ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(F.get(F.col(bounds), n + step - 1) < F.col(value), n + step).otherwise(n)
    )


def global_rank(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``out`` = SQL ``rank()`` of ``value`` over all rows of ``df``.

    Ties share a rank and leave gaps. NULL values rank after all others, tied.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    known = counts.where(F.col(value).isNotNull())
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = known.agg(F.percentile_approx(value, fractions, 10_000).alias("__bounds"))
    keyed = known.crossJoin(F.broadcast(bounds)).withColumn(
        "__bkt", bounds_below("__bounds", value, buckets - 1)
    ).drop("__bounds")

    better_first = F.col("__bkt").desc() if descending else F.col("__bkt").asc()
    totals = keyed.groupBy("__bkt").agg(F.sum("__n").alias("__bn"))
    before = Window.orderBy(better_first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bkt", F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__off"))

    order_in_bucket = F.col(value).desc() if descending else F.col(value).asc()
    within = Window.partitionBy("__bkt").orderBy(order_in_bucket).rowsBetween(Window.unboundedPreceding, -1)
    ranked_known = (
        keyed.join(F.broadcast(offsets), "__bkt")
        .select(
            value,
            (F.lit(1) + F.col("__off") + F.coalesce(F.sum("__n").over(within), F.lit(0))).cast("int").alias(out),
        )
    )
    known_total = known.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("__tot"))
    null_rank = (
        counts.where(F.col(value).isNull())
        .crossJoin(F.broadcast(known_total))
        .select(value, (F.col("__tot") + 1).cast("int").alias(out))
    )
    ranks = ranked_known.unionByName(null_rank)
    right = ranks.withColumnRenamed(value, "__v")
    return df.join(right, df[value].eqNullSafe(right["__v"]), "left").drop("__v")
