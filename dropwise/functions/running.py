"""Running sums and previous-row lookups along an order, with hot groups split over many tasks.

A window ``PARTITION BY g ORDER BY v`` sorts every group in one task, so a group
holding a large share of the rows stalls the stage. Here each group's rows are cut
into order-preserving sub-ranges of ``v`` at approximate quantiles. Every sub-range
is sorted in its own task, and a small table with one row per sub-range carries
what the earlier sub-ranges contribute (their total, or their last row).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.functions.joins import null_safe_join
from dropwise.functions.ranking import bounds_below

DEFAULT_SPLITS = 64
#: Groups with fewer rows for each sub-range stay whole: tables with a row for each sub-range are then small.
ROWS_PER_SPLIT = 50
#: Stores a table under a name and returns the stored one.
Keep = Callable[[DataFrame, str], DataFrame]
SPLIT = "__split"


def with_ordered_split(df: DataFrame, groups: list[str], value: str, splits: int = DEFAULT_SPLITS, keep: Keep = lambda df, name: df) -> DataFrame:
    """Add ``__split``: the sub-range of ``value`` within its group, ascending; NULL values get -1.

    Equal values always share a sub-range, so ties never straddle two of them. The
    bounds are approximate, and the result is read more than once: ``keep`` should
    store them, so that a branch that is computed again cuts at the same values.
    """
    fractions = [i / splits for i in range(1, splits)]
    bounds = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups)
        .agg(F.percentile_approx(value, fractions, 1000).alias("__bounds"), F.count(value).alias("__n"))
        .where(F.col("__n") >= splits * ROWS_PER_SPLIT)
        .drop("__n")
    )
    joined = null_safe_join(df, keep(bounds, "range-bounds"), groups, "left")
    split = F.when(F.col(value).isNull(), F.lit(-1)).otherwise(bounds_below("__bounds", value, splits - 1))
    return joined.withColumn(SPLIT, split.cast("int")).drop("__bounds")


def sum_or_null(a: Column, b: Column) -> Column:
    """SQL running-sum composition: NULL only when both parts are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def running_sum(
    df: DataFrame,
    groups: list[str],
    value: str,
    order: list[Column],
    out: str,
    first_out: str | None = None,
    splits: int = DEFAULT_SPLITS,
    keep: Keep = lambda df, name: df,
) -> DataFrame:
    """Add ``out`` = ``SUM(value) OVER (PARTITION BY groups ORDER BY value, *order)``.

    ``value`` leads the order ascending with NULLs first; ``order`` breaks ties.
    With ``first_out`` also flags the first row of every group. ``keep`` also stores the
    table of earlier totals, so that Spark knows its size before it plans the join.
    """
    s = with_ordered_split(df, groups, value, splits, keep)
    part = [*groups, SPLIT]
    w = Window.partitionBy(*part).orderBy(F.col(value).asc_nulls_first(), *order)
    s = s.withColumns({"__in": F.sum(value).over(w), "__rn": F.row_number().over(w)})
    totals = s.groupBy(*part).agg(F.sum(value).alias("__tot"))
    before = Window.partitionBy(*groups).orderBy(SPLIT)
    offsets = totals.select(
        *part,
        F.sum("__tot").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("__off"),
        F.min(SPLIT).over(Window.partitionBy(*groups)).alias("__first_split"),
    )
    joined = null_safe_join(s, keep(offsets, "range-offsets"), part, "left")
    cols = {out: sum_or_null(F.col("__off"), F.col("__in"))}
    if first_out:
        cols[first_out] = (F.col("__rn") == 1) & (F.col(SPLIT) == F.col("__first_split"))
    return joined.withColumns(cols).select(*df.columns, *cols)


def previous_row(
    df: DataFrame,
    groups: list[str],
    lead: str,
    value: str,
    tiebreak: str,
    carried: list[str],
    splits: int = DEFAULT_SPLITS,
    keep: Keep = lambda df, name: df,
) -> DataFrame:
    """Add ``prev_<c>`` for every carried column: ``LAG(c)`` over ``PARTITION BY groups
    ORDER BY lead, value, tiebreak`` (all ascending, NULLs first).

    ``lead`` is matched exactly and ``value`` is split into sub-ranges within each
    (groups, lead); ``tiebreak`` must make the order total. The first row of every
    sub-range takes the last row of the sub-range before it.
    """
    s = with_ordered_split(df, [*groups, lead], value, splits, keep)
    part = [*groups, lead, SPLIT]
    order = [F.col(value).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()]
    w = Window.partitionBy(*part).orderBy(*order)
    s = s.withColumns({"__rn": F.row_number().over(w), **{f"__lag_{c}": F.lag(c).over(w) for c in carried}})
    last = F.struct(
        F.col(value).alias("__value"), F.col(tiebreak).alias("__tiebreak"), *[F.col(c).alias(f"__c{i}") for i, c in enumerate(carried)]
    )
    lasts = s.groupBy(*part).agg(F.max(last).alias("__last"))
    prior = Window.partitionBy(*groups).orderBy(F.col(lead).asc_nulls_first(), F.col(SPLIT).asc())
    prev_parts = lasts.select(*part, F.lag("__last").over(prior).alias("__prev"))
    joined = null_safe_join(s, prev_parts, part, "left")
    cols = {
        f"prev_{c}": F.when(F.col("__rn") == 1, F.col(f"__prev.__c{i}")).otherwise(F.col(f"__lag_{c}"))
        for i, c in enumerate(carried)
    }
    return joined.withColumns(cols).select(*df.columns, *cols)
