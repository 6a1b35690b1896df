"""Exact rounding of money and measures (halves away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of_cents(total: str, count: str, out_type: str = "decimal(14,2)") -> Column:
    """Mean ``total / count`` of 2-decimal amounts, rounded to cents exactly.

    Works on the integer number of cents so no intermediate rounding can push a
    value across a half-cent boundary: ``sign(s) * ((2|s| + n) div 2n)``.
    """
    s = f"CAST({total} * 100 AS BIGINT)"
    n = f"CAST({count} AS BIGINT)"
    cents = f"CAST(sign({s}) * ((2 * abs({s}) + {n}) div (2 * {n})) AS DECIMAL(38,0))"
    return F.expr(f"CASE WHEN {n} > 0 AND {total} IS NOT NULL THEN CAST({cents} / 100 AS {out_type}) END")


def mean_parts(total: str, count: str) -> Column:
    """A group's mean in cents as whole cents and the exact rest below one, for `mean_of_means`; null without values."""
    s, n = f"CAST({total} * 100 AS BIGINT)", f"CAST({count} AS BIGINT)"
    whole = f"CAST(({s} - pmod({s}, {n})) / CAST({n} AS DECIMAL(20,0)) AS BIGINT)"
    rest = f"CAST(pmod({s}, {n}) AS DECIMAL(38,28)) / CAST({n} AS DECIMAL(20,0))"
    return F.expr(f"CASE WHEN {n} > 0 THEN named_struct('whole', {whole}, 'rest', CAST({rest} AS DECIMAL(38,28))) END")


def mean_of_means(parts: str, out_type: str = "decimal(14,2)") -> Column:
    """Aggregate: the mean of group means (`mean_parts`), rounded to cents once, halves away from zero.

    Twice the sum of the rests is a whole number, or differs from one by at least the inverse of the group sizes' least
    common multiple. The margin of 1e-17 hence removes the error of their 28 decimals without moving any other sum.
    """
    n = f"COUNT({parts})"
    whole, rest = f"CAST(SUM({parts}.whole) AS DECIMAL(38,0))", f"SUM({parts}.rest)"
    up = f"(2 * {whole} + {n} + CAST(floor(2 * {rest} + 1e-17BD) AS DECIMAL(38,0)))"
    down = f"(-2 * {whole} + {n} + CAST(floor(-2 * {rest} + 1e-17BD) AS DECIMAL(38,0)))"
    cents = f"CASE WHEN {whole} >= 0 THEN {up} div (2 * {n}) ELSE -({down} div (2 * {n})) END"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST(CAST({cents} AS DECIMAL(38,0)) / 100 AS {out_type}) END")


def share_of(part: str, total: str, out_type: str = "decimal(10,2)") -> Column:
    """``part / total`` of 2-decimal amounts, rounded to 2 places once, halves away from zero; null if the total is 0."""
    p, t = f"CAST(abs({part}) * 100 AS DECIMAL(30,0))", f"CAST(abs({total}) * 100 AS DECIMAL(30,0))"
    hundredths = f"CAST(sign({part}) * sign({total}) AS INT) * ((200 * {p} + {t}) div (2 * {t}))"
    return F.expr(f"CASE WHEN {total} <> 0 THEN CAST(CAST({hundredths} AS DECIMAL(38,0)) / 100 AS {out_type}) END")
