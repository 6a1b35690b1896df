"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("shipments", "order_headers", "customers", "products", "distances", "fleet", "rate_card")


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def compare(spark_df, sql: str, base: str) -> tuple[bool, str]:
    cols, rows = duck_rows(sql, base)
    s_cols = spark_df.columns
    missing = [c for c in s_cols if c not in cols]
    if missing:
        return False, f"columns missing in SQL: {missing}"
    idx = [cols.index(c) for c in s_cols]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    if len(expected) != len(got):
        return False, f"row count {len(got)} != {len(expected)}"
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if x != y and not (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 1e-6 * max(1.0, abs(y))):
                return False, f"first difference: {a} vs {b}"
    return True, f"{len(got)} rows agree"
