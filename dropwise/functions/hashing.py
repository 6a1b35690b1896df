"""Seeded, layout-independent pseudo-random keys built from MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``; equal on every cluster layout."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k))


def seeded_int(seed: int, key: Column | str, modulo: int) -> Column:
    """First 8 hex digits of the seeded MD5, read as unsigned, modulo ``modulo``."""
    head = F.substring(seeded_md5(seed, key), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(modulo)).cast("int")
