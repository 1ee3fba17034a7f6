"""Repeatable random draws.

A draw is a 64-bit xxHash of (seed, tag, key columns).  Unlike ``rand(seed)``, it does not depend
on how rows are split into partitions or tasks, so a job gives the same rows on any cluster size
and when a lost task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def row_hash(seed: int, tag: str, *keys: Column | str) -> Column:
    """Signed 64-bit hash of (seed, tag, keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(keys))


def draw_uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A double uniform in [0, 1), from the top 53 bits of the hash."""
    return F.shiftrightunsigned(row_hash(seed, tag, *keys), 11).cast("double") / F.lit(_TWO_POW_53)


def draw_index(seed: int, tag: str, n: int | Column, *keys: Column | str) -> Column:
    """An integer uniform in 0..n-1 (a long column)."""
    n = F.lit(int(n)) if isinstance(n, int) else n
    return F.pmod(F.shiftrightunsigned(row_hash(seed, tag, *keys), 1), n.cast("long"))
