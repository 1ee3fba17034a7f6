"""Reproducible shuffle of a table into shards, by a permutation that can be computed.

Rows get global numbers in key order.  A Feistel network permutes those numbers, and the
permuted number gives the shard (remainder) and the slot in it (quotient).  So shard sizes differ
by one row at most, the same table always gives the same order, and ``row_at`` tells which row
stands in any slot without reading the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.combine import positions

ROUNDS = 4


def _domain(n: int) -> tuple[int, int]:
    """Two factors whose product is at least ``n`` and exceeds it by less than its square root."""
    high = max(1, math.isqrt(max(n, 1) - 1) + 1)
    return high, -(-max(n, 1) // high)


def _draw(seed: int, turn: Column, part: int, half: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), turn, F.lit(part), half), F.lit(size))


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def _encrypt(x: Column, seed: int, high: int, low: int) -> Column:
    """One pass of the network over the domain ``high * low``."""
    def step(state: Column, turn: Column) -> Column:
        u = (state.u + _draw(seed, turn, 0, state.v, high)) % high
        return F.struct(u.alias("u"), ((state.v + _draw(seed, turn, 1, u, low)) % low).alias("v"))

    start = F.struct(_div(x, low).alias("u"), (x % low).alias("v"))
    turns = F.array(*[F.lit(i) for i in range(ROUNDS)])
    return F.aggregate(turns, start, step, lambda s: s.u * low + s.v)


def _decrypt(x: Column, seed: int, high: int, low: int) -> Column:
    def step(state: Column, turn: Column) -> Column:
        v = F.pmod(state.v - _draw(seed, turn, 1, state.u, low), F.lit(low))
        return F.struct(F.pmod(state.u - _draw(seed, turn, 0, v, high), F.lit(high)).alias("u"), v.alias("v"))

    start = F.struct(_div(x, low).alias("u"), (x % low).alias("v"))
    turns = F.array(*[F.lit(i) for i in reversed(range(ROUNDS))])
    return F.aggregate(turns, start, step, lambda s: s.u * low + s.v)


def _walk(x: Column, n: int, one_pass) -> Column:
    """Repeat ``one_pass`` until the number is below ``n`` again.  The domain holds ``high * low -
    n`` numbers from ``n`` on, so a walk ends after at most that many further passes."""
    high, low = _domain(n)
    first = one_pass(x, high, low)
    spare = high * low - n
    if spare == 0:
        return first
    return F.aggregate(F.array(first), F.lit(0).cast("long"), lambda _, p: F.when(p < n, p).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(spare)), p,
                    lambda q, _turn: F.when(q < n, q).otherwise(one_pass(q, high, low)))))


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """A repeatable permutation of 0..n-1."""
    return _walk(number.cast("long"), n, lambda x, high, low: _encrypt(x, seed, high, low))


def row_at(shard: Column, slot: Column, n: int, shards: int, seed: int = 0) -> Column:
    """The global row number that stands in a slot of a shard: the inverse of ``assign_shards``."""
    place = (slot * shards + shard).cast("long")
    return _walk(place, n, lambda x, high, low: _decrypt(x, seed, high, low))


def assign_shards(rows: DataFrame, key: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (0-based, in ``key`` order), ``shard`` and ``slot``.

    ``rows`` should be narrow and cheap to read twice: they are sorted.  Nulls sort first.  Rows equal in every key column
    get different places, in any order among themselves.  An empty table stays empty."""
    numbered = positions(rows, [F.col(c) for c in key], "row_number").withColumn("row_number", F.col("row_number") - 1)
    n = numbered.count()
    placed = numbered.withColumn("_place", permute(F.col("row_number"), n, seed))
    return placed.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn(
        "slot", _div(F.col("_place"), shards)).drop("_place")
