"""Approximate summaries that stay cheap at any scale: each is a mergeable sketch computed as a
partial aggregate before the shuffle, so a group costs one small sketch per task.

* distinct counts: a DataSketches HLL sketch per group (``hll_sketch_agg``); with
  ``lg_k = 14`` the relative standard error is about 0.8%, and below a few hundred values the
  sketch keeps exact coupons, so small counts come out exact;
* quantiles: ``percentile_approx`` (a Greenwald-Khanna summary) with rank error 1/accuracy;
* heavy hitters: per-key counts with map-side combining, filtered against the table size, which
  a scalar subquery computes once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: Sequence[str], col: str, name: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-null ``col`` per group."""
    return (
        df.groupBy(*group)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("long").alias(name))
    )


def approx_quantiles_by(df: DataFrame, group: Sequence[str], col: str, probs: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per group; each result is a value present in the group."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    out = df.groupBy(*group).agg(q.alias("_q"))
    dtype = df.schema[col].dataType
    return out.select(*group, *[F.col("_q")[i].cast(dtype).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, name: str = "lines") -> DataFrame:
    """Values of ``col`` holding at least ``share`` of all rows, with their row counts."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    # The total is summed from the per-key counts, so the subquery reuses their shuffle.
    total = counts.agg(F.sum(name)).scalar()
    return counts.where(F.col(name) >= F.lit(share) * total)


# --- reference SQL (DuckDB) over a relation named clean_orders -------------------------------------
# The heavy-hitter counts are exact, so the statement states the result row for row.

TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS lines FROM clean_orders GROUP BY product_id)
SELECT product_id, lines FROM c WHERE lines >= 0.01 * (SELECT sum(lines) FROM c)"""
