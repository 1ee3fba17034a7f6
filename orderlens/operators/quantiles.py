"""Exact order statistics of groups of any size.

A group's values are first counted, so equal ones become one row.  The distinct values are then
range-partitioned and sorted, which gives each the number of rows below it.  No task holds a group,
and no value is estimated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.combine import prefix_sums
from orderlens.runtime import cut_lineage

# Different measures are placed together, as one exact type.
VALUE = "decimal(38,4)"


def stack_measures(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per row and measure: ``by``, ``measure`` and its ``value``."""
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast(VALUE).alias("value")) for m in measures]
    return df.select(*by, F.inline(F.array(*pairs)))


def value_places(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Every distinct value of a group with its number of ``rows``, the rows ``below`` it and the
    group's rows in all (``size``).  The ``by`` columns must not be null."""
    counts = df.groupBy(*by, value).agg(F.count("*").alias("rows"))
    placed = prefix_sums(counts, [F.col(c) for c in [*by, value]], "rows", "_before")
    groups = cut_lineage(placed.groupBy(*by).agg(F.min("_before").alias("_first"), F.sum("rows").alias("size")))
    return placed.join(groups, list(by)).withColumn("below", F.col("_before") - F.col("_first")).drop("_before", "_first")


def holds_place(place: Column) -> Column:
    """Whether a value stands at a place, counted from 1, in its group's order."""
    return (F.col("below") < place) & (place <= F.col("below") + F.col("rows"))


def medians(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The exact median of each measure in each group, as ``median_<measure>``: with an even number of
    rows, the mean of the middle two."""
    placed = value_places(stack_measures(df, by, measures), [*by, "measure"])
    middle = [holds_place(F.expr("(size + 1) div 2")).cast("int"), holds_place(F.expr("size div 2 + 1")).cast("int")]
    found = placed.withColumn("_times", middle[0] + middle[1]).where("_times > 0")
    half = lambda m: F.sum(F.when(F.col("measure") == m, F.col("value") * F.col("_times"))).cast("double") / 2
    return found.groupBy(*by).agg(*[half(m).alias(f"median_{m}") for m in measures])


def fifths(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Rate every row of ``df`` (one per ``key``) from 1 to 5 in each measure, as ``<measure>_fifth``:
    1 plus the number of whole fifths of all rows with a lower value.  Equal values share a rating.

    Only four values of each measure part the ratings, so these are found and compared with."""
    placed = value_places(stack_measures(df, [key], measures), ["measure"])
    bounds = [holds_place(F.expr(f"({k} * size + 4) div 5")).cast("int") for k in range(1, 5)]
    found = placed.withColumn("times", bounds[0] + bounds[1] + bounds[2] + bounds[3]).where("times > 0")
    limits = found.agg(F.collect_list(F.struct("measure", "value", "times")).alias("limits")).scalar()
    passed = lambda m: F.aggregate(
        "_limits", F.lit(1), lambda n, x: n + F.when(
            (x["measure"] == m) & (x["value"] < F.col(m).cast(VALUE)), x["times"]).otherwise(0))
    return df.withColumn("_limits", limits).withColumns({f"{m}_fifth": passed(m) for m in measures}).drop("_limits")
