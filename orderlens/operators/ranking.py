"""Competition ranking ("1 + number of rows with a strictly greater value"; ties share a rank).

Within groups (``partition_by``) this is ``rank()`` over a window on already aggregated rows,
whose groups are small (hours of a day, categories of a country).  A ranking over a whole table
is not done with an unpartitioned window, which would move every row into one task: the rows are
first reduced to a histogram of distinct values, the rank of each distinct value is computed on
that histogram, and the ranks are joined back.  For counts, a table with N input rows has at
most sqrt(2N) distinct values, so the single-task step stays small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.runtime import cut_lineage


def rank_desc(df: DataFrame, value: str, partition_by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + the number of rows (in the same partition) with a greater ``value``."""
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
        return df.withColumn(name, F.rank().over(w).cast("int"))
    df = cut_lineage(df)  # read twice below
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        value, (F.lit(1) + F.coalesce(F.sum("_rows").over(above), F.lit(0))).cast("int").alias(name)
    )
    return df.join(ranks, on=value, how="inner")
