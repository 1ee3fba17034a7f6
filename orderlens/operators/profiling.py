"""Profiling reports returned as DataFrames: row counts, value frequencies, distinct values,
summary statistics and placeholder counts.

Reports over several columns are computed in one scan: frequencies use ``groupingSets`` (one
``Expand`` + one aggregate), summaries and placeholder counts use a single global aggregate whose
one-row result is unpivoted with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import strip_tabs
from orderlens.functions.values import format_price, format_timestamp
from orderlens.schema import PLACEHOLDERS


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``.  Parquet row counts come from file
    footers, so this does not read the data."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_text(df: DataFrame, col: str) -> Column:
    """A value as text: prices with two decimals, timestamps to whole seconds, numbers as
    decimal integers, text unchanged; null stays null."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return format_price(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return format_timestamp(c)
    return c.cast("string")


def value_counts_lowest(df: DataFrame, cols: Sequence[str], top: int = 10) -> DataFrame:
    """For each column: rows per distinct value (null is a value), the ``top`` lowest values in
    the column's own order with null first.  Output: ``column_name``, ``position`` (1..top),
    ``value`` (as text), ``count``.

    One scan: every column is grouped in one ``groupingSets`` aggregate, whose groups are then
    numbered per column.  Spark keeps only the lowest ones of each task before that shuffle."""
    cols = list(cols)
    groups = {(1 << len(cols)) - 1 - (1 << (len(cols) - 1 - k)): c for k, c in enumerate(cols)}
    counts = df.groupingSets([[c] for c in cols], *cols).agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
    # All columns but the group's own are null, so ordering by all of them orders by that one.
    in_order = Window.partitionBy("_gid").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    lowest = counts.withColumn("position", F.row_number().over(in_order)).where(F.col("position") <= top)
    name = F.coalesce(*[F.when(F.col("_gid") == g, F.lit(c)) for g, c in groups.items()])
    value = F.coalesce(*[F.when(F.col("_gid") == g, as_text(df, c)) for g, c in groups.items()])
    return lowest.select(name.alias("column_name"), "position", value.alias("value"), F.col("count").cast("long").alias("count"))


def rare_values(df: DataFrame, cols: Sequence[str] = ("qty", "product_id")) -> DataFrame:
    """Every distinct value of each column with its row count, rarest first when sorted by
    ``count``.  Output: ``column_name``, ``value`` (as text), ``count``."""
    parts = [
        df.groupBy(F.col(c)).agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(c).alias("column_name"), as_text(df, c).alias("value"), F.col("count").cast("long"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def distinct_values_by(df: DataFrame, group: str, col: str) -> DataFrame:
    """Distinct (group, value) pairs in one aggregate, e.g. the cities of each country."""
    return df.select(group, col).distinct()


def distinct_websites(df: DataFrame, col: str = "ecommerce_website_name") -> DataFrame:
    """Distinct website values before (``stage = 'before'``) and after tab removal and
    trimming (``'after'``), over rows with country, city and website present."""
    rows = df.where(F.col("country").isNotNull() & F.col("city").isNotNull() & F.col(col).isNotNull())
    both = rows.select(F.array(
        F.struct(F.lit("before").alias("stage"), F.col(col).alias(col)),
        F.struct(F.lit("after").alias("stage"), strip_tabs(col).alias(col)),
    ).alias("_v"))
    return both.select(F.inline("_v")).distinct()


def summarize(df: DataFrame, cols: Sequence[str] = ("qty", "price")) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column, in one
    aggregate.  Output: ``column_name``, ``count``, ``mean``, ``stddev``, ``min``, ``max``."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").cast("long").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in cols]
    return one.select(F.inline(F.array(*rows)))


def placeholder_profile(df: DataFrame, cols: Sequence[str] | None = None,
                        tokens: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """How often each text column holds a placeholder word: each non-null cell is trimmed of
    spaces and lower-cased and counted under the token it equals.  Output: ``column_name``,
    ``placeholder``, ``count`` (only counts above 0).

    Each row is unpivoted into (column, normalised cell) pairs inside the scan's code-generated
    stage, pairs that are not placeholders are dropped at once, and the rest are counted with
    map-side combining, so the shuffle carries at most columns x tokens rows per task."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lower(F.trim(F.col(c))).alias("placeholder"))
                      for c in cols])
    return (
        df.select(F.inline(cells))
        .where(F.col("placeholder").isin(list(tokens)))
        .groupBy("column_name", "placeholder")
        .agg(F.count(F.lit(1)).alias("count"))
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------------------

def value_counts_lowest_sql(relation: str, cols: Sequence[tuple[str, str]], top: int = 10) -> str:
    """``cols`` pairs a column with the DuckDB expression that renders its value as text."""
    parts = [f"""
SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY v NULLS FIRST) AS INTEGER) AS position,
       {text.replace('{v}', 'v')} AS value, n AS count
FROM (SELECT {c} AS v, count(*) AS n FROM {relation} GROUP BY 1 ORDER BY 1 NULLS FIRST LIMIT {top})"""
             for c, text in cols]
    return "\nUNION ALL\n".join(parts)


def rare_values_sql(relation: str, cols: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count FROM {relation} GROUP BY {c}"
        for c in cols)


def summarize_sql(relation: str, cols: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {relation}"""
        for c in cols)


def placeholder_profile_sql(relation: str, cols: Sequence[str], tokens: Sequence[str] = PLACEHOLDERS) -> str:
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in tokens)
    return f"""
WITH u AS (UNPIVOT (SELECT {', '.join(cols)} FROM {relation}) ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, lower(trim(v, ' ')) AS placeholder, count(*) AS count
FROM u WHERE lower(trim(v, ' ')) IN ({listed}) GROUP BY 1, 2"""


DISTINCT_WEBSITES_SQL = """
WITH r AS (SELECT ecommerce_website_name AS w FROM order_lines
           WHERE country IS NOT NULL AND city IS NOT NULL AND ecommerce_website_name IS NOT NULL)
SELECT DISTINCT 'before' AS stage, w AS ecommerce_website_name FROM r
UNION
SELECT DISTINCT 'after', trim(regexp_replace(w, '\\\\t|\\t', '', 'g'), ' ') FROM r"""
