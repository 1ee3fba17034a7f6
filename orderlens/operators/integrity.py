"""Integrity checks: exact duplicates and keys that map to more than one value.

Conflicts are found by a grouped ``count_distinct`` whose partial aggregation runs before the
shuffle, so a hot key costs one row per task, not one row per line.  Removing the rows of
conflicting keys is a left anti join: adaptive execution broadcasts the conflict set when it
turns out small and otherwise splits skewed key partitions of the line table, which a window
over the key could not do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.runtime import cut_lineage


def conflicts(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Keys with two or more distinct non-null values, with that number.  Null keys and null
    values never count."""
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(value).alias(name))
        .where(F.col(name) >= 2)
    )


def order_conflicts(df: DataFrame) -> DataFrame:
    """Orders with more than one payment transaction ID."""
    return conflicts(df, "order_id", "payment_txn_id", "txn_ids")


def product_conflicts(df: DataFrame) -> DataFrame:
    """Products with more than one product name."""
    return conflicts(df, "product_id", "product_name", "names")


def drop_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Remove every row of a key that has several values; rows with a null key stay."""
    bad = conflicts(df, key, value).select(key)
    return df.join(bad, on=key, how="left_anti")


def drop_order_conflicts(df: DataFrame) -> DataFrame:
    return drop_conflicts(df, "order_id", "payment_txn_id")


def conflict_variants(df: DataFrame, key: str, value: str, name: str = "lines") -> DataFrame:
    """For each non-null key with several non-null values: every value (null included) and the
    number of rows holding it.

    Rows are counted once per (key, value) with map-side combining and written; the conflict test and
    the semi join that applies it both read that much smaller table.
    """
    counts = cut_lineage(
        df.where(F.col(key).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias(name)))
    bad = (
        counts.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_values"))
        .where(F.col("_values") >= 2)
        .select(key)
    )
    return counts.join(bad, on=key, how="left_semi")


def sort_variants(variants: DataFrame, key: str = "product_id", value: str = "product_name",
                  count: str = "lines") -> DataFrame:
    """Variant listing ordered by key and count, both descending, ties by value."""
    return variants.orderBy(F.col(key).desc(), F.col(count).desc(), F.col(value).asc_nulls_first())


# --- reference SQL (DuckDB) over a relation named order_lines -----------------------------------

def conflicts_sql(relation: str, key: str, value: str, name: str) -> str:
    return f"""
SELECT {key}, count(DISTINCT {value}) AS {name} FROM {relation}
WHERE {key} IS NOT NULL AND {value} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT {value}) >= 2"""


def conflict_variants_sql(relation: str, key: str, value: str) -> str:
    return f"""
WITH c AS (SELECT {key}, {value}, count(*) AS lines FROM {relation} WHERE {key} IS NOT NULL GROUP BY ALL),
b AS (SELECT {key} FROM c WHERE {value} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2)
SELECT c.* FROM c WHERE EXISTS (SELECT 1 FROM b WHERE b.{key} = c.{key})"""


ORDER_CONFLICTS_SQL = conflicts_sql("order_lines", "order_id", "payment_txn_id", "txn_ids")
PRODUCT_CONFLICTS_RAW_SQL = conflicts_sql("order_lines", "product_id", "product_name", "names")
CONFLICT_VARIANTS_SQL = conflict_variants_sql("order_lines", "product_id", "product_name")
