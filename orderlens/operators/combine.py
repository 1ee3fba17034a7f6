"""Combining tables: placing fragments side by side by line position, giving rows a dense
position in a total order, and turning merged mock rows into the export shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.text import recode, unwrap_list_text
from orderlens.functions.values import format_id, parse_timestamp
from orderlens.runtime import cut_lineage
from orderlens.schema import ORDER_COLUMNS


def zip_columns(frames: Sequence[DataFrame], on: str = "line_no") -> DataFrame:
    """Place tables side by side by their position column ``on``: one row per position present
    in any table, with nulls for the columns of a table that lacks it.  Output: ``on``, then each
    table's other columns in table order.  Each table is a full outer equi-join on the position,
    so no table passes through one task."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on=on, how="full_outer")
    return out


def number_rows_in_file_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number the rows of a file-based DataFrame 1..N in file order (files by path, rows as they
    stand in each file), for joining fragments that only line up by position.

    A scan reads each file split in order, so a row's place is its index within its split plus
    the number of rows in all earlier splits.  Splits are ordered by file path and start offset;
    Spark may pack several splits into one task in another order, which this does not depend
    on.  The per-split counts form a table with one row per split, the only data that meets in
    one task.  ``df`` must come straight from a file source (it reads ``_metadata``)."""
    rows = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    rows = cut_lineage(rows)
    splits = rows.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(F.broadcast(offsets), on=["_file", "_block"]).withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    return numbered.select(name, *df.columns)


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..N in ``order`` without a global window.

    Rows are range-partitioned and sorted by ``order``; each row's index within its partition
    comes from ``monotonically_increasing_id`` and each partition's offset from a table with one
    row per partition.  The sorted rows are checkpointed first so both uses see the same
    partitions.  Rows equal in ``order`` get distinct, arbitrary positions among themselves.
    """
    order = list(order)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, broadcast to every task.
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), on="_part")
        .withColumn(name, (F.col("_offset") + within + 1).cast("long"))
        .drop("_part", "_mid", "_offset")
    )


def prefix_sums(df: DataFrame, order: Sequence[Column], weight: str, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows earlier in ``order``, without a global
    window.  Rows are range-partitioned and sorted by ``order``; a window within each range
    partition gives the local running sum, and a table with one row per partition gives each
    partition's offset.  The sorted rows are checkpointed so both uses see the same partitions."""
    order = list(order)
    ranged = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a bounded table, broadcast to every task.
    return (
        ranged.join(F.broadcast(offsets), on="_part")
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(weight).over(local), F.lit(0)))
        .drop("_part", "_mid", "_offset")
    )


def conform_mock_orders(merged: DataFrame) -> DataFrame:
    """Merged mock rows in the 16-column export shape the cleaner reads.

    Rows without an order ID are dropped.  IDs become prefixed text (``-1`` gives ``oid_-1``),
    ``Date`` is parsed as ``yyyy-MM-dd HH:mm:ss`` (null when it does not parse), United Kingdom
    is renamed Great Britain, and a website written as ``['www...']`` loses its list brackets.
    """
    return merged.where(F.col("order_id").isNotNull()).select(
        format_id("order_id", "oid_").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        "customer_name",
        format_id(F.col("product_id"), "pid_").alias("product_id"),
        "product_name",
        "product_category",
        "payment_type",
        F.col("qty").cast("int").alias("qty"),
        F.col("price").cast("double").alias("price"),
        parse_timestamp("Date").alias("datetime"),
        recode("Country", {"United Kingdom": "Great Britain"}).alias("country"),
        F.col("City").alias("city"),
        unwrap_list_text("ecommerce_website_name").alias("ecommerce_website_name"),
        "payment_txn_id",
        "payment_txn_success",
        "failure_reason",
    ).select(*ORDER_COLUMNS)


# --- reference SQL (DuckDB) over a relation named merged ------------------------------------------

CONFORM_MOCK_ORDERS_SQL = """
SELECT 'oid_' || CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id,
       customer_name, 'pid_' || product_id AS product_id, product_name, product_category, payment_type,
       CAST(qty AS INTEGER) AS qty, CAST(price AS DOUBLE) AS price,
       CASE WHEN regexp_full_match(Date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(Date, '%Y-%m-%d %H:%M:%S') END AS datetime,
       CASE WHEN Country = 'United Kingdom' THEN 'Great Britain' ELSE Country END AS country,
       City AS city,
       CASE WHEN starts_with(ecommerce_website_name, '[''') AND ends_with(ecommerce_website_name, ''']')
                 AND length(ecommerce_website_name) >= 4
            THEN substr(ecommerce_website_name, 3, length(ecommerce_website_name) - 4)
            ELSE ecommerce_website_name END AS ecommerce_website_name,
       payment_txn_id, payment_txn_success, failure_reason
FROM merged WHERE order_id IS NOT NULL"""
