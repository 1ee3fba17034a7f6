"""Streaming versions of the per-row clean, exact deduplication and two running reports.

Sources are folders into which order files arrive (Parquet by default); a path pattern selects
the order files of a folder that holds other tables too.  Every query records its
progress in a checkpoint folder, so a restart resumes where the last committed micro-batch
ended: the Parquet sink is exactly-once through its commit log, and report sinks write their
whole (small) result to a new folder per batch, so a replayed batch only adds a newer folder.

Stateful queries (deduplication, running counts) keep no watermark, because lines may arrive
days late and must still be matched; their state grows with the distinct keys seen, so they run
on the RocksDB state store, which keeps state on local disk with changelog checkpoints instead
of executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.analytics import line_revenue
from orderlens.plans.cleaning import clean_row_wise
from orderlens.runtime import latest_finished
from orderlens.schema import ORDER_COLUMNS, ORDER_SCHEMA

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a stateful query first starts)."""
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def order_stream(spark: SparkSession, source: str,
                 file_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as files, with the fixed 16-column schema.  ``source`` is a folder or a
    pattern of files and folders; part files of a table written as a folder are found too."""
    reader = spark.readStream.schema(ORDER_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(source)


def clean_rows(stream: DataFrame) -> DataFrame:
    """The per-row part of the full clean: places, completeness, names, flag and the validity
    gate; no deduplication or conflict checks, which need the whole table."""
    return clean_row_wise(stream)


def dedup_lines(stream: DataFrame) -> DataFrame:
    """Keep the first copy of lines equal in all 16 columns, however far apart they arrive."""
    return stream.dropDuplicates(ORDER_COLUMNS)


def hour_start(c: str = "datetime"):
    """Start of the clock hour of a timestamp without zone (no zone conversion)."""
    col = F.col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def hourly_orders(stream: DataFrame) -> DataFrame:
    """Distinct orders per clock hour of order time; late lines update their hour."""
    pairs = (
        stream.where(F.col("datetime").isNotNull() & F.col("order_id").isNotNull())
        .select(hour_start().alias("hour_start"), "order_id")
        .dropDuplicates(["hour_start", "order_id"])
    )
    return pairs.groupBy("hour_start").agg(F.count(F.lit(1)).alias("orders"))


def category_revenue(clean: DataFrame) -> DataFrame:
    """Running paid revenue and units per category over cleaned lines."""
    return (
        clean.where(F.col("payment_txn_success") == "Y")
        .groupBy("product_category")
        .agg(F.sum(line_revenue()).alias("_revenue"), F.sum("qty").cast("long").alias("units"))
        .select("product_category", F.col("_revenue").cast("double").alias("revenue"), "units")
    )


def latest_result(spark: SparkSession, out: str) -> str:
    """Folder of the newest finished batch result written by ``run_complete``."""
    path = latest_finished(spark, out, "batch-")
    if path is None:
        raise FileNotFoundError(f"no finished result under {out}")
    return path


def run_append(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Append new result rows to a Parquet folder; exactly once through the sink's commit log."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", out) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_complete(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Write the whole running result after each micro-batch to a new folder
    ``<out>/batch-<id>-<attempt>``; ``latest_result`` finds the newest finished one.  A replayed
    batch writes a new attempt folder, so nothing is overwritten or deleted."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# --- reference SQL (DuckDB): the final result of each stream over a view named order_lines -------

STREAM_DEDUP_LINES_SQL = f"SELECT DISTINCT {', '.join(ORDER_COLUMNS)} FROM order_lines"

STREAM_HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', datetime) AS hour_start, count(DISTINCT order_id) AS orders
FROM order_lines WHERE datetime IS NOT NULL AND order_id IS NOT NULL GROUP BY 1"""

# Over a relation named clean_rows holding the per-row clean.
CATEGORY_REVENUE_SQL = """
SELECT product_category, CAST(sum(qty * CAST(price AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       CAST(sum(qty) AS BIGINT) AS units
FROM clean_rows WHERE payment_txn_success = 'Y' GROUP BY product_category"""
