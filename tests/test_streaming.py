"""Streaming jobs: files arriving over several runs give the same final result as the batch
pipeline, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans.cleaning import clean_row_wise
from orderlens.sources.tables import read_order_lines
from orderlens.streaming import orders as streams


def _arrive(raw, folder, part):
    """Write one slice of the lines as a new file in the arriving folder."""
    raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == part).coalesce(1) \
        .write.mode("append").parquet(folder)


def test_clean_stream_resumes_without_loss_or_repeats(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    incoming, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    _arrive(raw, incoming, 0)
    streams.run_append(streams.clean_rows(streams.order_stream(spark, incoming)), out, ckpt).awaitTermination()
    _arrive(raw, incoming, 1)
    _arrive(raw, incoming, 2)
    streams.run_append(streams.clean_rows(streams.order_stream(spark, incoming)), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = clean_row_wise(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_dedup_and_hourly_streams_match_batch(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    incoming = os.path.join(scratch, "in")
    streams.use_rocksdb_state(spark)
    for part in range(3):
        _arrive(raw, incoming, part)
        streams.run_append(streams.dedup_lines(streams.order_stream(spark, incoming)),
                           os.path.join(scratch, "dedup"), os.path.join(scratch, "dedup_ckpt")).awaitTermination()
        streams.run_complete(streams.hourly_orders(streams.order_stream(spark, incoming)),
                             os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly_ckpt")).awaitTermination()
    dedup = spark.read.parquet(os.path.join(scratch, "dedup"))
    assert dedup.count() == raw.distinct().count()
    assert dedup.exceptAll(raw.distinct()).isEmpty()
    hourly = spark.read.parquet(streams.latest_result(spark, os.path.join(scratch, "hourly")))
    want = (raw.where("datetime IS NOT NULL AND order_id IS NOT NULL")
            .groupBy(streams.hour_start().alias("hour_start"))
            .agg(F.count_distinct("order_id").alias("orders")))
    assert hourly.exceptAll(want).isEmpty() and want.exceptAll(hourly).isEmpty()


def test_stream_job_reads_a_table_of_part_files_and_later_parts(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    for part in (0, 1):
        _arrive(raw, f"{scratch}/order_lines.parquet", part)
    jobs.stream_clean_rows(spark, scratch)
    _arrive(raw, f"{scratch}/order_lines.parquet", 2)
    got, want = jobs.stream_clean_rows(spark, scratch), clean_row_wise(raw)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
