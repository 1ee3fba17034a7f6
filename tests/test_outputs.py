"""What jobs write beside the rows they return."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.text import normalize_name
from orderlens.operators import integrity
from orderlens.plans import cleaning
from orderlens.runtime import cut_lineage, job_dir, latest_finished, output_dir
from orderlens.schema import ORDER_SCHEMA
from orderlens.sources.csv import read_export_csv
from orderlens.sources.tables import read_order_lines
from tests.conftest import duck


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_second_run_to_the_same_folder_is_the_current_output(spark, small, odd, scratch):
    jobs.clean_orders(spark, small, out=scratch)
    second = jobs.clean_orders(spark, odd, out=scratch)
    current = read_export_csv(spark, latest_finished(spark, scratch), ORDER_SCHEMA)
    assert current.count() == second.count()
    assert current.agg({"price": "sum"}).collect() == second.agg({"price": "sum"}).collect()
    assert len(os.listdir(scratch)) == 2


def test_runs_are_named_in_order_even_after_one_from_the_future(spark, scratch):
    os.makedirs(f"{scratch}/run-20990101T000000-0123abcd")
    names = []
    for _ in range(3):
        names.append(output_dir(spark, "any", out=scratch))
        os.makedirs(names[-1])
    assert names == sorted(names) and names[0] > f"{scratch}/run-20990101T000000-0123abcd"


def test_job_folders_do_not_depend_on_the_working_directory(spark, scratch, monkeypatch):
    address = job_dir(spark, "any", f"file:{scratch}")
    monkeypatch.chdir("/")
    assert job_dir(spark, "any", f"file:{scratch}") == job_dir(spark, "any", scratch) == address


def test_the_audit_reports_every_stage(spark, odd, scratch):
    clean = jobs.audit_clean_orders(spark, odd, out=scratch)
    run = latest_finished(spark, scratch, table="clean")
    read = lambda name: spark.read.parquet(f"{run}/{name}")
    raw = read_order_lines(spark, odd)
    funnel = [tuple(r) for r in read("funnel").orderBy("stage").collect()]
    assert [r[:2] for r in funnel] == [(0, "input"), (1, "order_conflict"), (2, "product_conflict"), (3, "invalid")]
    kept = integrity.drop_order_conflicts(raw)
    assert [r[3] for r in funnel] == [raw.count(), kept.count(), duck(odd).sql(
        cleaning.AUDIT_CLEAN_ORDERS_SQL.replace("SELECT * FROM s11", "SELECT count(*) FROM s9")).fetchall()[0][0], clean.count()]
    assert all(a[3] - b[2] == b[3] for a, b in zip(funnel, funnel[1:]))
    assert rows(read("order_conflicts")) == rows(integrity.order_conflicts(raw))
    assert rows(read("name_variants_raw")) == rows(integrity.conflict_variants(kept, "product_id", "product_name"))
    assert rows(read("name_variants_normalised")) == rows(integrity.conflict_variants(
        kept.withColumn("product_name", normalize_name("product_name")), "product_id", "product_name"))
    assert read("value_counts").count() > 0
    assert read_export_csv(spark, f"{run}/clean", ORDER_SCHEMA).count() == clean.count()


def test_quarantined_and_valid_lines(spark, odd, scratch):
    tagged = jobs.quarantine_invalid_rows(spark, odd, out=scratch)
    stored = spark.read.parquet(latest_finished(spark, scratch))
    assert stored.where("status = 'valid'").count() == tagged.where("reason IS NULL").count() > 0
    assert stored.where("status = 'quarantined'").count() == tagged.where("reason IS NOT NULL").count() > 0


def test_every_sales_report_is_written(spark, small, scratch):
    for r in jobs.refresh_sales_reports(spark, small, out=scratch).collect():
        assert r["path"].startswith(scratch) and spark.read.parquet(r["path"]).count() == r["rows"] > 0


def test_the_report_refresh_writes_each_conflict_set_once(spark, small, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(cleaning, "cut_lineage", lambda df: written.append(df.columns) or cut_lineage(df))
    jobs.refresh_sales_reports(spark, small, out=scratch)
    assert written == [["order_id"], ["product_id"]]


def test_exported_csv_files_stay_small(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "CSV_FILE_ROWS", 300)
    exported = jobs.export_orders_csv(spark, small, scratch)
    files = exported.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) <= 300 and sum(r["count"] for r in files) == exported.count()
