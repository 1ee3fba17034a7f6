"""Laws the pipelines, generators and fault injectors must satisfy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import faults, synth
from orderlens.operators.rules import gate_rules, passes
from orderlens.plans import cleaning
from orderlens.runtime import job_dir, latest_finished
from orderlens.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderlens.sources.csv import export_csv, read_export_csv
from orderlens.sources.tables import read_order_lines, read_table


def test_funnel_adds_up_and_ends_at_the_clean_count(spark, odd):
    raw = read_order_lines(spark, odd)
    funnel = {r["stage"]: r for r in cleaning.full_clean_funnel(raw).collect()}
    assert funnel[0]["remaining"] == raw.count()
    assert sum(r["removed"] for r in funnel.values()) + funnel[7]["remaining"] == funnel[0]["remaining"]
    assert funnel[7]["remaining"] == cleaning.clean_orders(raw).count()
    for stage in range(1, 8):
        assert funnel[stage]["removed"] > 0, funnel[stage]


def test_clean_output_passes_the_gate_and_both_dependencies(spark, odd):
    out = cleaning.clean_orders(read_order_lines(spark, odd))
    assert out.where(~passes(gate_rules())).count() == 0
    assert out.groupBy("order_id").agg(F.count_distinct("payment_txn_id").alias("n")).where("n > 1").count() == 0
    assert out.groupBy("product_id").agg(F.count_distinct("product_name").alias("n")).where("n > 1").count() == 0


def test_clean_until_stable_is_a_fixed_point(spark, odd):
    stable = jobs.clean_until_stable(spark, odd)
    again = cleaning.clean_orders(stable)
    assert stable.count() == again.count() == stable.distinct().count()
    assert again.exceptAll(stable).isEmpty()


def _blank_as_null(df):
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def test_csv_export_round_trip(spark, odd, scratch):
    raw = read_order_lines(spark, odd)
    export_csv(raw, os.path.join(scratch, "out"))
    back = read_export_csv(spark, os.path.join(scratch, "out"), ORDER_SCHEMA)
    blank_as_null = _blank_as_null(raw)
    assert back.count() == raw.count()
    assert back.exceptAll(blank_as_null).isEmpty() and blank_as_null.exceptAll(back).isEmpty()


def test_clean_csv_export_writes_the_clean_rows(spark, small, scratch):
    path = os.path.join(scratch, "export")
    export_csv(read_order_lines(spark, small), path)
    clean = jobs.clean_csv_export(spark, path)
    written = read_export_csv(spark, latest_finished(spark, job_dir(spark, "clean_csv_export", path), "run-"), ORDER_SCHEMA)
    assert written.count() == clean.count() > 0
    assert written.exceptAll(_blank_as_null(clean)).isEmpty()


def _sorted_rows(df):
    return sorted(map(repr, df.collect()))


def test_clean_csv_export_reads_and_writes_compressed_files(spark, small, scratch):
    raw = read_order_lines(spark, small)
    export_csv(raw, f"{scratch}/plain")
    export_csv(raw, f"{scratch}/packed", compression="gzip")
    size = lambda path: sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.startswith("part-"))
    plain = jobs.clean_csv_export(spark, f"{scratch}/plain", f"{scratch}/a", compression="none")
    packed = jobs.clean_csv_export(spark, f"{scratch}/packed", f"{scratch}/b")
    assert _sorted_rows(plain) == _sorted_rows(packed)
    written = [latest_finished(spark, f"{scratch}/{name}") for name in "ab"]
    assert size(f"{scratch}/packed") < size(f"{scratch}/plain") / 2 and size(written[1]) < size(written[0]) / 2
    assert _sorted_rows(read_export_csv(spark, written[0], ORDER_SCHEMA)) == _sorted_rows(read_export_csv(spark, written[1], ORDER_SCHEMA))


def _same_for_any_partitioning(spark, build):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = build()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = build()
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_synthetic_tables_do_not_depend_on_partitioning(spark, small):
    products = read_table(spark, small, "product_catalog").repartition(5)
    assert _same_for_any_partitioning(spark, lambda: synth.synth_orders(spark, 2000, products, 7))
    sites = read_table(spark, small, "websites")
    assert _same_for_any_partitioning(spark, lambda: synth.synth_payments(spark, 2000, sites, 7))


def test_synth_payments_ids_unique_and_outcomes_consistent(spark, small):
    pay = synth.synth_payments(spark, 20000, read_table(spark, small, "websites"), 3)
    assert pay.select("payment_txn_id").distinct().count() == 20000
    assert pay.where("(payment_txn_success = 'Y') = (failure_reason IS NOT NULL)").count() == 0
    share = pay.where("payment_txn_success = 'Y'").count() / 20000
    assert 0.88 < share < 0.92


def test_synth_orders_customer_names_fixed(spark, small):
    orders = synth.synth_orders(spark, 5000, read_table(spark, small, "product_catalog"), 1)
    assert orders.groupBy("customer_id").agg(F.count_distinct("customer_name").alias("n")).where("n > 1").count() == 0
    assert orders.select(F.min("qty"), F.max("qty")).first() == (1, 100)


def test_corrupt_cells_changes_at_most_one_cell(spark, small):
    src = read_table(spark, small, "mock_orders")
    out = faults.corrupt_order_cells(src, rate=0.2, seed=5)
    cols = [c for c in src.columns if c != "line_no"]
    joined = src.alias("a").join(out.alias("b"), "line_no")
    changed = sum((~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).cast("int") for c in cols)
    counts = {r["n"]: r["count"] for r in joined.select(changed.alias("n")).groupBy("n").count().collect()}
    assert set(counts) <= {0, 1} and counts.get(1, 0) > 0
    assert joined.where(~F.col("a.qty").eqNullSafe(F.col("b.qty"))).count() == 0


def test_corrupt_places_one_differing_fault(spark, small):
    src = read_table(spark, small, "mock_places")
    out = faults.corrupt_places(src, read_table(spark, small, "geo_countries"), rate=0.3, seed=9)
    j = src.alias("a").join(out.alias("b"), "line_no")
    changed = sum((F.col(f"a.{c}") != F.col(f"b.{c}")).cast("int") for c in ["Date", "Country", "City"])
    counts = {r["n"]: r["count"] for r in j.select(changed.alias("n")).groupBy("n").count().collect()}
    assert set(counts) <= {0, 1} and counts.get(1, 0) > 0


def test_inject_duplicates_only_adds_copies(spark, small):
    raw = read_order_lines(spark, small)
    out = faults.inject_duplicates(raw, rate=0.1, seed=4)
    added = out.exceptAll(raw)
    assert raw.exceptAll(out).isEmpty() and added.count() > 0
    assert added.exceptAll(raw).isEmpty()


def test_inject_outliers_keeps_rows(spark, small):
    raw = read_order_lines(spark, small)
    out = faults.inject_outliers(raw, rate=0.1, factor=100, seed=4)
    assert out.count() == raw.count()
    assert out.where("qty > 100").count() > raw.where("qty > 100").count()


def test_shuffle_positions_are_a_permutation(spark, odd):
    raw = read_order_lines(spark, odd)
    out = faults.shuffle_rows(raw, seed=11)
    n = raw.count()
    stats = out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(stats) == (1, n, n)
    assert out.drop("position").exceptAll(raw).isEmpty()


def test_generated_mock_dataset_has_few_rogue_rows(spark, small):
    n = 20000
    data = jobs.mock.synth_dataset(spark, n, read_table(spark, small, "product_catalog"),
                                   read_table(spark, small, "geo_cities"), read_table(spark, small, "geo_countries"),
                                   read_table(spark, small, "websites"), seed=3)
    assert data.count() == n
    rogue = n - cleaning.clean_orders(data).count()
    assert 0 < rogue < 0.05 * n


def test_no_python_udfs_and_only_aggregates_meet_in_one_task(spark, small):
    """Only already aggregated rows (a histogram of distinct values, one row per task) may be
    sent to a single partition; line rows never are."""
    for name in ["top_categories", "traffic_by_city", "product_monthly_trend", "stage_funnel",
                 "clean_orders", "value_counts_lowest"]:
        df = getattr(jobs, name)(spark, small)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        lines = plan.splitlines()
        for i, text in enumerate(lines):
            if "Exchange SinglePartition" in text:
                child = next(t for t in lines[i + 1:] if "+-" in t or ":-" in t)
                assert "HashAggregate" in child or "ShuffleQueryStage" in child, (name, child)


def test_scans_read_only_needed_columns(spark, small):
    plan = jobs.quantity_outliers(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(qty), GreaterThan(qty,100)]" in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,qty:int>" in plan


def test_row_counts_cover_every_table(spark, small):
    got = {r["table_name"]: r["rows"] for r in jobs.row_counts(spark, small).collect()}
    assert got["order_lines"] == read_table(spark, small, "order_lines").count()
    assert set(got) == set(jobs.AUDITED_TABLES)


def test_columns_keep_canonical_order(spark, small):
    assert jobs.clean_orders(spark, small).columns == ORDER_COLUMNS


def test_skipping_repeat_removal_keeps_the_distinct_rows(spark, odd):
    raw = read_order_lines(spark, odd)
    kept = cleaning.clean_orders(raw, drop_repeats=False)
    clean = cleaning.clean_orders(raw)
    assert kept.distinct().exceptAll(clean.distinct()).isEmpty()
    assert clean.distinct().exceptAll(kept.distinct()).isEmpty()


def test_distinct_count_reports_prune_unused_columns(spark, small):
    plan = jobs.peak_hours(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "customer_name" not in plan and "failure_reason" not in plan and "payment_type" not in plan


def test_shuffle_splits_a_large_group_of_copies(spark):
    # One row repeated many times, plus a few others, all made up for the test.
    rows = [("oid_1", "x")] * 3000 + [(f"oid_{i}", "y") for i in range(2, 50)]
    df = spark.createDataFrame(rows, "order_id string, tag string")
    out = faults.shuffle_rows(df, seed=5)
    stats = out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(stats) == (1, len(rows), len(rows))
    assert out.drop("position").exceptAll(df).isEmpty() and df.exceptAll(out.drop("position")).isEmpty()


def test_dense_index_of_a_large_dimension_is_complete(spark):
    from orderlens import runtime

    dim = spark.range(100).selectExpr("id * 3 AS key")
    indexed, n = runtime.with_dense_index(dim, ["key"], "idx")
    assert n == 100
    assert [tuple(r) for r in indexed.orderBy("key").select("key", "idx").collect()] == [(3 * i, i) for i in range(100)]


def test_injected_rows_do_not_depend_on_partitioning(spark, odd):
    raw = read_order_lines(spark, odd)
    assert _same_for_any_partitioning(spark, lambda: faults.inject_outliers(raw.repartition(3), 0.01, 100, 8))
    assert _same_for_any_partitioning(spark, lambda: faults.inject_duplicates(raw.repartition(5), 0.02, 8))
    n = raw.count()
    assert faults.inject_duplicates(raw, 0.02, 8).count() - n == int(n * 0.02)


def test_materialised_and_lazy_cleans_agree(spark, odd):
    raw = read_order_lines(spark, odd)
    lazy = cleaning.clean_orders(raw, materialize=False)
    stored = cleaning.clean_orders(raw, materialize=True)
    assert lazy.exceptAll(stored).isEmpty() and stored.exceptAll(lazy).isEmpty()
    assert (sorted(tuple(r) for r in cleaning.full_clean_funnel(raw, materialize=True).collect())
            == sorted(tuple(r) for r in cleaning.full_clean_funnel(raw, materialize=False).collect()))
    integrity_lazy = cleaning.clean_integrity(raw, materialize=False)
    integrity_stored = cleaning.clean_integrity(raw, materialize=True)
    assert integrity_lazy.exceptAll(integrity_stored).isEmpty() and integrity_stored.exceptAll(integrity_lazy).isEmpty()
