"""CSV readers and writers, positional merging and small operators, on rows built here.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

from orderlens.operators.combine import zip_columns
from orderlens.operators.integrity import conflict_variants, sort_variants
from orderlens.operators.spec import ORDER_SPEC, load_spec, synth_from_spec
from orderlens.sources.csv import export_csv, read_csv, read_csv_na, read_export_csv, write_csv


def test_zip_columns_pads_unequal_fragments(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "line_no long, a string").repartition(3)
    b = spark.createDataFrame([(1, 10), (2, 20)], "line_no long, b int")
    c = spark.createDataFrame([(2, True), (4, False)], "line_no long, c boolean").repartition(2)
    got = sorted(tuple(r) for r in zip_columns([a, b, c]).collect())
    assert got == [(1, "x", 10, None), (2, "y", 20, True), (3, "z", None, None), (4, None, None, False)]


def test_na_words_become_null_exactly(spark, scratch):
    path = os.path.join(scratch, "payments")
    rows = [(1, "N/A", "NULL", "Undefined"), (2, "n/a ", "null", "?"), (3, "NA", "None", "nan")]
    df = spark.createDataFrame(rows, "line_no long, a string, b string, c string")
    write_csv(df, path)
    back = read_csv_na(spark, path, "line_no long, a string, b string, c string")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, None, None, "Undefined"), (2, "n/a ", None, "?"), (3, None, None, None)]


def test_read_csv_with_schema_and_inference(spark, scratch):
    path = os.path.join(scratch, "t")
    write_csv(spark.createDataFrame([(1, 2.5, "a")], "i int, d double, s string"), path)
    assert read_csv(spark, path).dtypes == [("i", "int"), ("d", "double"), ("s", "string")]
    assert read_csv(spark, path, "i long, d double, s string").first() == (1, 2.5, "a")


def test_large_csv_file_is_shared_by_tasks_unless_values_hold_line_breaks(spark, scratch):
    path, rows = os.path.join(scratch, "t"), spark.range(20_000).selectExpr("id", "concat('a, \"', id, '\"') AS s")
    export_csv(rows, path, single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, shared = (read_export_csv(spark, path, "id long, s string", line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert shared.count() == 20_000 and shared.exceptAll(rows).isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_part_files_have_a_row_limit(spark, scratch):
    path = os.path.join(scratch, "t")
    export_csv(spark.range(0, 1000, 1, 1), path, file_rows=300)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert read_export_csv(spark, path, "id long").count() == 1000


def test_sort_variants_orders_key_and_count_descending(spark):
    rows = [("pid_1", "A"), ("pid_1", "B"), ("pid_1", "B"), ("pid_2", "C"), ("pid_2", None), ("pid_3", "D")]
    df = spark.createDataFrame(rows, "product_id string, product_name string")
    got = [tuple(r) for r in sort_variants(conflict_variants(df, "product_id", "product_name")).collect()]
    assert got == [("pid_1", "B", 2), ("pid_1", "A", 1)]


def test_spec_from_yaml_orders_columns_by_position(spark):
    text = """
columns:
  - {name: b, type: customint, start: 1, end: 3, pos: 2}
  - {name: a, type: customseq, pos: 1}
  - {name: c, type: customlist, values: [x, y], pos: 2}
  - {name: d, type: , pos: 3}
"""
    df = synth_from_spec(spark, load_spec(text), 50, seed=1)
    assert df.columns == ["a", "b", "c", "d"]
    assert df.where("b < 1 OR b > 3 OR c NOT IN ('x', 'y') OR d IS NOT NULL").count() == 0
    assert [r.a for r in df.orderBy("a").limit(3).collect()] == [1, 2, 3]


def test_order_spec_has_eleven_kinds(spark):
    kinds = {e["type"] for e in ORDER_SPEC if e["type"]}
    assert len(kinds) == 11
    assert synth_from_spec(spark, ORDER_SPEC, 100, seed=2).count() == 100


def test_rows_numbered_in_file_order_across_splits(spark, scratch):
    from orderlens.operators.combine import number_rows_in_file_order

    path = os.path.join(scratch, "lines.csv")
    with open(path, "w") as f:
        f.write("value\n")
        for i in range(20000):
            f.write(f"row{i:06d}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = spark.read.option("header", "true").schema("value string").csv(path)
        assert df.rdd.getNumPartitions() > 5
        got = number_rows_in_file_order(df).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.value) for r in got) == [(i + 1, f"row{i:06d}") for i in range(20000)]


def test_time_text_does_not_depend_on_the_session_zone(spark):
    from orderlens.functions.values import format_timestamp, parse_timestamp, shift_days

    # 02:30 on 2021-03-14 does not exist in Los Angeles; it must still round-trip unchanged.
    rows = [("2021-03-14 02:30:00",), ("2021-02-30 10:00:00",), ("2016-01-01 00:00:05",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in df.select(format_timestamp(parse_timestamp("d")),
                                           format_timestamp(shift_days(parse_timestamp("d"), 1))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2021-03-14 02:30:00", "2021-03-15 02:30:00"), (None, None),
                   ("2016-01-01 00:00:05", "2016-01-02 00:00:05"), (None, None)]


def test_csv_keeps_quotes_commas_and_line_breaks(spark, scratch):
    rows = [('say "hi", ok', 1), ("two\nlines", 2), (" padded ", 3)]  # made up for the test
    df = spark.createDataFrame(rows, "note string, n int")
    write_csv(df, f"{scratch}/notes")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/notes", df.schema).collect())) == sorted(rows)
