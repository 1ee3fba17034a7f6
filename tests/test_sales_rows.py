"""Sales reports over a few hand-made clean lines, with the rows they must give."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from orderlens.operators import analytics, integrity

# Made up for the test: (order, customer, product, country, time, quantity, price, paid).
LINES = [
    ("order_1", "c1", "pid_1", "FRANCE", datetime(2021, 1, 31, 9), 2, 10.0, "Y"),
    ("order_2", "c1", "pid_1", "GERMANY", datetime(2021, 4, 1, 10), 5, 10.0, "Y"),
    ("order_3", "c2", "pid_1", "FRANCE", datetime(2021, 4, 30, 11), 1, 10.0, "N"),
    ("order_4", None, "pid_2", "FRANCE", datetime(2021, 1, 5, 9), 3, 1.5, "Y"),
    ("order_5", "c2", "pid_2", "GERMANY", datetime(2021, 5, 5, 9), 4, 1.5, "N"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "order_id string, customer_id string, product_id string, country string, "
                                        "datetime timestamp_ntz, qty int, price double, payment_txn_success string")


def test_trend_fills_months_without_sales(lines):
    got = sorted(map(tuple, analytics.product_monthly_trend(lines).collect()), key=lambda r: r[:2])
    assert got == [
        ("pid_1", date(2021, 1, 1), 2, 20.0, None, None),
        ("pid_1", date(2021, 2, 1), 0, 0.0, -2, -20.0),
        ("pid_1", date(2021, 3, 1), 0, 0.0, 0, 0.0),
        ("pid_1", date(2021, 4, 1), 5, 50.0, 5, 50.0),
        ("pid_2", date(2021, 1, 1), 3, 4.5, None, None),
    ]


def test_customers_are_new_once_across_countries(lines):
    got = {tuple(r) for r in analytics.active_customers_by_country_month(lines).collect()}
    assert got == {
        ("FRANCE", date(2021, 1, 1), 1, 2, 1),
        ("GERMANY", date(2021, 4, 1), 1, 1, 0),
        ("FRANCE", date(2021, 4, 1), 1, 1, 1),
        ("GERMANY", date(2021, 5, 1), 1, 1, 0),
    }


def test_variants_list_null_names_of_conflicting_products_only(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("a", None), ("b", "x"), ("b", None), (None, "z")],
                                 "product_id string, product_name string")
    got = {tuple(r) for r in integrity.conflict_variants(rows, "product_id", "product_name").collect()}
    assert got == {("a", "x", 2), ("a", "y", 1), ("a", None, 1)}


def test_lines_are_read_once(lines, scratch):
    lines.write.parquet(f"{scratch}/lines")
    stored = lines.sparkSession.read.parquet(f"{scratch}/lines")
    plan = analytics.product_monthly_trend(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
