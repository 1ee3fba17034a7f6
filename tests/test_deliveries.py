"""The clean table kept up to date by deliveries, against cleaning all of them at once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.plans.cleaning import clean_orders
from orderlens.plans.deliveries import clean_table, load_delivery
from orderlens.schema import ORDER_SCHEMA
from orderlens.sources.tables import read_order_lines
from tests.test_cleaning_cases import line


def lamp(order_id, **changes):
    """A line made up for the test: a lamp in an order with one transaction ID."""
    return line(**{"order_id": order_id, "payment_txn_id": f"T_{order_id}", "product_id": "pid_1", "product_name": "Lamp", **changes})


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def deliver(spark, scratch):
    """Load lines made up for a test; returns {(change, order, name): rows}."""
    def load(*lines):
        changed = load_delivery(spark.createDataFrame(list(lines), ORDER_SCHEMA), f"{scratch}/table")
        return {(r["change"], r["order_id"], r["product_name"]): n for r, n in Counter(changed.collect()).items()}
    load.table = lambda: sorted((r["order_id"], r["product_name"]) for r in clean_table(spark, f"{scratch}/table").collect())
    return load


def test_a_second_transaction_takes_the_order_back(deliver):
    assert deliver(lamp("oid_1"), lamp("oid_2")) == {("added", "oid_1", "Lamp"): 1, ("added", "oid_2", "Lamp"): 1}
    assert deliver(lamp("oid_1", payment_txn_id="T2", qty=7)) == {("removed", "oid_1", "Lamp"): 1}
    assert deliver(lamp("oid_1", qty=9)) == {}
    assert deliver.table() == [("oid_2", "Lamp")]


def test_a_second_name_takes_the_product_back_until_its_order_goes(deliver):
    deliver(lamp("oid_1"))
    assert deliver(lamp("oid_2", product_name="Lampe")) == {("removed", "oid_1", "Lamp"): 1}
    assert deliver.table() == []
    # The order with the other name turns out to conflict, so its names no longer count.
    assert deliver(lamp("oid_2", payment_txn_id="T2")) == {("added", "oid_1", "Lamp"): 1}
    assert deliver.table() == [("oid_1", "Lamp")]


def test_lines_delivered_again_change_nothing(deliver):
    lines = [lamp("oid_1"), lamp(None), lamp("oid_3", product_name=" ")]
    deliver(*lines)
    assert deliver(*lines) == deliver() == {}
    # Another spelling of the same name is a line of its own, and the clean keeps both.
    assert deliver(lamp("oid_1", product_name="Lamp ")) == {("added", "oid_1", "Lamp"): 1}
    assert deliver.table() == [("oid_1", "Lamp")] * 2


def test_an_interrupted_load_is_repeated(spark, scratch, deliver):
    deliver(lamp("oid_1"))
    spark.range(1).write.parquet(f"{scratch}/table/run-20990101T000000.000000-broken/lines")
    assert deliver(lamp("oid_2")) == {("added", "oid_2", "Lamp"): 1}


def test_three_deliveries_make_the_table_of_one(spark, odd, scratch):
    lines = read_order_lines(spark, odd)
    part = F.pmod(F.xxhash64("order_id", "qty", "product_name"), F.lit(3))
    before = Counter()
    for i in range(3):
        changed = load_delivery(lines.where(part == i), scratch)
        after = rows(clean_table(spark, scratch))
        assert after == rows(clean_orders(lines.where(part <= i)))
        change = lambda name: rows(changed.where(F.col("change") == name).drop("change"))
        assert change("added") == after - before and change("removed") == before - after
        before = after
