"""Hand-written cases for the full clean, each starting from an otherwise valid line.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import repair
from orderlens.plans import cleaning
from orderlens.schema import ORDER_SCHEMA
from orderlens.sources.tables import read_order_lines
from tests.rows import rows as _rows

BASE = dict(order_id="oid_1", customer_id="7", customer_name="Ana Berg", product_id="pid_1",
            product_name="Desk Lamp", product_category="Home", payment_type="UPI", qty=2, price=10.5,
            datetime=dt.datetime(2020, 5, 1, 10, 0, 0), country="Canada", city="Toronto",
            ecommerce_website_name="www.shop.com", payment_txn_id="T1", payment_txn_success="Y",
            failure_reason=None)

_ids = iter(range(100, 100000))


def line(**changes):
    """A valid line with its own order and product IDs unless given."""
    n = next(_ids)
    row = dict(BASE, order_id=f"oid_{n}", product_id=f"pid_{n}", payment_txn_id=f"T{n}")
    row.update(changes)
    return tuple(row[f.name] for f in ORDER_SCHEMA.fields)


def clean(spark, rows, **kw):
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    return [r.asDict() for r in cleaning.clean_orders(df, **kw).collect()]


def test_places_are_normalised(spark):
    out = clean(spark, [line(country=" canada ", city="quebec\t city\n")])
    assert (out[0]["country"], out[0]["city"]) == ("CANADA", "QUEBEC CITY")


def test_misspelt_country_kept_unless_the_list_is_on(spark):
    assert clean(spark, [line(country="Germny")])[0]["country"] == "GERMNY"
    assert clean(spark, [line(country="Germny")], countries=["GERMANY"]) == []


def test_trailing_tab_and_blank_city_survive(spark):
    out = clean(spark, [line(country="Canada\t"), line(city=" ")])
    assert sorted((r["country"], r["city"]) for r in out) == [("CANADA", ""), ("CANADA\t", "TORONTO")]


@pytest.mark.parametrize("col", ["country", "city", "ecommerce_website_name"])
def test_missing_place_dropped(spark, col):
    assert clean(spark, [line(**{col: None})]) == []


def test_website_endings_removed(spark):
    out = clean(spark, [line(ecommerce_website_name=" www.a.com\t"), line(ecommerce_website_name="www.b.com\\t")])
    assert sorted(r["ecommerce_website_name"] for r in out) == ["www.a.com", "www.b.com"]


@pytest.mark.parametrize("col,value", [("qty", None), ("qty", 0), ("qty", -3), ("price", None), ("price", 0.0),
                                       ("price", -1.0)])
def test_bad_quantity_or_price_dropped(spark, col, value):
    assert clean(spark, [line(**{col: value})]) == []


def test_suspicious_but_valid_lines_kept(spark):
    out = clean(spark, [line(qty=100000), line(datetime=dt.datetime(2055, 1, 1)), line(product_category="N/A")])
    assert len(out) == 3


def test_identical_rows_collapse(spark):
    r = line()
    assert len(clean(spark, [r, r])) == 1


def test_flags_f_and_n_become_two_identical_rows(spark):
    a = line(payment_txn_success="F")
    b = a[:14] + ("N",) + a[15:]
    out = clean(spark, [a, b])
    assert len(out) == 2 and out[0] == out[1] and out[0]["payment_txn_success"] == "N"


def test_order_with_two_transactions_dropped(spark):
    a = line(order_id="oid_5", payment_txn_id="T1")
    b = line(order_id="oid_5", payment_txn_id="T2")
    assert clean(spark, [a, b]) == []


def test_null_transaction_is_no_conflict(spark):
    a = line(order_id="oid_6", payment_txn_id="T1")
    b = line(order_id="oid_6", payment_txn_id=None)
    assert len(clean(spark, [a, b])) == 2


def test_conflict_found_before_the_gate(spark):
    a = line(order_id="oid_7", payment_txn_id="T1")
    b = line(order_id="oid_7", payment_txn_id="T2", price=-1.0)
    assert clean(spark, [a, b]) == []


def test_quantity_checked_before_conflicts(spark):
    a = line(order_id="oid_8", payment_txn_id="T1")
    b = line(order_id="oid_8", payment_txn_id="T2", qty=0)
    assert [r["payment_txn_id"] for r in clean(spark, [a, b])] == ["T1"]


def test_names_equal_after_normalising_are_no_conflict(spark):
    out = clean(spark, [line(product_id="pid_9", product_name="Desk Lamp"),
                        line(product_id="pid_9", product_name="Desk\t Lamp ")])
    assert [r["product_name"] for r in out] == ["Desk Lamp", "Desk Lamp"]


def test_case_difference_is_a_conflict(spark):
    rows = [line(product_id="pid_10", product_name="Desk Lamp"), line(product_id="pid_10", product_name="Desk Lamp"),
            line(product_id="pid_10", product_name="desk lamp")]
    assert clean(spark, rows) == []


def test_null_word_name_dropped_alone(spark):
    out = clean(spark, [line(product_id="pid_11", product_name="Desk Lamp"),
                        line(product_id="pid_11", product_name="Null")])
    assert [r["product_name"] for r in out] == ["Desk Lamp"]


@pytest.mark.parametrize("oid", ["oid_0", "oid_01", "OID_1", "1", None, " oid_1", "oid_1 "])
def test_invalid_order_ids_dropped(spark, oid):
    assert clean(spark, [line(order_id=oid)]) == []


def test_flag_f_recoded(spark):
    assert clean(spark, [line(payment_txn_success="F")])[0]["payment_txn_success"] == "N"


@pytest.mark.parametrize("flag", ["f", "y", "?", None])
def test_bad_flags_dropped(spark, flag):
    assert clean(spark, [line(payment_txn_success=flag)]) == []


def test_lone_vertical_tab_kept_in_names_but_not_cities(spark):
    out = clean(spark, [line(product_name="Desk\x0bLamp", city="New\x0bYork")])
    assert (out[0]["product_name"], out[0]["city"]) == ("Desk\x0bLamp", "NEW YORK")


def test_lines_of_an_order_stay_together_without_repeats(spark, small, capsys):
    lines = read_order_lines(spark, small)
    kept = cleaning.clean_basic(lines.unionByName(lines))
    assert _rows(kept.toPandas()) == _rows(cleaning.clean_basic(lines).toPandas())
    kept.explain()
    shuffles = [x for x in capsys.readouterr().out.splitlines() if "Exchange " in x]
    assert shuffles and all("hashpartitioning(order_id" in x for x in shuffles)


def test_orders_are_repaired_in_one_shuffle(spark, small, capsys):
    repair.repair_orders(read_order_lines(spark, small)).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
