"""Text expressions against plain-Python versions of the same rules, on random strings rich in
whitespace, placeholders and ID-like text (generated for the test)."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions.text import collapse_whitespace, normalize_name, strip_tabs, upper_trim
from orderlens.operators.rules import gate_rules, first_failed_rule

ALPHABET = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\\", "t", "a", "B", "n", "u", "l", "L", "é", "_", "0", "1"]
texts = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=12) | st.sampled_from(
    ["null", "NULL", " Null ", "", "  ", "\\t", "a\\\tt"]) | st.none(), min_size=1, max_size=40)


def strip_spaces(s):
    return s.strip(" ")


def py_name(s):
    if s is None:
        return None
    s = re.sub(r"[\t\n\r]+", " ", s)
    s = re.sub(r"[ \t\n\x0b\f\r]{2,}", " ", s)
    s = strip_spaces(s)
    return None if s.lower() in ("", "null") else s


def py_city(s):
    return None if s is None else strip_spaces(re.sub(r"[ \t\n\x0b\f\r]+", " ", s))


def py_site(s):
    return None if s is None else strip_spaces(re.sub(r"\\t|\t", "", s))


def py_upper(s):
    return None if s is None else strip_spaces(s).upper()


@settings(max_examples=25, deadline=None)
@given(texts)
def test_text_expressions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(normalize_name("s"), collapse_whitespace("s"), strip_tabs("s"), upper_trim("s")).collect()
    want = [(py_name(v), py_city(v), py_site(v), py_upper(v)) for v in values]
    assert [tuple(r) for r in got] == want


ids = st.sampled_from(["oid_1", "oid_10", "oid_0", "oid_01", "OID_1", " oid_1", "oid_1 ", "1", "", None, "oid_",
                       "oid_99999999999999999999"])
flags = st.sampled_from(["Y", "N", "F", "f", "y", "?", "", None])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(ids, flags, st.integers(-2, 3) | st.none(), st.floats(-1, 5) | st.none()),
                min_size=1, max_size=30))
def test_first_failed_rule_matches_python(spark, rows):
    data = [(o, "pid_" + o[4:] if o and o.startswith("oid_") else o, "Home", q, p, f) for o, f, q, p in rows]
    df = spark.createDataFrame(data, "order_id string, product_id string, product_category string, qty int, "
                                     "price double, payment_txn_success string").selectExpr(
        "*", "timestamp_ntz'2020-01-01 00:00:00' AS datetime")
    got = [r[0] for r in df.select(first_failed_rule(gate_rules(["Y", "N", "F"]))).collect()]

    def py(o, pid, q, p, f):
        if o is None or not re.fullmatch(r"oid_[1-9][0-9]*", o):
            return "order_id"
        if pid is None or not re.fullmatch(r"pid_[1-9][0-9]*", pid):
            return "product_id"
        if q is None or q <= 0:
            return "qty"
        if p is None or not p > 0:
            return "price"
        if f not in ("Y", "N", "F"):
            return "flag"
        return None

    assert got == [py(o, pid, q, p, f) for o, pid, _, q, p, f in data]
