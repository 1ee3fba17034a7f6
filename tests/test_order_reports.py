"""Reports, work lists and generated tables over a few hand-made rows, with the rows they must give."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import baskets, corrections, customers, forecast, payments, quantiles, quality, repair, synth
from orderlens.plans import scoring, star_schema
from orderlens.runtime import latest_finished
from orderlens.schema import ORDER_SCHEMA
from tests.test_cleaning_cases import line

SCHEMA = ("order_id string, customer_id string, product_id string, country string, datetime timestamp_ntz, qty int, "
          "price double, payment_txn_success string, ecommerce_website_name string, payment_type string, failure_reason string")

# Made up for the test.
LINES = [
    ("o1", "c1", "p1", "FRANCE", datetime(2021, 1, 31, 9), 2, 10.0, "Y", "a.com", "UPI", None),
    ("o1", "c1", "p2", "FRANCE", datetime(2021, 1, 31, 9), 1, 0.5, "Y", "a.com", "UPI", None),
    ("o1", "c1", "p2", "FRANCE", datetime(2021, 1, 31, 9), 1, 0.5, "Y", "a.com", "UPI", None),
    ("o2", "c2", "p1", "FRANCE", datetime(2021, 1, 2, 9), 4, 10.0, "N", "a.com", "UPI", "Timeout"),
    ("o2", "c2", "p3", "FRANCE", datetime(2021, 1, 2, 9), 1, 1.0, "N", "a.com", "UPI", "Declined"),
    ("o3", "c2", "p1", "FRANCE", datetime(2021, 3, 5, 9), 1, 10.0, "N", "a.com", "UPI", "Timeout"),
    ("o4", None, "p1", "FRANCE", datetime(2021, 3, 5, 9), 3, 10.0, "Y", "b.com", None, " "),
    ("o4", None, "p2", "FRANCE", datetime(2021, 3, 5, 9), 3, 0.5, "N", "b.com", None, "Declined"),
    ("o5", "c3", "p1", "FRANCE", datetime(2021, 3, 9, 9), 1, 7.0, "Y", "b.com", None, None),
    ("o6", "c1", "p3", "FRANCE", datetime(2056, 1, 1), 1, 1.0, "Y", "b.com", "Wallet", None),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_retention_counts_each_customer_once_a_month(lines):
    assert rows(customers.customer_retention(lines)) == [
        (date(2021, 1, 1), 0, 2, 1.0), (date(2021, 1, 1), 2, 1, 0.5), (date(2021, 1, 1), 420, 1, 0.5),
        (date(2021, 3, 1), 0, 1, 1.0)]


def test_value_scores_leave_out_unpaid_and_future_rows(lines):
    assert rows(customers.customer_value_scores(lines)) == [
        ("c1", date(2021, 1, 31), 1, 21.0, 1, 1, 3), ("c3", date(2021, 3, 9), 1, 7.0, 3, 1, 1)]


def test_fifths_of_many_equal_and_distinct_values(spark):
    values = [i * i % 37 for i in range(203)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(5)
    for r in quantiles.fifths(df, "id", ["v"]).collect():
        assert r["v_fifth"] == 1 + 5 * sum(v < r["v"] for v in values) // len(values)


def test_basket_sizes(lines):
    assert rows(baskets.basket_sizes(lines))[:2] == [
        ("FRANCE", date(2021, 1, 1), 2, 2.5, 2.5, 4.5, 4.5, 10.5, 10.5),
        ("FRANCE", date(2021, 3, 1), 3, 4 / 3, 1.0, 8 / 3, 1.0, 37 / 3, 7.0)]


@pytest.mark.parametrize("block", [500, 1])
def test_pairs_meet_once_however_an_order_is_dealt(lines, block):
    assert rows(baskets.products_bought_together(lines.where("order_id != 'o4'"), block)) == [("p1", "p2", 1, 2, 1, 1.5)]


def test_all_pairs_of_a_large_order(spark):
    large = spark.range(60).select(F.lit("o").alias("order_id"), F.format_string("%02d", "id").alias("product_id"),
                                   F.lit("Y").alias("payment_txn_success"))
    found = baskets.products_bought_together(large, block=7).collect()
    assert len(found) == len({(r["product_a"], r["product_b"]) for r in found}) == 60 * 59 // 2
    assert {(r["orders"], r["lift"]) for r in found} == {(1, 1.0)}


def test_an_order_fails_when_none_of_its_rows_is_paid(lines):
    assert rows(payments.payment_failures(lines)) == [
        ("a.com", "UPI", 3, 2, 2 / 3, 51.0, "Timeout"), ("b.com", "Wallet", 1, 0, 0.0, 0.0, None),
        ("b.com", None, 2, 0, 0.0, 0.0, None)]


def test_spelling_fixes(spark):
    values = spark.createDataFrame([("FRANCE",), ("FRANC",), ("FRANCE\t",), ("FRANCE\t",), ("",), ("SPAIN",), (None,)], "country string")
    known = spark.createDataFrame([("FRANCE",), ("GREECE",), ("GREECE",)], "name string")
    assert [tuple(r) for r in corrections.spelling_fixes(values, "country", known).orderBy("position").collect()] == [
        (1, "", 1, 6, None), (2, "FRANC", 1, 1, "FRANCE"), (3, "SPAIN", 1, 5, None), (4, "FRANCE\t", 2, 1, "FRANCE")]


def test_name_worklist(spark):
    named = spark.createDataFrame(
        [("pid_9", "Lamp"), ("pid_9", "lamp"), ("pid_9", "lamp"), ("pid_10", "Cup"), ("pid_10", "???"), ("pid_1", "Pen")],
        "product_id string, product_name string")
    catalog = spark.createDataFrame([(9, "Lamp"), (10, "Cup"), (1, "Pen")], "product_id long, product_name string")
    assert [tuple(r) for r in corrections.product_name_worklist(named, catalog).orderBy("position").collect()] == [
        (1, "pid_9", "lamp", 2, False), (2, "pid_9", "Lamp", 1, True),
        (3, "pid_10", "???", 1, False), (4, "pid_10", "Cup", 1, True)]


def monthly_orders(spark, years, wanted):
    """One order for each that ``wanted(year, month)`` asks for, in the category Cups."""
    rows = [("Cups", f"{y}-{m}-{i}", datetime(y, m, 1)) for y in years for m in range(1, 13) for i in range(wanted(y, m))]
    return spark.createDataFrame(rows, "product_category string, order_id string, datetime timestamp_ntz")


def test_forecast_follows_season_and_growth(spark):
    sold = monthly_orders(spark, (2021, 2022, 2023), lambda y, m: (2 if m == 12 else 1) * 2 ** (y - 2021))
    found = {r["month"]: tuple(r)[2:] for r in forecast.forecast_orders(sold, [2023, 2024], 2023).collect()}
    assert len(found) == 24
    # Sales double every year, and December sells twice as much as any other month.
    assert found[date(2024, 1, 1)] == (pytest.approx(8), None, 4)
    assert found[date(2024, 12, 1)] == (pytest.approx(16), None, 8)
    assert found[date(2023, 12, 1)][1:] == (8, 4)


def test_forecast_of_a_year_does_not_know_it(spark):
    sold = monthly_orders(spark, (2021, 2022, 2023), lambda y, m: m % 3 + 1)
    test_year = lambda df: {r["month"]: r["forecast"] for r in forecast.forecast_orders(df, [2023], 2023).collect()}
    assert test_year(sold) == test_year(sold.where("year(datetime) < 2023"))


def test_forecast_beats_the_year_before(spark, small):
    folder = small.replace("sf0.001", "sf0.01")
    rows = [r for r in jobs.sales_forecast(spark, folder).collect() if r["actual"] is not None]
    error = lambda of: sum(abs(r[of] - r["actual"]) for r in rows)
    assert error("forecast") <= 0.9 * error("year_before")


def test_equal_lines_share_their_fate(spark):
    good = dict(order_id="oid_1", payment_txn_id="T1", customer_name="Ada Berg", product_name="Lamp", city="Lyon", country="France")
    rows = [line(**good), line(**good), line(**{**good, "order_id": "oid_-1"}), line(**{**good, "customer_name": "?"}),
            line(**{**good, "city": "Atlantis", "price": None})]
    cities = spark.createDataFrame([("FR", "Lyon")], "country_code string, city_name string")
    countries = spark.createDataFrame([("FR", "France")], "country_code string, country_name string")
    found = scoring.score_cleaning(spark.createDataFrame(rows, ORDER_SCHEMA), cities, countries).collect()
    assert {tuple(r) for r in found} == {("none", 2, 2), ("order_id", 1, 0), ("customer_name", 1, 1), ("city", 1, 0), ("price", 1, 0)}


def test_mock_products(spark, small):
    few, many = (jobs.synth_products(spark, small, n).collect() for n in (100, 1000))
    assert {tuple(r) for r in few} <= {tuple(r) for r in many}
    assert sorted(int(r["product_id"]) for r in many) == list(range(1, 1001))
    names = {r["product_name"]: (r["product_category"], r["price"]) for r in many}
    assert all(names[r["product_name"]] == (r["product_category"], r["price"]) for r in many)
    assert len(names) >= 500 and all(5 <= price <= 2000 and round(price, 2) == price for _, price in names.values())


def test_mock_websites(spark):
    names = {1: "Émile & Sons Ltd", 2: "  O'Neil\tTools", 3: None, 4: " ", 5: "7-Up"}
    companies = spark.createDataFrame([(i, names.get(i, "ACME")) for i in range(1, 10_001)], "s_suppkey long, s_name string")
    sites = {r["site_id"]: r["site_name"] for r in synth.synth_websites(companies.repartition(7), "s_suppkey", "s_name", 1).collect()}
    starts = {1: "www.mile", 2: "www.oneil", 3: "www.", 4: "www.", 5: "www.7up"}
    endings = Counter()
    for i, site in sites.items():
        rest = site.removeprefix(starts.get(i, "www.acme"))
        endings.update(rest.partition("."))
        assert rest.partition(".")[0] in synth.SHOP_SUFFIXES
    assert all(abs(endings[s] * 7 / 10_000 - 1) < 0.25 for s in synth.SHOP_SUFFIXES)
    assert all(abs(endings[e[1:]] * 5 / 10_000 - 1) < 0.25 for e in synth.SHOP_ENDINGS)


def test_products_are_repaired_from_the_catalogue(spark):
    lines = spark.createDataFrame(
        [(" PID_007 ", "???", None, None), ("pid_7", "Cup", "Home", 3.0), ("7", "Cup", None, 0.0), (None, None, None, -1.0), ("pid_70", "x", "y", -1.0)],
        "product_id string, product_name string, product_category string, price double")
    catalog = spark.createDataFrame([(7, "Mug", "Kitchen", 9.5)], "product_id long, product_name string, product_category string, price double")
    assert rows(repair.repair_products(lines, catalog)) == sorted([
        ("pid_7", "Mug", "Kitchen", 9.5), ("pid_7", "Mug", "Kitchen", 3.0), ("7", "Cup", None, 0.0), (None, None, None, -1.0),
        ("pid_70", "x", "y", -1.0)], key=str)


def test_orders_are_repaired_from_their_other_lines(spark):
    noon, one = datetime(2021, 1, 1, 12), datetime(2021, 1, 1, 13)
    raw = [
        line(order_id=" OID_007", customer_id="5", customer_name="???", datetime=one, city="Lyon", payment_txn_id="T1"),
        line(order_id="7", customer_id="-1", customer_name=" Unknown ", datetime=noon, city="Lyon", payment_txn_id="T2"),
        line(order_id="oid_7", customer_id=None, customer_name="???", datetime=None, city="Nice", payment_txn_id="T2"),
        line(order_id="oid_-7", customer_id="-1", city="n/a"), line(order_id=None, customer_id=None, city=None), line(order_id="oid_7\n", city="Bern")]
    found = repair.repair_orders(spark.createDataFrame(raw, ORDER_SCHEMA))
    # The names are all placeholders, so they stay; of two times seen once each, the earlier one counts.
    assert rows(found.select("order_id", "customer_id", "customer_name", "datetime", "city", "payment_txn_id").where("order_id = 'oid_7'")) == sorted([
        ("oid_7", "5", "???", noon, "Lyon", "T2"), ("oid_7", "5", "???", noon, "Lyon", "T2"), ("oid_7", "5", " Unknown ", noon, "Lyon", "T2")], key=str)
    assert rows(found.select("order_id", "customer_id", "city").where("order_id is null or order_id != 'oid_7'")) == sorted([
        ("oid_-7", "-1", "n/a"), (None, None, None), ("oid_7\n", "7", "Bern")], key=str)


def test_countries_take_the_nearest_known_spelling(spark):
    values = spark.createDataFrame([("FRANCE", 1), ("FRNCE", 2), ("SPAIN", 3), (None, 4)], "country string, _id int")
    known = spark.createDataFrame([("FRANCE",), ("GREECE",)], "name string")
    assert rows(corrections.correct_spelling(values, "country", known)) == [("FRANCE", 1), ("FRANCE", 2), ("SPAIN", 3), (None, 4)]


def test_lines_are_set_aside_for_the_first_irregularity(spark):
    good = dict(product_id="pid_1", price=10.5, country="GREAT BRITAIN", city="LEEDS", ecommerce_website_name="www.shop.com")
    changes = [dict(datetime=datetime(2026, 1, 1), qty=101), dict(qty=101), dict(product_id="pid_2"), dict(price=10.51), dict(price=10.501),
               dict(city="PARIS", ecommerce_website_name=None), dict(country="ATLANTIS"), dict(ecommerce_website_name="www.shop.com "), {}]
    lines = spark.createDataFrame([line(**{**good, "customer_id": str(i), **c}) for i, c in enumerate(changes)], ORDER_SCHEMA)
    table = lambda schema, *values: spark.createDataFrame(list(values), schema)
    found = quality.first_irregularity(
        lines, table("product_id long, price double", (1, 10.5)), table("country_code string, city_name string", ("GB", "Leeds"), ("FR", "Paris")),
        table("country_code string, country_name string", ("GB", "United Kingdom"), ("FR", "France")), table("site_name string", ("www.shop.com",)))
    assert [r["reason"] for r in found.orderBy("customer_id").collect()] == [
        "datetime", "quantity", "product", "price", None, "place", "place", "website", None]


def test_trusted_lines_and_those_set_aside_are_kept_apart(spark, odd, scratch):
    found = jobs.trusted_orders(spark, odd, scratch)
    run = latest_finished(spark, scratch)
    assert 0 < spark.read.parquet(f"{run}/lines=trusted").where("reason is null").count() == found.where("reason is null").count()
    assert 0 < spark.read.parquet(f"{run}/lines=set_aside").where("reason is not null").count() == found.where("reason is not null").count()


def test_star_schema_keys_lead_back_to_each_row(spark, scratch):
    of = lambda customer, name, **more: line(customer_id=customer, customer_name=name, product_id="pid_1", **more)
    clean = spark.createDataFrame([
        of("9", "Bo"), of("9", "Al"), of("9", None), of("10", "Cy"), of("10", "Di"), of("10", "Di"), of(None, None, city="Aix"),
        of(None, None, payment_txn_success="N")], ORDER_SCHEMA)
    facts = star_schema.publish(clean, f"{scratch}/star")
    read = lambda table: spark.read.parquet(f"{scratch}/star/{table}")
    assert rows(read("customers")) == [(1, None, None), (2, "10", "Di"), (3, "9", "Al")]
    assert rows(read("places")) == [(1, "Canada", "Aix"), (2, "Canada", "Toronto")]
    back = facts.join(read("customers"), "customer_key").join(read("places"), "place_key").join(read("products"), "product_key")
    assert rows(back.select("order_id", "customer_id", "city", "product_id", "paid")) == rows(
        clean.selectExpr("order_id", "customer_id", "city", "product_id", "payment_txn_success = 'Y'"))
    assert star_schema.publish(clean.limit(0), f"{scratch}/empty").count() == 0
