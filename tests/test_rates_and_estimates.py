"""Shares promised by the fault injectors and bounds promised by the approximate summaries,
checked against exact computations."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import approx, faults, synth
from orderlens.plans import cleaning
from orderlens.sources.tables import read_order_lines, read_table

N = 100_000


def _orders(spark, small):
    return synth.synth_orders(spark, N, read_table(spark, small, "product_catalog"), 17).withColumnRenamed(
        "order_id", "line_no").withColumn("order_id", F.col("line_no"))


def test_corrupt_cells_share(spark, small):
    src = _orders(spark, small)
    out = faults.corrupt_order_cells(src, rate=0.02, seed=3)
    changed = src.alias("a").join(out.alias("b"), "line_no").where(" OR ".join(
        f"NOT (a.{c} <=> b.{c})" for c in src.columns if c != "line_no")).count()
    assert abs(changed / N - 0.02) <= 0.003


def test_corrupt_places_share_and_kinds(spark, small):
    geo = synth.restrict_geography(read_table(spark, small, "geo_cities"), read_table(spark, small, "geo_countries"))
    src = synth.synth_places(spark, N, geo, 5)
    out = faults.corrupt_places(src, read_table(spark, small, "geo_countries"), rate=0.01, seed=6)
    j = src.alias("a").join(out.alias("b"), "line_no")
    kinds = {c: j.where(f"a.{c} <> b.{c}").count() for c in ["Date", "Country", "City"]}
    assert abs(sum(kinds.values()) / N - 0.01) <= 0.002
    assert all(k > 0.2 * sum(kinds.values()) for k in kinds.values())


def test_synth_shares(spark, small):
    sites = read_table(spark, small, "websites")
    pay = synth.synth_payments(spark, N, sites, 9)
    assert abs(pay.where("payment_txn_success = 'Y'").count() / N - 0.9) <= 0.005
    orders = _orders(spark, small)
    fair = N / read_table(spark, small, "product_catalog").count()
    per = orders.groupBy("product_id").count()
    assert per.where(F.abs(F.col("count") - fair) > 0.25 * fair).count() == 0


def test_inject_rates(spark, small):
    base = _orders(spark, small)
    dup = faults.inject_duplicates(base, rate=0.01, seed=2)
    assert abs((dup.count() - N) / (0.01 * N) - 1) <= 0.1
    out = faults.inject_outliers(base, rate=0.005, factor=100, seed=2)
    assert abs(out.where("qty > 100").count() / (0.005 * N) - 1) <= 0.1


def test_quantiles_within_rank_bounds(spark, odd):
    clean = cleaning.clean_orders(read_order_lines(spark, odd))
    got = approx.approx_quantiles_by(clean, ["product_category"], "qty", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    w = Window.partitionBy("product_category").orderBy("qty")
    ranked = clean.select("product_category", "qty", F.row_number().over(w).alias("r"),
                          F.count(F.lit(1)).over(Window.partitionBy("product_category")).alias("n"))
    for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        # The value reported must occupy a rank within one position and 1% of n of p * n.
        joined = ranked.join(got.select("product_category", F.col(name).alias("v")), "product_category")
        ok = (joined.where(F.col("qty") == F.col("v"))
              .groupBy("product_category", "n")
              .agg(F.min(F.abs(F.col("r") - F.lit(p) * F.col("n")) - F.lit(0.01) * F.col("n")).alias("gap")))
        assert ok.where("gap > 1").count() == 0
        assert ok.count() == got.count()


def test_distinct_estimates_within_bounds(spark, odd):
    got = {r["country"]: r["customers"] for r in jobs.approx_distinct_customers_by_country(spark, odd).collect()}
    exact = {r["country"]: r["n"] for r in cleaning.clean_orders(read_order_lines(spark, odd))
             .groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert got[country] == n if n < 100 else abs(got[country] - n) <= 0.05 * n


def test_heavy_hitters_threshold(spark, odd):
    got = {r["product_id"]: r["lines"] for r in jobs.approx_top_products(spark, odd).collect()}
    clean = cleaning.clean_orders(read_order_lines(spark, odd))
    total = clean.count()
    exact = {r["product_id"]: r["count"] for r in clean.groupBy("product_id").count().collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total and abs(exact[p] - c) <= 0.001 * total for p, c in got.items())
