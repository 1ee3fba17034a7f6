"""Forecasting monthly orders from a trend and a seasonal pattern."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.analytics import month_start
from orderlens.runtime import cut_lineage

# Years that the forecast learns from, counted back from the year forecast.
YEARS = 3


def forecast_orders(df: DataFrame, years: Sequence[int], recorded: int) -> DataFrame:
    """Expected orders per category and month of each of ``years``, learned from earlier years only.

    A category's level is its mean of the last ``YEARS`` years, each brought forward by the growth of
    all sales.  The months share it as they shared all sales of those years: a single category has too
    few orders to tell its own season from chance.  ``actual`` and ``year_before`` are the orders
    recorded (0 if none); ``actual`` is null for years after ``recorded``, the last complete one.

    The lines are counted once per category and month.  All that follows works on those few counts."""
    monthly = cut_lineage(df.groupBy("product_category", month_start().alias("month")).agg(
        F.count_distinct("order_id").alias("orders")))
    aged = monthly.withColumn("year", F.explode(F.array(*map(F.lit, years)))).withColumn(
        "age", F.col("year") - F.year("month")).where("age > 0")
    ages = range(1, YEARS + 1)
    by_age = lambda name: [F.sum(F.when(F.col("age") == a, F.col("orders")).otherwise(0)).alias(f"{name}{a}") for a in ages]
    every = aged.groupBy("year").agg(*by_age("all"))
    season = aged.groupBy("year", F.month("month").alias("number")).agg(*by_age("month"))
    own = aged.groupBy("year", "product_category").agg(*by_age("own"), F.least(F.max("age"), F.lit(YEARS)).alias("known"))

    first, last = F.col(f"all{YEARS}"), F.col("all1")
    growth = F.when((first > 0) & (last > 0), F.pow(last / first, F.lit(1 / (YEARS - 1)))).otherwise(1.0)
    level = sum(F.col(f"own{a}") * F.pow("_growth", F.lit(a)) for a in ages) / F.col("known")
    share = sum(F.coalesce(F.try_divide(f"month{a}", f"all{a}"), F.lit(0.0)) for a in ages)
    counted = F.greatest(sum((F.col(f"all{a}") > 0).cast("int") for a in ages), F.lit(1))
    rows = own.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(every, "year").join(
        season, ["year", "number"], "left").withColumn("_growth", growth).select(
        "product_category", F.make_date("year", "number", F.lit(1)).alias("month"), (level * share / counted).alias("forecast"))

    counted_in = lambda name, later: monthly.select(
        "product_category", F.add_months("month", later).alias("month"), F.col("orders").alias(name))
    return rows.join(counted_in("actual", 0), ["product_category", "month"], "left").join(
        counted_in("year_before", 12), ["product_category", "month"], "left").select(
        "product_category", "month", "forecast",
        F.when(F.year("month") <= recorded, F.coalesce("actual", F.lit(0))).cast("long").alias("actual"),
        F.coalesce("year_before", F.lit(0)).cast("long").alias("year_before"))
