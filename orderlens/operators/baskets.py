"""Reports about orders as a whole: how large they are, and which products they hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.analytics import line_revenue, month_start, paid
from orderlens.operators.quantiles import medians
from orderlens.runtime import cut_lineage

# Products of an order that one task compares with each other.
BLOCK = 500


def basket_sizes(df: DataFrame) -> DataFrame:
    """Mean and median lines, units and paid revenue per order, for each country and calendar month.

    An order seen in several countries or months counts in each, with its rows there.  Unpaid orders
    count with a revenue of 0.  The medians are exact however many orders a group has."""
    by = ["country", "month"]
    worth = F.sum(F.when(F.col("payment_txn_success") == "Y", line_revenue()).otherwise(0))
    orders = cut_lineage(df.groupBy("country", month_start().alias("month"), "order_id").agg(
        F.count("*").alias("lines"), F.sum("qty").alias("units"), worth.alias("revenue")))
    mean = lambda m: F.sum(m).cast("double") / F.count("*")
    means = orders.groupBy(*by).agg(F.count("*").alias("orders"), *[mean(m).alias(f"mean_{m}") for m in _MEASURES])
    return means.join(medians(orders, by, _MEASURES), by).select(
        *by, "orders", *[f"{kind}_{m}" for m in _MEASURES for kind in ("mean", "median")])


_MEASURES = ["lines", "units", "revenue"]


def products_bought_together(df: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that some paid order holds: the orders with both, with each, and how
    much more often than chance they meet (``lift``).

    Products count once in an order.  Orders of more than ``block`` products are dealt into blocks, and
    each two blocks are compared on their own, so even a very large order is shared among tasks."""
    items = cut_lineage(paid(df).select("order_id", "product_id").distinct())
    large = items.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = items.join(large, "order_id", "left").withColumn(
        "own", F.pmod(F.xxhash64("product_id"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    side = lambda name: dealt.select("order_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                                     F.col("own").alias(f"{name}_block"), F.col("product_id").alias(f"product_{name}"))
    # Two products of one block meet where it is paired with itself, others where their blocks are.
    met = (F.col("low") == F.col("high")) | (F.col("a_block") != F.col("b_block"))
    pairs = side("a").join(side("b"), ["order_id", "low", "high"]).where(met & (F.col("product_a") < F.col("product_b")))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    sold = cut_lineage(items.groupBy("product_id").agg(F.count("*").alias("n")))
    each = lambda name: sold.select(F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"orders_{name}"))
    total = items.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counts.join(each("a"), "product_a").join(each("b"), "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


# --- reference SQL (DuckDB) over a relation named clean_orders holding the clean rows -----------

BASKET_SIZE_BY_COUNTRY_MONTH_SQL = """
WITH o AS (
  SELECT country, CAST(date_trunc('month', datetime) AS DATE) AS month, order_id, count(*) AS lines, sum(qty) AS units,
         coalesce(sum(qty * CAST(price AS DECIMAL(18,4))) FILTER (WHERE payment_txn_success = 'Y'), 0) AS revenue
  FROM clean_orders GROUP BY ALL)
SELECT country, month, count(*) AS orders, avg(lines) AS mean_lines, median(lines) AS median_lines,
       avg(units) AS mean_units, median(units) AS median_units, CAST(sum(revenue) AS DOUBLE) / count(*) AS mean_revenue,
       median(CAST(revenue AS DOUBLE)) AS median_revenue
FROM o GROUP BY country, month"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM clean_orders WHERE payment_txn_success = 'Y'),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders, any_value(x.n) AS orders_a,
       any_value(y.n) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM i) AS DOUBLE) / (any_value(x.n) * any_value(y.n)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
