"""Reports about customers over cleaned order lines: who comes back, and who is worth most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.analytics import line_revenue, month_start, paid
from orderlens.operators.quantiles import fifths
from orderlens.runtime import cut_lineage
from orderlens.schema import SALES_PERIOD_END


def customer_retention(df: DataFrame) -> DataFrame:
    """Of the customers first seen in a month (the ``cohort``), how many have rows ``months_since``
    months later, and their share of the cohort.

    Lines are reduced to distinct customers and months first, so the largest account is one row a
    month.  Months without such customers have no row; repeated lines change nothing."""
    seen = df.where(F.col("customer_id").isNotNull()).select("customer_id", month_start().alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort").cast("int")
    counts = seen.withColumn("cohort", first).groupBy("cohort", later.alias("months_since")).agg(
        F.count("*").alias("customers"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("customers") / everyone)


def customer_value_scores(df: DataFrame, until: str = SALES_PERIOD_END) -> DataFrame:
    """Every customer's last order, number of orders and revenue over paid rows before ``until``, and
    a score from 1 (lowest) to 5 for each.

    A score is 1 plus the number of whole fifths of all customers with a strictly lower value, so
    equal values share one.  Dates from ``until`` on are taken for errors."""
    rows = paid(df).where(F.col("customer_id").isNotNull() & (F.col("datetime") < F.lit(until).cast("timestamp_ntz")))
    customers = cut_lineage(rows.groupBy("customer_id").agg(
        F.max("datetime").cast("date").alias("last_order"), F.count_distinct("order_id").alias("orders"),
        F.round(F.sum(line_revenue()), 2).alias("revenue")))
    scored = fifths(customers.withColumn("day", F.unix_date("last_order")), "customer_id", ["day", "orders", "revenue"])
    return scored.select(
        "customer_id", "last_order", "orders", F.col("revenue").cast("double").alias("revenue"),
        F.col("day_fifth").alias("recency_score"), F.col("orders_fifth").alias("frequency_score"),
        F.col("revenue_fifth").alias("monetary_score"))


# --- reference SQL (DuckDB) over a relation named clean_orders holding the clean rows -----------

CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', datetime) AS DATE) AS month
           FROM clean_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM s GROUP BY 1),
n AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS customers
      FROM s JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort, months_since, customers,
       customers / (SELECT count(*) FROM c WHERE c.cohort = n.cohort) AS share FROM n"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_id, CAST(max(datetime) AS DATE) AS last_order, count(DISTINCT order_id) AS orders,
         CAST(round(sum(qty * CAST(price AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue
  FROM clean_orders WHERE payment_txn_success = 'Y' AND customer_id IS NOT NULL
    AND datetime < TIMESTAMP '{SALES_PERIOD_END}' GROUP BY 1)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_order) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c"""
