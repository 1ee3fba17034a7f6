"""Where payments fail, and what that costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.analytics import MONEY, line_revenue


def payment_failures(df: DataFrame) -> DataFrame:
    """Per website and payment type: orders, those that failed, their share, the revenue lost and the
    reason found in most of them.

    An order failed if no row of it in the group was paid.  It counts once for each of its reasons;
    equally frequent reasons go by code point, and blank ones don't count.  Rows are first summed by
    order and reason, so neither a large order nor a large group meets in one task."""
    group = ["ecommerce_website_name", "payment_type"]
    parts = df.groupBy(*group, "order_id", "failure_reason").agg(
        F.max(F.col("payment_txn_success") == "Y").alias("paid"), F.sum(line_revenue()).alias("revenue"))
    order = Window.partitionBy(*group, "order_id")
    parts = parts.select(
        *group, "failure_reason", "revenue", (~F.max("paid").over(order)).alias("failed"),
        (F.row_number().over(order.orderBy("failure_reason")) == 1).alias("first"))
    failed = F.col("failed")
    reasons = parts.groupBy(*group, "failure_reason").agg(
        F.count_if("first").alias("orders"), F.count_if(F.col("first") & failed).alias("failed_orders"),
        F.sum(F.when(failed, F.col("revenue"))).alias("lost"), F.count_if(failed).alias("times"))
    named = (F.col("times") > 0) & (F.trim("failure_reason") != "")
    main = F.min(F.when(named, F.struct(-F.col("times"), "failure_reason")))
    return reasons.groupBy(*group).agg(
        F.sum("orders").alias("orders"), F.sum("failed_orders").alias("failed_orders"),
        (F.sum("failed_orders") / F.sum("orders")).alias("failure_rate"),
        F.coalesce(F.sum("lost"), F.lit(0).cast(MONEY)).cast("double").alias("lost_revenue"),
        main["failure_reason"].alias("main_reason"))


# Reference SQL (DuckDB) over a relation named clean_orders holding the clean rows.
PAYMENT_FAILURES_SQL = """
WITH o AS (
  SELECT ecommerce_website_name AS w, payment_type AS t, order_id, bool_and(payment_txn_success <> 'Y') AS failed,
         sum(qty * CAST(price AS DECIMAL(18,4))) AS revenue
  FROM clean_orders GROUP BY ALL
), r AS (
  SELECT w, t, failure_reason, count(DISTINCT c.order_id) AS n
  FROM clean_orders c JOIN o ON c.ecommerce_website_name IS NOT DISTINCT FROM w AND c.payment_type IS NOT DISTINCT FROM t
    AND c.order_id = o.order_id
  WHERE failed AND trim(failure_reason, ' ') <> '' GROUP BY ALL
), m AS (
  SELECT w, t, failure_reason FROM r QUALIFY row_number() OVER (PARTITION BY w, t ORDER BY n DESC, failure_reason) = 1
), g AS (
  SELECT w, t, count(*) AS orders, count(*) FILTER (WHERE failed) AS failed_orders,
         CAST(coalesce(sum(revenue) FILTER (WHERE failed), 0) AS DOUBLE) AS lost_revenue
  FROM o GROUP BY w, t
)
SELECT g.w AS ecommerce_website_name, g.t AS payment_type, orders, failed_orders, failed_orders / orders AS failure_rate,
       lost_revenue, failure_reason AS main_reason
FROM g LEFT JOIN m ON g.w IS NOT DISTINCT FROM m.w AND g.t IS NOT DISTINCT FROM m.t"""
