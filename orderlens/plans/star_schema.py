"""The clean orders as a star schema: a fact table with number keys into four dimension tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.combine import positions
from orderlens.operators.repair import most_frequent
from orderlens.runtime import cut_lineage

# Each dimension's number key, the columns that tell its members apart, and what else it says of them.
DIMENSIONS = {
    "customers": ("customer_key", ["customer_id"], ["customer_name"]),
    "products": ("product_key", ["product_id"], ["product_name", "product_category"]),
    "places": ("place_key", ["country", "city"], []),
    "websites": ("website_key", ["ecommerce_website_name"], []),
}


def publish(clean: DataFrame, out: str) -> DataFrame:
    """Write the dimension tables and then the table ``orders`` to ``out``, a new folder, and return the
    latter: one row per clean row.

    Keys number a dimension's members from 1 by code point, null first.  A member whose rows disagree on a
    name or category has the most frequent one."""
    spark = clean.sparkSession
    facts = clean = cut_lineage(clean)
    for table, (key, members, details) in DIMENSIONS.items():
        found = most_frequent(clean, members, details) if details else clean.select(*members).distinct()
        positions(found, [F.col(c) for c in members], key).select(key, *members, *details).write.parquet(f"{out}/{table}")
        numbered = spark.read.parquet(f"{out}/{table}").select(key, *[F.col(c).alias(f"_{c}") for c in members])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in members])
        facts = facts.join(numbered, same)
    facts.select("order_id", "datetime", *[key for key, _, _ in DIMENSIONS.values()], "payment_type", "qty", "price",
                 F.col("payment_txn_success").eqNullSafe("Y").alias("paid")).write.parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


# Reference SQL (DuckDB) over a relation named clean_orders holding the clean rows.
STAR_SCHEMA_SQL = """
SELECT order_id, datetime, dense_rank() OVER (ORDER BY customer_id NULLS FIRST) AS customer_key,
       dense_rank() OVER (ORDER BY product_id NULLS FIRST) AS product_key,
       dense_rank() OVER (ORDER BY country NULLS FIRST, city NULLS FIRST) AS place_key,
       dense_rank() OVER (ORDER BY ecommerce_website_name NULLS FIRST) AS website_key,
       payment_type, qty, price, payment_txn_success IS NOT DISTINCT FROM 'Y' AS paid
FROM clean_orders"""
