"""Scoring the full clean on data with known faults: which of them it removes, and at what price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import recode
from orderlens.plans.cleaning import full_clean_steps, tag_stages
from orderlens.schema import ORDER_COLUMNS, SALES_PERIOD_END

# What bad text cells of generated rows hold.
BAD_TEXTS = ["?", "$", "???", "@#%", "Undefined", "Unknown"]
_TEXTS = ["customer_name", "product_name", "product_category", "payment_type", "ecommerce_website_name", "payment_txn_id"]


def faults(known_place: Column) -> dict[str, Column]:
    """What is wrong with a row of the mock data, by the column it is found in."""
    col = F.col
    return {
        "order_id": col("order_id") == "oid_-1",
        "customer_id": col("customer_id") == "-1",
        "product_id": col("product_id").isNull(),
        "price": col("price").isNull() | (col("price") <= 0),
        "datetime": col("datetime").isNull() | (col("datetime") >= F.lit(SALES_PERIOD_END).cast("timestamp_ntz")),
        **{c: col(c).isNull() | col(c).isin(BAD_TEXTS) for c in _TEXTS},
        "payment_txn_success": ~col("payment_txn_success").isin("Y", "N") | col("payment_txn_success").isNull(),
        "city": known_place.isNull(),
    }


def score_cleaning(rows: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """For each fault that mock ``rows`` in the export shape carry: the ``lines`` with it, and how many
    of them the full clean has ``kept``.  Rows without any count as ``none``.

    The faults are judged before the clean changes a value.  Each row then carries them as numbers,
    which rows merged by the deduplication add up, so every input row shares the fate of its copy."""
    places = cities.join(countries, "country_code").select(
        recode("country_name", {"United Kingdom": "Great Britain"}).alias("country"), F.col("city_name").alias("city"),
        F.lit(True).alias("_known")).distinct()
    found = {name: F.coalesce(fault, F.lit(False)) for name, fault in faults(F.col("_known")).items()}
    any_fault = F.greatest(*found.values())
    found["none"] = ~any_fault
    marked = rows.join(places, ["country", "city"], "left").select(
        *ORDER_COLUMNS, *[fault.cast("long").alias(f"fault_{name}") for name, fault in found.items()])
    tagged = tag_stages(marked, full_clean_steps(), sums=[f"fault_{name}" for name in found])
    survived = F.col("_stage").isNull()
    totals = tagged.agg(*[F.struct(
        F.lit(name).alias("fault"), F.coalesce(F.sum(f"fault_{name}"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(survived, F.col(f"fault_{name}"))), F.lit(0)).alias("kept")).alias(name) for name in found])
    return totals.select(F.inline(F.array(*[F.col(name) for name in found]))).where("lines > 0")


# Reference SQL (DuckDB) over order_lines, the mock rows in the export shape; continues the clean's
# statement, whose relations oc and pc hold the conflicting orders and products.
SCORE_CLEANING_SQL = f""", places AS (
  SELECT DISTINCT CASE WHEN country_name = 'United Kingdom' THEN 'Great Britain' ELSE country_name END AS country, city_name
  FROM geo_cities JOIN geo_countries USING (country_code)
), judged AS (
  SELECT country IS NOT NULL AND city IS NOT NULL AND ecommerce_website_name IS NOT NULL AND datetime IS NOT NULL
      AND product_id IS NOT NULL AND qty > 0 AND price > 0 AND product_category IS NOT NULL
      AND payment_txn_success IN ('Y', 'N', 'F') AND regexp_full_match(order_id, 'oid_[1-9][0-9]*')
      AND regexp_full_match(product_id, 'pid_[1-9][0-9]*') AND product_name IS NOT NULL
      AND lower(trim(product_name)) NOT IN ('', 'null')
      AND order_id NOT IN (SELECT order_id FROM oc) AND product_id NOT IN (SELECT product_id FROM pc) AS survives,
    list_filter([
      CASE WHEN order_id = 'oid_-1' THEN 'order_id' END, CASE WHEN customer_id = '-1' THEN 'customer_id' END,
      CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN price IS NULL OR price <= 0 THEN 'price' END,
      CASE WHEN datetime IS NULL OR year(datetime) > 2025 THEN 'datetime' END,
      {", ".join(f"CASE WHEN coalesce({c}, '?') IN ('?', '$', '???', '@#%', 'Undefined', 'Unknown') THEN '{c}' END" for c in _TEXTS)},
      CASE WHEN coalesce(payment_txn_success, '') NOT IN ('Y', 'N') THEN 'payment_txn_success' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM places p WHERE p.country = o.country AND p.city_name = o.city) THEN 'city' END
    ], lambda x: x IS NOT NULL) AS found
  FROM order_lines o
), each_fault AS (
  SELECT unnest(CASE WHEN len(found) = 0 THEN ['none'] ELSE found END) AS fault, survives FROM judged
)
SELECT fault, count(*) AS lines, count(*) FILTER (WHERE survives) AS kept FROM each_fault GROUP BY fault"""
