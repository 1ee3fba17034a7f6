"""Data-quality checks the cleaning rules do not make: lines checked against the reference
dimensions (catalogue, geography, website pool) and against the rules the data should follow
(one name per customer, one category and price per product name, a sales period, a largest
genuine quantity).

Lines are aggregated to one row per checked key before they meet a dimension, and dimensions
are joined as Spark's size figures suggest: broadcast if small, shuffled if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_name
from orderlens.functions.values import format_id
from orderlens.operators.integrity import conflicts
from orderlens.operators.rules import first_failed_rule
from orderlens.schema import MAX_GENUINE_QTY, SALES_PERIOD_END


def _lines_per(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("lines"))


def catalogue_keys(catalog: DataFrame) -> DataFrame:
    """Catalogue products keyed as the export writes them: ``pid_`` + the numeric ID."""
    return catalog.select(format_id("product_id", "pid_").alias("product_id"),
                          F.round(F.col("price"), 2).alias("_catalog_price"))


def orphan_product_ids(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product IDs naming no catalogue product (compared exactly), with their line counts."""
    counts = _lines_per(lines.where(F.col("product_id").isNotNull()), "product_id")
    keys = catalogue_keys(catalog).select("product_id")
    return counts.join(keys, on="product_id", how="left_anti")


def price_catalog_mismatch(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue products whose lines carry a unit price other than the catalogue's (both
    rounded to cents).  Output: ``product_id``, ``mismatched`` lines, ``lines`` with a price."""
    priced = (
        lines.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id", F.round(F.col("price"), 2).alias("_price"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = priced.join(catalogue_keys(catalog), on="product_id", how="inner")
    return (
        joined.groupBy("product_id")
        .agg(F.sum(F.when(F.col("_price") != F.col("_catalog_price"), F.col("_n")).otherwise(0))
             .cast("long").alias("mismatched"),
             F.sum("_n").cast("long").alias("lines"))
        .where(F.col("mismatched") > 0)
    )


def country_codes(countries: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Upper-cased country names with their codes, plus extra ``aliases`` (name -> code)."""
    aliases = {"GREAT BRITAIN": "GB"} if aliases is None else aliases
    codes = countries.select(F.upper(F.col("country_name")).alias("country"), "country_code")
    for name, code in aliases.items():
        codes = codes.unionByName(
            countries.where(F.col("country_code") == code).select(F.lit(name).alias("country"), "country_code"))
    return codes.distinct()


def city_country_mismatch(places: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (country, city) pairs whose city is not a known city of the country, with line
    counts.  Countries that map to no code are ignored; an empty city never matches."""
    pairs = _lines_per(places, "country", "city")
    codes = country_codes(countries)
    known = (cities.select("country_code", F.upper(F.col("city_name")).alias("city"))
        .where(F.col("city") != "").distinct().withColumn("_known", F.lit(1)))
    # A country may have several codes; the city must be unknown under all of them.
    return (
        pairs.join(codes, on="country", how="inner")
        .join(known, on=["country_code", "city"], how="left")
        .groupBy("country", "city", "lines").agg(F.count("_known").alias("_matches"))
        .where("_matches = 0").drop("_matches")
    )


def first_irregularity(lines: DataFrame, catalog: DataFrame, cities: DataFrame, countries: DataFrame,
                       websites: DataFrame) -> DataFrame:
    """Clean lines with the ``reason`` not to trust them, the first of these checks that fails, or null:
    ``datetime`` within the sales period, a genuine ``quantity``, a ``product`` of the catalogue at its
    ``price``, a ``place`` that exists, and a known ``website``."""
    prices = catalogue_keys(catalog).groupBy(F.col("product_id").alias("_product")).agg(F.collect_set("_catalog_price").alias("_prices"))
    places = country_codes(countries).join(cities, "country_code").select(
        F.col("country").alias("_country"), F.upper("city_name").alias("_city")).where("_city != ''").distinct()
    sites = websites.select(F.col("site_name").alias("_site")).distinct()
    checks = [
        ("datetime", F.col("datetime") < F.lit(SALES_PERIOD_END).cast("timestamp_ntz")),
        ("quantity", F.col("qty") <= MAX_GENUINE_QTY),
        ("product", F.col("_product").isNotNull()),
        ("price", F.array_contains("_prices", F.round("price", 2))),
        ("place", F.col("_city").isNotNull()),
        ("website", F.col("_site").isNotNull()),
    ]
    return (
        lines.join(prices, F.col("product_id") == F.col("_product"), "left")
        .join(places, (F.col("country") == F.col("_country")) & (F.col("city") == F.col("_city")), "left")
        .join(sites, F.col("ecommerce_website_name") == F.col("_site"), "left")
        .select(*lines.columns, first_failed_rule(checks).alias("reason"))
    )


def unknown_websites(places: DataFrame, websites: DataFrame) -> DataFrame:
    """Website values not in the known pool (exact comparison), with line counts."""
    counts = _lines_per(places, "ecommerce_website_name")
    pool = websites.select(F.col("site_name").alias("ecommerce_website_name")).distinct()
    return counts.join(pool, on="ecommerce_website_name", how="left_anti")


def customer_name_conflicts(lines: DataFrame) -> DataFrame:
    """Customers whose lines carry two or more distinct names (exact comparison)."""
    return conflicts(lines, "customer_id", "customer_name", "names")


def product_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Normalised product names sold under two or more (category, price) pairs, with the
    number of distinct categories and prices."""
    pairs = (
        lines.select(normalize_name("product_name").alias("product_name"), "product_category", "price")
        .where(F.col("product_name").isNotNull() & F.col("product_category").isNotNull()
               & F.col("price").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("_pairs"),
             F.count_distinct("product_category").alias("categories"),
             F.count_distinct("price").alias("prices"))
        .where(F.col("_pairs") >= 2)
        .select("product_name", "categories", "prices")
    )


def future_dated_lines(lines: DataFrame, as_of: str = SALES_PERIOD_END) -> DataFrame:
    """Lines dated at or after ``as_of`` (the end of the recorded sales period)."""
    return lines.where(F.col("datetime") >= F.lit(as_of).cast("timestamp_ntz"))


def quantity_outliers(lines: DataFrame, limit: int = MAX_GENUINE_QTY) -> DataFrame:
    """Lines ordering more than ``limit`` units: order_id, product_id, qty."""
    return lines.where(F.col("qty") > limit).select("order_id", "product_id", "qty")


# --- reference SQL (DuckDB) over views named after the tables -----------------------------------

ORPHAN_PRODUCT_IDS_SQL = """
SELECT product_id, count(*) AS lines FROM order_lines o
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE 'pid_' || CAST(c.product_id AS VARCHAR) = o.product_id)
GROUP BY product_id"""

PRICE_CATALOG_MISMATCH_SQL = """
SELECT o.product_id,
       CAST(count(*) FILTER (WHERE round(o.price, 2) <> round(c.price, 2)) AS BIGINT) AS mismatched,
       count(*) AS lines
FROM order_lines o JOIN product_catalog c ON o.product_id = 'pid_' || CAST(c.product_id AS VARCHAR)
WHERE o.price IS NOT NULL
GROUP BY o.product_id HAVING count(*) FILTER (WHERE round(o.price, 2) <> round(c.price, 2)) > 0"""

CUSTOMER_NAME_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT customer_name) AS names FROM order_lines
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2"""

FUTURE_DATED_LINES_SQL = "SELECT * FROM order_lines WHERE datetime >= TIMESTAMP '2026-01-01 00:00:00'"

QUANTITY_OUTLIERS_SQL = "SELECT order_id, product_id, qty FROM order_lines WHERE qty > 100"


def city_country_mismatch_sql(places: str) -> str:
    return f"""
WITH p AS (SELECT country, city, count(*) AS lines FROM {places} GROUP BY 1, 2),
codes AS (
  SELECT upper(country_name) AS country, country_code FROM geo_countries
  UNION SELECT 'GREAT BRITAIN', country_code FROM geo_countries WHERE country_code = 'GB'
),
mapped AS (SELECT p.*, codes.country_code FROM p JOIN codes USING (country))
SELECT DISTINCT country, city, lines FROM mapped m
WHERE NOT EXISTS (
  SELECT 1 FROM mapped m2 JOIN geo_cities g
    ON g.country_code = m2.country_code AND upper(g.city_name) = m2.city AND m2.city <> ''
  WHERE m2.country = m.country AND m2.city = m.city)"""


# Over a relation named checked_lines.
FIRST_IRREGULARITY_SQL = """
SELECT l.*, CASE
  WHEN NOT l.datetime < TIMESTAMP '2026-01-01 00:00:00' THEN 'datetime'
  WHEN NOT l.qty <= 100 THEN 'quantity'
  WHEN c.id IS NULL THEN 'product'
  WHEN c.price IS DISTINCT FROM round(l.price, 2) THEN 'price'
  WHEN p.city IS NULL THEN 'place'
  WHEN w.site_name IS NULL THEN 'website'
END AS reason
FROM checked_lines l
LEFT JOIN (SELECT 'pid_' || product_id AS id, round(price, 2) AS price FROM product_catalog) c ON c.id = l.product_id
LEFT JOIN (
  SELECT upper(country_name) AS country, upper(city_name) AS city FROM geo_countries JOIN geo_cities USING (country_code) WHERE city_name <> ''
  UNION SELECT 'GREAT BRITAIN', upper(city_name) FROM geo_cities WHERE country_code = 'GB' AND city_name <> ''
) p ON p.country = l.country AND p.city = l.city
LEFT JOIN (SELECT DISTINCT site_name FROM websites) w ON w.site_name = l.ecommerce_website_name"""


def unknown_websites_sql(places: str) -> str:
    return f"""
SELECT ecommerce_website_name, count(*) AS lines FROM {places} p
WHERE NOT EXISTS (SELECT 1 FROM websites w WHERE w.site_name = p.ecommerce_website_name)
GROUP BY 1"""


def product_attribute_conflicts_sql(normalised: str) -> str:
    return f"""
WITH q AS (
  SELECT DISTINCT product_name, product_category, price FROM {normalised}
  WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND price IS NOT NULL
)
SELECT product_name, count(DISTINCT product_category) AS categories, count(DISTINCT price) AS prices
FROM q GROUP BY product_name HAVING count(*) >= 2"""
