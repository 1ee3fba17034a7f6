"""Synthetic test tables built as Spark jobs.

Every table is projected from ``spark.range`` and every random choice is a hash of (seed, tag,
row number), so a table of any size is built in parallel, without rows on the driver, and is the
same for any number of partitions or executors.  Dimension rows (products, cities, websites) are
drawn uniformly by an equi-join of ``pmod(hash, n)`` to a dense index on the dimension.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.draws import draw_index, draw_uniform
from orderlens.functions.values import format_timestamp, site_name
from orderlens.runtime import with_dense_index
from orderlens.schema import FAILURE_REASONS, MOCK_COUNTRIES, PAYMENT_TYPES, SALES_PERIOD_END

# Small word lists for invented people; any names would do.
FIRST_NAMES = [
    "Ada", "Bram", "Cleo", "Dario", "Elin", "Farah", "Goran", "Hana", "Ivo", "Jana",
    "Kofi", "Lena", "Milo", "Nora", "Omar", "Pia", "Quinn", "Rosa", "Sven", "Tara",
    "Ugo", "Vera", "Wim", "Xena", "Yara", "Zeno", "Aiko", "Bela", "Chen", "Dina",
]
LAST_NAMES = [
    "Abbott", "Berg", "Castro", "Dahl", "Eklund", "Fischer", "Garcia", "Holm", "Ito", "Jensen",
    "Kowalski", "Larsen", "Moreau", "Novak", "Olsen", "Petrov", "Quist", "Rossi", "Silva", "Tanaka",
    "Ueda", "Varga", "Weber", "Xu", "Yilmaz", "Zimmer", "Adeyemi", "Brandt", "Costa", "Duval",
]

# Invented product names take one word of each list.
PRODUCT_WORDS = [
    ["Amber", "Brisk", "Calm", "Dusky", "Early", "Fern", "Grand", "Hazel", "Ivory", "Jolly", "Keen", "Lunar"],
    ["Bamboo", "Canvas", "Ceramic", "Copper", "Cotton", "Felt", "Glass", "Linen", "Marble", "Oak", "Steel", "Wool"],
    ["Basket", "Bench", "Clock", "Frame", "Jacket", "Kettle", "Lamp", "Mug", "Pillow", "Rug", "Shelf", "Tray"],
]
# What the host names of invented shops end in.
SHOP_SUFFIXES = ["shop", "store", "mart", "market", "fashion", "tech", "deals"]
SHOP_ENDINGS = [".com", ".net", ".co", ".io", ".in"]

# Multiplier of the row-number permutation behind unique transaction IDs; coprime to 9 and 10.
TXN_MULTIPLIER = 7368787


def pick(values: Sequence, index: Column) -> Column:
    """``values[index]`` for a 0-based index column, from a literal array."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def person_name(seed: int, key: Column | str) -> Column:
    """A full name that depends only on (seed, key): equal keys get equal names."""
    first = pick(FIRST_NAMES, draw_index(seed, "first_name", len(FIRST_NAMES), key))
    last = pick(LAST_NAMES, draw_index(seed, "last_name", len(LAST_NAMES), key))
    return F.concat_ws(" ", first, last)


def sample_dimension(df: DataFrame, dim: DataFrame, seed: int, key: str, order_by: Sequence[str],
                     tag: str = "dimension", even: bool = False) -> DataFrame:
    """Give each row of ``df`` one row of ``dim``, each equally likely and chosen by a hash of
    (seed, tag, key).  The dimension is numbered in ``order_by`` order and joined on that number.

    With ``even``, ``key`` must count the rows: every run of as many rows as ``dim`` has then takes
    each of its rows once, from a start drawn for the run, so shares differ by one row at most."""
    indexed, n = with_dense_index(dim, list(order_by), "_dim_idx")
    if n == 0:
        raise ValueError("cannot sample from an empty dimension")
    drawn = draw_index(seed, tag, n, key)
    if even:
        run = F.call_function("div", F.col(key), F.lit(n))
        step = next(s for s in range(n * 5 // 8 + 1, 2 * n + 2) if math.gcd(s, n) == 1)
        drawn = (F.col(key) % n * step + F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), run), F.lit(n))) % n
    return (
        df.withColumn("_dim_idx", drawn)
        .join(indexed, on="_dim_idx", how="inner")
        .drop("_dim_idx")
    )


def restrict_geography(cities: DataFrame, countries: DataFrame,
                       allowed: Sequence[str] = MOCK_COUNTRIES) -> DataFrame:
    """Cities of the allowed countries (names compared exactly), with their country name."""
    kept = countries.where(F.col("country_name").isin(list(allowed))).select("country_code", "country_name")
    return cities.join(kept, on="country_code", how="inner").select(
        "city_id", "city_name", "country_code", "population", "country_name")


def _rows(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def synth_products(spark: SparkSession, n: int, catalog: DataFrame, seed: int) -> DataFrame:
    """A product table of ``n`` rows: the ID decides the name, and the name decides the category (one of
    ``catalog``) and the price (5.00 to 2,000.00).  A larger table begins with the same products."""
    words = [pick(w, draw_index(seed, f"word_{i}", len(w), "product_id")) for i, w in enumerate(PRODUCT_WORDS)]
    rows = _rows(spark, n, "product_id").withColumn("product_name", F.concat_ws(" ", *words)).withColumn(
        "price", F.round(F.lit(5.0) + draw_uniform(seed, "price", "product_name") * F.lit(1995.0), 2))
    categories = catalog.select("product_category").distinct()
    out = sample_dimension(rows, categories, seed, "product_name", ["product_category"], tag="category")
    return out.select(F.col("product_id").cast("string").alias("product_id"), "product_name", "product_category", "price")


def synth_websites(companies: DataFrame, key: str, name: str, seed: int) -> DataFrame:
    """A shop for each company: ``site_id`` (its ``key``) and a host name from its ``name``, with a
    suffix and an ending drawn by the key."""
    suffix, ending = (pick(w, draw_index(seed, tag, len(w), key)) for tag, w in (("suffix", SHOP_SUFFIXES), ("ending", SHOP_ENDINGS)))
    return companies.select(F.col(key).cast("long").alias("site_id"), site_name(name, suffix, ending).alias("site_name"))


def synth_orders(spark: SparkSession, n: int, products: DataFrame, seed: int) -> DataFrame:
    """The order fragment: orders 1..n, a uniform customer with a fixed name, a payment type,
    a quantity 1..100 and a uniformly drawn catalogue product (ID as text, name, category and
    price copied together)."""
    rows = _rows(spark, n, "order_id").select(
        "order_id",
        (F.lit(1) + draw_index(seed, "customer", n, "order_id")).alias("customer_id"),
        pick(PAYMENT_TYPES, draw_index(seed, "payment_type", len(PAYMENT_TYPES), "order_id")).alias("payment_type"),
        (F.lit(1) + draw_index(seed, "qty", 100, "order_id")).cast("int").alias("qty"),
    ).withColumn("customer_name", person_name(seed, "customer_id"))
    catalogue = products.select(F.col("product_id").cast("string").alias("product_id"),
                                "product_name", "product_category", F.col("price").cast("double"))
    out = sample_dimension(rows, catalogue, seed, "order_id", ["product_id"], tag="product", even=True)
    return out.select("order_id", "customer_id", "customer_name", "product_id", "product_name",
                      "product_category", "payment_type", "qty", "price")


def synth_places(spark: SparkSession, n: int, geography: DataFrame, seed: int,
                 as_of: str = SALES_PERIOD_END, days: int = 3650) -> DataFrame:
    """The time and place fragment: a time in the ``days`` days before ``as_of`` (text,
    whole seconds) and a uniformly drawn city with its own country."""
    span = days * 86400
    rows = _rows(spark, n, "line_no").withColumn(
        "Date",
        format_timestamp(F.timestamp_add("SECOND", -(F.lit(1) + draw_index(seed, "time", span, "line_no")),
                                         F.lit(as_of).cast("timestamp_ntz"))))
    geo = geography.select("city_id", F.col("city_name").alias("City"), F.col("country_name").alias("Country"))
    out = sample_dimension(rows, geo, seed, "line_no", ["city_id"], tag="city")
    return out.select("line_no", "Date", "Country", "City")


def synth_payments(spark: SparkSession, n: int, websites: DataFrame, seed: int,
                   success_rate: float = 0.9, txn_digits: int = 7) -> DataFrame:
    """The payment fragment: a website from the pool, a transaction ID (``TXN`` and a number of
    ``txn_digits`` digits from a permutation of the row number), 'Y' with probability
    ``success_rate`` else 'N', and a failure reason only on 'N'.

    IDs are unique as long as that many digits allow: 9,000,000 of them with 7, and 9 * 10^12
    with 13."""
    lowest = 10 ** (txn_digits - 1)
    offset = (seed * 7919 + 12345) % (9 * lowest)
    number = F.lit(lowest) + F.pmod(F.lit(TXN_MULTIPLIER) * (F.col("line_no") - 1) + F.lit(offset), F.lit(9 * lowest))
    ok = draw_uniform(seed, "success", "line_no") < F.lit(success_rate)
    rows = _rows(spark, n, "line_no").select(
        "line_no",
        F.concat(F.lit("TXN"), number.cast("string")).alias("payment_txn_id"),
        F.when(ok, F.lit("Y")).otherwise(F.lit("N")).alias("payment_txn_success"),
        F.when(~ok, pick(FAILURE_REASONS, draw_index(seed, "reason", len(FAILURE_REASONS), "line_no")))
        .alias("failure_reason"),
    )
    pool = websites.select("site_id", F.col("site_name").alias("ecommerce_website_name"))
    out = sample_dimension(rows, pool, seed, "line_no", ["site_id"], tag="website")
    return out.select("line_no", "ecommerce_website_name", "payment_txn_id", "payment_txn_success",
                      "failure_reason")


# --- reference SQL (DuckDB) ------------------------------------------------------------------------

RESTRICT_GEOGRAPHY_SQL = """
SELECT c.city_id, c.city_name, c.country_code, c.population, n.country_name
FROM geo_cities c JOIN geo_countries n ON c.country_code = n.country_code
WHERE n.country_name IN ('United States', 'Canada', 'United Kingdom', 'Germany', 'France', 'Italy', 'Spain',
                         'Australia', 'Japan', 'Brazil', 'India', 'Mexico')"""
