"""Repairing order lines before the clean, so that fewer of them are lost."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schema import PLACEHOLDERS

# What all lines of an order have in common.
ORDER_DETAILS = ["customer_id", "customer_name", "payment_type", "datetime", "country", "city",
                 "ecommerce_website_name", "payment_txn_id", "payment_txn_success", "failure_reason"]

# An order ID in any case, with or without its prefix and leading zeros; the group is the number itself.
_ORDER = r"^(?:[oO][iI][dD]_)?0*([1-9][0-9]*)\z"

# A product ID in any case and with leading zeros; the group is the number itself.
_PRODUCT = r"^[pP][iI][dD]_0*([1-9][0-9]*|0)$"


def repair_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Take name and category of every catalogue product from the catalogue, and the price where a line
    has none above 0.

    IDs are matched without outer spaces, leading zeros and case, and then written as ``pid_<number>``.
    Lines of other products stay as they are."""
    own = catalog.select(F.col("product_id").cast("string").alias("_id"), F.col("product_name").alias("_name"),
                         F.col("product_category").alias("_category"), F.col("price").cast("double").alias("_price"))
    number = F.regexp_extract(F.btrim("product_id", F.lit(" ")), _PRODUCT, 1)
    found = F.col("_id").isNotNull()
    take = lambda column, value: F.when(found, value).otherwise(F.col(column))
    return lines.withColumn("_number", number).join(own, F.col("_number") == F.col("_id"), "left").withColumns({
        "product_id": take("product_id", F.concat(F.lit("pid_"), "_id")),
        "product_name": take("product_name", F.col("_name")),
        "product_category": take("product_category", F.col("_category")),
        "price": F.when(found & ~F.coalesce(F.col("price") > 0, F.lit(False)), F.col("_price")).otherwise(F.col("price")),
    }).select(*lines.columns)


def most_frequent(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  counts: Callable[[Column], Column] = Column.isNotNull) -> DataFrame:
    """One row per distinct ``keys`` with the value on most of its rows in each of ``columns`` (text or
    times), null if no value ``counts``.  Ties go to the first value by code point, or the earliest time.

    Equal values are counted before they meet, so a key on very many rows is no task's burden."""
    cells = F.array(*[F.when(counts(F.col(c)), F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")))
                      for i, c in enumerate(columns)])
    found = df.select(*keys, F.explode(cells).alias("_cell")).groupBy(*keys, "_cell").agg(F.count("*").alias("_n"))

    def first(i: int, column: str) -> Column:
        ranked = F.when(F.col("_cell.column") == i, F.struct(-F.col("_n"), F.col("_cell.value").alias("value")))
        return F.min(ranked)["value"].cast(df.schema[column].dataType).alias(column)

    return found.groupBy(*keys).agg(*[first(i, c) for i, c in enumerate(columns)])


def _says_something(value: Column) -> Column:
    text = value.cast("string")
    return text.isNotNull() & (text != "-1") & ~F.lower(F.trim(text)).isin(PLACEHOLDERS)


def repair_orders(lines: DataFrame) -> DataFrame:
    """Give every line of an order the customer, time, place and payment that most of its lines have.

    Order IDs are matched without outer spaces, prefix, leading zeros and case, and then written as
    ``oid_<number>``; lines with any other order ID stay as they are.  Nulls, ``-1`` and placeholder
    words don't count; where an order has nothing else, its cells stay."""
    number = F.regexp_extract(F.btrim("order_id", F.lit(" ")), _ORDER, 1)
    marked = lines.withColumn("_order", F.when(number != "", F.concat(F.lit("oid_"), number)))
    # Lines without an order are spread by their values, so they don't meet in one task.
    order = Window.partitionBy(F.coalesce("_order", F.xxhash64(*lines.columns).cast("string")))
    # Of equally frequent values, the lowest.
    usual = lambda c: F.mode(F.when(F.col("_order").isNotNull() & _says_something(F.col(c)), F.col(c)), True).over(order)
    return marked.select(
        "*", *[usual(c).alias(f"_{c}") for c in ORDER_DETAILS]).withColumns({
            "order_id": F.coalesce("_order", "order_id"),
            **{c: F.coalesce(f"_{c}", c) for c in ORDER_DETAILS},
        }).select(*lines.columns)


# Reference SQL (DuckDB) over order_lines and product_catalog.
REPAIR_PRODUCTS_SQL = """
SELECT o.* REPLACE (
  CASE WHEN p.product_id IS NULL THEN o.product_id ELSE 'pid_' || p.product_id END AS product_id,
  CASE WHEN p.product_id IS NULL THEN o.product_name ELSE p.product_name END AS product_name,
  CASE WHEN p.product_id IS NULL THEN o.product_category ELSE p.product_category END AS product_category,
  CASE WHEN p.product_id IS NULL OR o.price > 0 THEN o.price ELSE p.price END AS price)
FROM order_lines o LEFT JOIN product_catalog p
ON CAST(p.product_id AS VARCHAR) = regexp_extract(trim(o.product_id, ' '), '^(?i:pid_)0*([1-9][0-9]*|0)$', 1)"""



def repair_orders_sql(relation: str) -> str:
    """Reference SQL (DuckDB): ``relation`` with its orders repaired."""
    words = ", ".join(f"'{p}'" for p in PLACEHOLDERS)
    return f"""
WITH n AS (
  SELECT *, CASE WHEN regexp_full_match(trim(order_id, ' '), '(?i)(oid_)?0*[1-9][0-9]*')
                 THEN 'oid_' || regexp_replace(trim(order_id, ' '), '^(?i:oid_)?0*', '') END AS _order
  FROM {relation}
), u AS (
  UNPIVOT (SELECT _order, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in ORDER_DETAILS)} FROM n WHERE _order IS NOT NULL)
  ON COLUMNS(* EXCLUDE _order) INTO NAME c VALUE v
), m AS (
  SELECT _order, c, v FROM u WHERE v <> '-1' AND lower(trim(v, ' ')) NOT IN ({words}) GROUP BY _order, c, v
  QUALIFY row_number() OVER (PARTITION BY _order, c ORDER BY count(*) DESC, v) = 1
), p AS (
  SELECT _order, {", ".join(f"max(v) FILTER (c = '{c}') AS {c}" for c in ORDER_DETAILS)} FROM m GROUP BY _order
)
SELECT n.* EXCLUDE (_order) REPLACE (coalesce(n._order, n.order_id) AS order_id,
  {", ".join(f"coalesce({'CAST(p.datetime AS TIMESTAMP)' if c == 'datetime' else 'p.' + c}, n.{c}) AS {c}" for c in ORDER_DETAILS)})
FROM n LEFT JOIN p ON n._order = p._order"""
