"""Mock data: merging the generated fragments, conforming them to the export shape, and
building a complete mock order table of any size with a known share of rogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import faults, synth
from orderlens.operators.combine import conform_mock_orders, zip_columns
from orderlens.sources.csv import nullify_text


def merge_fragments(orders: DataFrame, places: DataFrame, payments: DataFrame) -> DataFrame:
    """The three fragments side by side by ``line_no``, with standard missing-value words in
    text cells turned into nulls (as a CSV reader with default missing markers would)."""
    return zip_columns([nullify_text(orders), nullify_text(places), nullify_text(payments)], on="line_no")


def synth_dataset(spark: SparkSession, n: int, products: DataFrame, cities: DataFrame,
                  countries: DataFrame, websites: DataFrame, seed: int = 0,
                  order_rate: float = 0.02, place_rate: float = 0.01, payment_rate: float = 0.01) -> DataFrame:
    """A 16-column mock order table of ``n`` lines in the export shape, with bad cells in about
    ``order_rate`` of the orders, rogue times and places in ``place_rate`` and bad payment cells
    in ``payment_rate`` of the lines (under 5% rogue rows together).

    The fragments share one line numbering, so they are joined on it directly."""
    geography = synth.restrict_geography(cities, countries)
    orders = synth.synth_orders(spark, n, products, seed).withColumnRenamed("order_id", "line_no")
    orders = orders.withColumn("order_id", orders["line_no"])
    orders = faults.corrupt_order_cells(orders, order_rate, seed)
    places = faults.corrupt_places(synth.synth_places(spark, n, geography, seed + 1), countries,
                                   place_rate, seed + 1)
    payments = faults.corrupt_payment_cells(synth.synth_payments(spark, n, websites, seed + 2, txn_digits=13),
                                            payment_rate, seed + 2)
    merged = zip_columns([orders.select("line_no", "order_id", "customer_id", "customer_name", "product_id",
                                        "product_name", "product_category", "payment_type", "qty", "price"),
                          places, payments], on="line_no")
    return conform_mock_orders(merged)


# --- reference SQL (DuckDB) over the fragment views --------------------------------------------------

def _nullified(columns: list[str], text: set[str]) -> str:
    from orderlens.schema import NA_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return ", ".join(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}" if c in text else c
                     for c in columns)


_ORDER_COLS = ["line_no", "order_id", "customer_id", "customer_name", "product_id", "product_name",
               "product_category", "payment_type", "qty", "price"]
_PLACE_COLS = ["line_no", "Date", "Country", "City"]
_PAYMENT_COLS = ["line_no", "ecommerce_website_name", "payment_txn_id", "payment_txn_success", "failure_reason"]
_TEXT = {"customer_name", "product_id", "product_name", "product_category", "payment_type", "Date", "Country",
         "City", "ecommerce_website_name", "payment_txn_id", "payment_txn_success", "failure_reason"}

NULLIFY_NA_TOKENS_SQL = f"SELECT {_nullified(_PAYMENT_COLS, _TEXT)} FROM mock_payments"

MERGE_MOCK_FRAGMENTS_SQL = f"""
WITH o AS (SELECT {_nullified(_ORDER_COLS, _TEXT)} FROM mock_orders),
p AS (SELECT {_nullified(_PLACE_COLS, _TEXT)} FROM mock_places),
y AS (SELECT {_nullified(_PAYMENT_COLS, _TEXT)} FROM mock_payments)
SELECT coalesce(o.line_no, p.line_no, y.line_no) AS line_no,
       {', '.join('o.' + c for c in _ORDER_COLS[1:])}, {', '.join('p.' + c for c in _PLACE_COLS[1:])},
       {', '.join('y.' + c for c in _PAYMENT_COLS[1:])}
FROM o FULL OUTER JOIN p ON o.line_no = p.line_no
FULL OUTER JOIN y ON coalesce(o.line_no, p.line_no) = y.line_no"""
