"""The order table: column order, Spark schema and the value domains the cleaning rules use."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of the order export, in their canonical order.
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "product_category",
    "payment_type",
    "qty",
    "price",
    "datetime",
    "country",
    "city",
    "ecommerce_website_name",
    "payment_txn_id",
    "payment_txn_success",
    "failure_reason",
]

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ecommerce_website_name", T.StringType()),
        T.StructField("payment_txn_id", T.StringType()),
        T.StructField("payment_txn_success", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)

STRING_COLUMNS = [f.name for f in ORDER_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# Countries accepted by the optional country filter, as the cleaner spells them.
ALLOWED_COUNTRIES = ["CANADA", "FRANCE", "GERMANY", "GREAT BRITAIN", "MEXICO", "UNITED STATES"]

# Countries the mock generator draws cities from, as the geography table names them.
MOCK_COUNTRIES = [
    "United States", "Canada", "United Kingdom", "Germany", "France", "Italy",
    "Spain", "Australia", "Japan", "Brazil", "India", "Mexico",
]

# Valid identifiers: a prefix and a positive integer without a leading zero.
ORDER_ID_PATTERN = r"^oid_[1-9][0-9]*$"
PRODUCT_ID_PATTERN = r"^pid_[1-9][0-9]*$"

# Payment flags after recoding; 'F' (failed) means the same as 'N'.
VALID_FLAGS = ["Y", "N"]
RAW_FLAGS = ["Y", "N", "F"]

PAYMENT_TYPES = ["Credit Card", "Debit Card", "UPI", "Bank Transfer", "Wallet"]
FAILURE_REASONS = ["Card Declined", "Insufficient Funds", "Expired Card", "Invalid CVV", "Network Error"]

# Words that stand for a missing value when a CSV is read the way pandas reads it by default.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Placeholder words profiled in text columns (compared after trimming spaces and lower-casing).
PLACEHOLDERS = ["", "n/a", "na", "none", "null", "undefined", "unknown", "?", "???", "$", "@#%"]

# End of the recorded sales period; later order times are suspicious.
SALES_PERIOD_END = "2026-01-01 00:00:00"

# Quantities above this are outliers: genuine lines order 1 to 100 units.
MAX_GENUINE_QTY = 100

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
