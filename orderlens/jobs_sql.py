"""Reference SQL for the jobs in ``orderlens.jobs``, in DuckDB's dialect, over views named after
the tables (``order_lines``, ``product_catalog`` ...).

Each statement states what the job of the same name returns.  The test suite runs both on small
tables and compares the rows; the statements are assembled from the pieces kept beside the
operators they describe.
"""

from __future__ import annotations

from orderlens.operators import analytics as A
from orderlens.operators import approx as X
from orderlens.operators import baskets as B
from orderlens.operators import columns as L
from orderlens.operators import combine as M
from orderlens.operators import corrections as F
from orderlens.operators import customers as U
from orderlens.operators import synth as S
from orderlens.operators import integrity as I
from orderlens.operators import payments as Y
from orderlens.operators import profiling as P
from orderlens.operators import quality as Q
from orderlens.operators import repair as R
from orderlens.plans import cleaning as C
from orderlens.plans import mock as K
from orderlens.plans import scoring as G
from orderlens.plans import star_schema as H
from orderlens.schema import ORDER_COLUMNS, STRING_COLUMNS
from orderlens.streaming import orders as T


def _over(relation_sql: str, name: str, body: str) -> str:
    """``body`` reading a relation ``name`` defined by ``relation_sql``."""
    text = body.lstrip()
    if text[:5].upper() == "WITH ":
        return f"WITH {name} AS ({relation_sql}),\n{text[5:]}"
    return f"WITH {name} AS ({relation_sql})\n{text}"


def over_clean(body: str) -> str:
    return _over(C.CLEAN_ORDERS_SQL, "clean_orders", body)


_NORMALISED = f"({C.normalize_name_sql('order_lines')})"

_TEXT_OF = {
    "product_category": "{v}",
    "payment_txn_success": "{v}",
    "qty": "CAST({v} AS VARCHAR)",
    "price": "printf('%.2f', {v})",
    "datetime": "strftime({v}, '%Y-%m-%d %H:%M:%S')",
}

TOP_CATEGORIES_SQL = over_clean(A.TOP_CATEGORIES_SQL)
TOP_CATEGORIES_BY_COUNTRY_SQL = over_clean(A.TOP_CATEGORIES_BY_COUNTRY_SQL)
CATEGORY_COUNTRY_REPORT_SQL = _over(C.CLEAN_ORDERS_KNOWN_COUNTRIES_SQL, "clean_orders",
                                    A.TOP_CATEGORIES_BY_COUNTRY_SQL)
PRODUCT_MONTHLY_TREND_SQL = over_clean(A.PRODUCT_MONTHLY_TREND_SQL)
PRODUCT_MONTHLY_TREND_BY_COUNTRY_SQL = over_clean(A.PRODUCT_MONTHLY_TREND_BY_COUNTRY_SQL)
PRODUCT_SEASONALITY_SQL = over_clean(A.PRODUCT_SEASONALITY_SQL)
PRODUCT_SEASONALITY_BY_COUNTRY_SQL = over_clean(A.PRODUCT_SEASONALITY_BY_COUNTRY_SQL)
TRAFFIC_BY_COUNTRY_SQL = over_clean(A.TRAFFIC_BY_COUNTRY_SQL)
TRAFFIC_BY_CITY_SQL = over_clean(A.TRAFFIC_BY_CITY_SQL)
PEAK_HOURS_SQL = over_clean(A.PEAK_HOURS_SQL)
PEAK_WEEKDAYS_SQL = over_clean(A.PEAK_WEEKDAYS_SQL)
PEAK_HOURS_BY_COUNTRY_SQL = over_clean(A.PEAK_HOURS_BY_COUNTRY_SQL)
PEAK_WEEKDAYS_BY_COUNTRY_SQL = over_clean(A.PEAK_WEEKDAYS_BY_COUNTRY_SQL)
ACTIVE_CUSTOMERS_BY_COUNTRY_MONTH_SQL = over_clean(A.ACTIVE_CUSTOMERS_BY_COUNTRY_MONTH_SQL)

CLEAN_ORDERS_SQL = C.CLEAN_ORDERS_SQL
CLEAN_ORDERS_KNOWN_COUNTRIES_SQL = C.CLEAN_ORDERS_KNOWN_COUNTRIES_SQL
CLEAN_LOCATIONS_SQL = C.CLEAN_LOCATIONS_SQL
CLEAN_BASIC_SQL = C.CLEAN_BASIC_SQL
AUDIT_CLEAN_ORDERS_SQL = C.AUDIT_CLEAN_ORDERS_SQL
STAGE_FUNNEL_SQL = C.STAGE_FUNNEL_SQL
STAGE_FUNNEL_KNOWN_COUNTRIES_SQL = C.STAGE_FUNNEL_KNOWN_COUNTRIES_SQL
REPEAT_CUSTOMERS_BY_COUNTRY_SQL = over_clean(A.REPEAT_CUSTOMERS_BY_COUNTRY_SQL)
PRODUCT_PEAK_MONTH_SQL = over_clean(A.PRODUCT_PEAK_MONTH_SQL)

CUSTOMER_RETENTION_SQL = over_clean(U.CUSTOMER_RETENTION_SQL)
CUSTOMER_VALUE_SCORES_SQL = over_clean(U.CUSTOMER_VALUE_SCORES_SQL)
BASKET_SIZE_BY_COUNTRY_MONTH_SQL = over_clean(B.BASKET_SIZE_BY_COUNTRY_MONTH_SQL)
PRODUCTS_BOUGHT_TOGETHER_SQL = over_clean(B.PRODUCTS_BOUGHT_TOGETHER_SQL)
PAYMENT_FAILURES_SQL = over_clean(Y.PAYMENT_FAILURES_SQL)
COUNTRY_SPELLING_FIXES_SQL = _over(C.CLEAN_LOCATIONS_SQL, "clean_locations", F.COUNTRY_SPELLING_FIXES_SQL)
PRODUCT_NAME_WORKLIST_SQL = _over(C.NAMED_LINES_SQL, "named_lines", F.PRODUCT_NAME_WORKLIST_SQL)

REPAIR_ORDER_LINES_SQL = _over(R.REPAIR_PRODUCTS_SQL, "repaired", C.CLEAN_ORDERS_SQL.replace("order_lines", "repaired"))
REPAIR_ORDER_DETAILS_SQL = f"""
WITH normal AS ({C.NORMALISE_VALUES_SQL}), repaired AS ({R.repair_orders_sql("normal")})
SELECT * FROM ({C.CLEAN_ORDERS_SQL.replace("order_lines", "repaired")})"""
TRUSTED_ORDERS_SQL = f"""
WITH products AS ({R.REPAIR_PRODUCTS_SQL}), normal AS ({C.NORMALISE_VALUES_SQL.replace("order_lines", "products")}),
repaired_lines AS MATERIALIZED ({R.repair_orders_sql("normal")}), named AS MATERIALIZED ({F.CORRECT_COUNTRIES_SQL}),
checked_lines AS MATERIALIZED (SELECT DISTINCT * FROM ({C.CLEAN_ORDERS_SQL.replace("order_lines", "named")}))
{Q.FIRST_IRREGULARITY_SQL}"""
PUBLISH_STAR_SCHEMA_SQL = over_clean(H.STAR_SCHEMA_SQL)
COLUMN_DEPENDENCIES_SQL = L.COLUMN_DEPENDENCIES_SQL

ORDER_CONFLICTS_SQL = I.ORDER_CONFLICTS_SQL
PRODUCT_CONFLICTS_RAW_SQL = I.PRODUCT_CONFLICTS_RAW_SQL
PRODUCT_CONFLICTS_NORMALIZED_SQL = I.conflicts_sql(_NORMALISED, "product_id", "product_name", "names")
CONFLICT_VARIANTS_SQL = I.CONFLICT_VARIANTS_SQL
CONFLICT_VARIANTS_NORMALIZED_SQL = I.conflict_variants_sql(_NORMALISED, "product_id", "product_name")

ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ["order_lines", "mock_orders", "mock_places", "mock_payments",
              "product_catalog", "geo_cities", "geo_countries", "websites"])
VALUE_COUNTS_LOWEST_SQL = P.value_counts_lowest_sql("order_lines", list(_TEXT_OF.items()))
RARE_VALUES_SQL = _over(C.CLEAN_BASIC_SQL, "clean_basic", P.rare_values_sql("clean_basic", ["qty", "product_id"]))
SUMMARIZE_COLUMNS_SQL = _over(C.CLEAN_BASIC_SQL, "clean_basic", P.summarize_sql("clean_basic", ["qty", "price"]))
DISTINCT_COUNTRIES_SQL = _over(C.CLEAN_LOCATIONS_SQL, "clean_locations", "SELECT DISTINCT country FROM clean_locations")
DISTINCT_WEBSITES_SQL = P.DISTINCT_WEBSITES_SQL
CITIES_BY_COUNTRY_SQL = _over(C.CLEAN_LOCATIONS_SQL, "clean_locations", """
SELECT DISTINCT country, city FROM clean_locations
WHERE country IN ('CANADA', 'FRANCE', 'GERMANY', 'GREAT BRITAIN', 'MEXICO', 'UNITED STATES')""")
PLACEHOLDER_PROFILE_SQL = P.placeholder_profile_sql("order_lines", STRING_COLUMNS)

ORPHAN_PRODUCT_IDS_SQL = Q.ORPHAN_PRODUCT_IDS_SQL
PRICE_CATALOG_MISMATCH_SQL = Q.PRICE_CATALOG_MISMATCH_SQL
CUSTOMER_NAME_CONFLICTS_SQL = Q.CUSTOMER_NAME_CONFLICTS_SQL
FUTURE_DATED_LINES_SQL = Q.FUTURE_DATED_LINES_SQL
QUANTITY_OUTLIERS_SQL = Q.QUANTITY_OUTLIERS_SQL
CITY_COUNTRY_MISMATCH_SQL = _over(C.CLEAN_LOCATIONS_SQL, "clean_locations",
                                  Q.city_country_mismatch_sql("clean_locations"))
UNKNOWN_WEBSITES_SQL = _over(C.CLEAN_LOCATIONS_SQL, "clean_locations", Q.unknown_websites_sql("clean_locations"))
PRODUCT_ATTRIBUTE_CONFLICTS_SQL = Q.product_attribute_conflicts_sql(_NORMALISED)

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT *, CASE
  WHEN NOT coalesce(regexp_full_match(order_id, 'oid_[1-9][0-9]*'), false) THEN 'order_id'
  WHEN NOT coalesce(regexp_full_match(product_id, 'pid_[1-9][0-9]*'), false) THEN 'product_id'
  WHEN product_category IS NULL THEN 'category'
  WHEN NOT coalesce(qty > 0, false) THEN 'qty'
  WHEN NOT coalesce(price > 0, false) THEN 'price'
  WHEN datetime IS NULL THEN 'datetime'
  WHEN NOT coalesce(payment_txn_success IN ('Y', 'N', 'F'), false) THEN 'flag'
END AS reason
FROM order_lines"""

# A CSV round trip keeps every value except that empty text may come back as null.
EXPORT_ORDERS_CSV_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in STRING_COLUMNS else c for c in ORDER_COLUMNS) + " FROM order_lines"

MERGE_MOCK_FRAGMENTS_SQL = K.MERGE_MOCK_FRAGMENTS_SQL
NULLIFY_NA_TOKENS_SQL = K.NULLIFY_NA_TOKENS_SQL
CONFORM_MOCK_ORDERS_SQL = _over(K.MERGE_MOCK_FRAGMENTS_SQL, "merged", M.CONFORM_MOCK_ORDERS_SQL)
CLEAN_MOCK_ORDERS_SQL = _over(CONFORM_MOCK_ORDERS_SQL, "order_lines", C.CLEAN_ORDERS_SQL)
SCORE_MOCK_CLEANING_SQL = _over(CONFORM_MOCK_ORDERS_SQL, "order_lines", C.CLEAN_ORDERS_CTES + G.SCORE_CLEANING_SQL)
RESTRICT_GEOGRAPHY_SQL = S.RESTRICT_GEOGRAPHY_SQL

STREAM_CLEAN_ROWS_SQL = C.ROW_WISE_CLEAN_SQL
STREAM_DEDUP_LINES_SQL = T.STREAM_DEDUP_LINES_SQL
STREAM_HOURLY_ORDERS_SQL = T.STREAM_HOURLY_ORDERS_SQL
STREAM_CATEGORY_REVENUE_SQL = _over(C.ROW_WISE_CLEAN_SQL, "clean_rows", T.CATEGORY_REVENUE_SQL)
APPROX_TOP_PRODUCTS_SQL = over_clean(X.TOP_PRODUCTS_SQL)
