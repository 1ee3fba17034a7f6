"""Sales analytics over cleaned order lines.

Definitions shared by every report:

* paid rows have ``payment_txn_success = 'Y'``; revenue is ``sum(qty * price)`` and units
  ``sum(qty)`` over paid rows;
* traffic reports count every row whatever the flag: ``transactions`` is the number of distinct
  ``order_id`` and ``customers`` the number of distinct non-null ``customer_id``;
* ranks are competition ranks: 1 + the number of groups with a strictly greater value;
* times are used as recorded, without zone conversion; a season is a calendar quarter.

Money is summed as ``decimal`` (prices are cents), so sums and rank ties are exact whatever the
order of addition; it is cast to ``double`` in the last projection.  Every aggregate is partial
before its shuffle, so hot products or customers cost one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import rank_desc
from orderlens.runtime import cut_lineage

MONEY = "decimal(24,4)"


def paid(df: DataFrame, paid_only: bool = True) -> DataFrame:
    return df.where(F.col("payment_txn_success") == "Y") if paid_only else df


def line_revenue() -> Column:
    """qty * price of a line, exact to a hundredth of a cent."""
    return F.col("qty").cast("decimal(10,0)") * F.col("price").cast(MONEY)


def month_start(c: str = "datetime") -> Column:
    return F.trunc(F.col(c), "month").cast("date")


def hour_of_day(c: str = "datetime") -> Column:
    return F.hour(F.col(c)).cast("int")


def iso_weekday(c: str = "datetime") -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(F.col(c)) + 1).cast("int")


def quarter_of_year(c: str = "datetime") -> Column:
    return F.quarter(F.col(c)).cast("int")


def _sales(df: DataFrame, by: Sequence[str], paid_only: bool) -> DataFrame:
    return (
        paid(df, paid_only)
        .groupBy(*by)
        .agg(F.sum(line_revenue()).alias("revenue"), F.sum("qty").cast("long").alias("units"))
    )


def top_categories(df: DataFrame, paid_only: bool = True) -> DataFrame:
    """Revenue, units and revenue rank of each category."""
    out = rank_desc(_sales(df, ["product_category"], paid_only), "revenue")
    return out.select("product_category", F.col("revenue").cast("double").alias("revenue"), "units", "rank")


def top_categories_by_country(df: DataFrame, paid_only: bool = True) -> DataFrame:
    """Revenue, units and revenue rank of each category within each country."""
    out = rank_desc(_sales(df, ["country", "product_category"], paid_only), "revenue", ["country"])
    return out.select("country", "product_category", F.col("revenue").cast("double").alias("revenue"),
                      "units", "rank")


def product_trend(df: DataFrame, by: Sequence[str] = (), paid_only: bool = True) -> DataFrame:
    """Units and revenue per product (within ``by``) and calendar month, from the product's first
    to its last month with sales; months without sales count as 0.  ``units_change`` and
    ``revenue_change`` are the differences from the month before (null in the first month).

    Each monthly row also fills the empty months up to the product's next one, so the lines are read
    once and no product's lines meet in one task.
    """
    keys = [*by, "product_id"]
    monthly = (
        paid(df, paid_only)
        .withColumn("month", month_start())
        .groupBy(*keys, "month")
        .agg(F.sum(line_revenue()).alias("revenue"), F.sum("qty").cast("long").alias("units"))
    )
    w = Window.partitionBy(*keys).orderBy("month")
    last_empty = F.lead("month").over(w) - F.expr("INTERVAL 1 MONTH")
    months = F.sequence("month", F.coalesce(last_empty, "month"), F.expr("INTERVAL 1 MONTH"))
    sold = F.col("_gap") == 0
    filled = monthly.withColumn("_months", months).select(
        *keys, "units", "revenue", F.posexplode("_months").alias("_gap", "_month")).select(
        *keys, F.col("_month").alias("month"),
        F.when(sold, F.col("units")).otherwise(0).alias("units"),
        F.when(sold, F.col("revenue")).otherwise(F.lit(0).cast(MONEY)).alias("revenue"),
    )
    return filled.select(
        *keys, "month", "units",
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("units") - F.lag("units").over(w)).cast("long").alias("units_change"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("double").alias("revenue_change"),
    )


def product_monthly_trend(df: DataFrame) -> DataFrame:
    return product_trend(df)


def product_monthly_trend_by_country(df: DataFrame) -> DataFrame:
    return product_trend(df, by=["country"])


def seasonality(df: DataFrame, by: Sequence[str] = (), paid_only: bool = True) -> DataFrame:
    """Each calendar quarter's share of a product's units (within ``by``), pooled over years."""
    keys = [*by, "product_id"]
    quarterly = (
        paid(df, paid_only)
        .groupBy(*keys, quarter_of_year().alias("quarter"))
        .agg(F.sum("qty").cast("long").alias("units"))
    )
    w = Window.partitionBy(*keys)
    return quarterly.select(*keys, "quarter", "units",
                            (F.col("units") / F.sum("units").over(w)).cast("double").alias("share"))


def product_seasonality(df: DataFrame) -> DataFrame:
    return seasonality(df)


def product_seasonality_by_country(df: DataFrame) -> DataFrame:
    return seasonality(df, by=["country"])


def product_peak_month(df: DataFrame, paid_only: bool = True) -> DataFrame:
    """Each product's calendar month (1-12, pooled over years) with the most paid units; ties go
    to the earlier month.  Output: ``product_id``, ``peak_month``, ``peak_units``,
    ``total_units``, ``peak_share``.  The window runs over at most twelve aggregated rows per
    product."""
    monthly = (
        paid(df, paid_only)
        .groupBy("product_id", F.month("datetime").cast("int").alias("month"))
        .agg(F.sum("qty").cast("long").alias("units"))
    )
    best = Window.partitionBy("product_id").orderBy(F.col("units").desc(), F.col("month"))
    whole = Window.partitionBy("product_id")
    return (
        monthly.withColumn("_rank", F.row_number().over(best))
        .withColumn("total_units", F.sum("units").over(whole).cast("long"))
        .where(F.col("_rank") == 1)
        .select("product_id", F.col("month").alias("peak_month"), F.col("units").alias("peak_units"),
                "total_units", (F.col("units") / F.col("total_units")).cast("double").alias("peak_share"))
    )


def _traffic(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count_distinct("order_id").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def traffic_by_location(df: DataFrame, level: Sequence[str] = ("country",)) -> DataFrame:
    """Transactions, customers and transaction rank per location; ranks run over all rows."""
    out = rank_desc(_traffic(df, list(level)), "transactions")
    return out.select(*level, "transactions", "customers", "rank")


def traffic_by_country(df: DataFrame) -> DataFrame:
    return traffic_by_location(df, ["country"])


def traffic_by_city(df: DataFrame) -> DataFrame:
    return traffic_by_location(df, ["country", "city"])


def peak_times(df: DataFrame, grain: str = "hour", by: Sequence[str] = ()) -> DataFrame:
    """Transactions, customers and rank per hour of day (0-23) or weekday (1 = Monday),
    optionally within each value of ``by``."""
    bucket = {"hour": hour_of_day(), "weekday": iso_weekday()}[grain].alias(grain)
    out = _traffic(df, [*by, bucket])
    out = rank_desc(out, "transactions", partition_by=list(by))
    return out.select(*by, grain, "transactions", "customers", "rank")


def peak_hours(df: DataFrame) -> DataFrame:
    return peak_times(df, "hour")


def peak_weekdays(df: DataFrame) -> DataFrame:
    return peak_times(df, "weekday")


def peak_hours_by_country(df: DataFrame) -> DataFrame:
    return peak_times(df, "hour", ["country"])


def peak_weekdays_by_country(df: DataFrame) -> DataFrame:
    return peak_times(df, "weekday", ["country"])


def active_customers_by_country_month(df: DataFrame) -> DataFrame:
    """Distinct customers, orders and first-time customers per country and calendar month.

    A customer is new in the month of their earliest row anywhere (any country).  The lines are
    reduced once to distinct (country, month, customer, order) rows, which both counts read; the
    per-customer minimum runs over at most countries x months rows for even the largest account.
    """
    rows = cut_lineage(df.select("country", month_start().alias("month"), "customer_id", "order_id").distinct())
    orders = rows.groupBy("country", "month").agg(F.count_distinct("order_id").alias("transactions"))
    seen = rows.where(F.col("customer_id").isNotNull()).select("customer_id", "country", "month").distinct()
    first = Window.partitionBy("customer_id")
    customers = (
        seen.withColumn("_first", F.min("month").over(first))
        .groupBy("country", "month")
        .agg(F.count(F.lit(1)).alias("customers"),
             F.count(F.when(F.col("month") == F.col("_first"), F.lit(1))).alias("new_customers"))
    )
    return orders.join(customers, on=["country", "month"], how="left").select(
        "country", "month",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.col("transactions").cast("long").alias("transactions"),
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
    )


def repeat_customers_by_country(df: DataFrame) -> DataFrame:
    """Customers with more than one order, per country and calendar year.

    Output: ``country``, ``year``, ``customers`` (distinct non-null customer_id), ``repeat_customers``
    (those with two or more distinct order_id in that country and year) and ``repeat_share``.
    Lines are first reduced to distinct (country, year, customer, order), so a large account is
    one row per order, and the per-customer count is a partial aggregate."""
    orders = (
        df.where(F.col("customer_id").isNotNull())
        .select("country", F.year("datetime").cast("int").alias("year"), "customer_id", "order_id")
        .distinct()
    )
    per_customer = orders.groupBy("country", "year", "customer_id").agg(F.count("order_id").alias("_orders"))
    return (
        per_customer.groupBy("country", "year")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"),
             F.count(F.when(F.col("_orders") >= 2, F.lit(1))).cast("long").alias("repeat_customers"))
        .withColumn("repeat_share", (F.col("repeat_customers") / F.col("customers")).cast("double"))
    )


# --- reference SQL (DuckDB) over a relation named clean_orders holding the clean rows -----------
# Each statement states what a report returns; the tests compare the operators with it.

_REVENUE_SQL = "sum(qty * CAST(price AS DECIMAL(18,4)))"

TOP_CATEGORIES_SQL = f"""
SELECT product_category, CAST({_REVENUE_SQL} AS DOUBLE) AS revenue, CAST(sum(qty) AS BIGINT) AS units,
       CAST(rank() OVER (ORDER BY {_REVENUE_SQL} DESC) AS INTEGER) AS rank
FROM clean_orders WHERE payment_txn_success = 'Y' GROUP BY product_category"""

TOP_CATEGORIES_BY_COUNTRY_SQL = f"""
SELECT country, product_category, CAST({_REVENUE_SQL} AS DOUBLE) AS revenue,
       CAST(sum(qty) AS BIGINT) AS units,
       CAST(rank() OVER (PARTITION BY country ORDER BY {_REVENUE_SQL} DESC) AS INTEGER) AS rank
FROM clean_orders WHERE payment_txn_success = 'Y' GROUP BY country, product_category"""


def _trend_sql(by: str) -> str:
    keys = f"{by}, product_id" if by else "product_id"
    return f"""
WITH m AS (
  SELECT {keys}, CAST(date_trunc('month', datetime) AS DATE) AS month,
         sum(qty) AS units, {_REVENUE_SQL} AS revenue
  FROM clean_orders WHERE payment_txn_success = 'Y' GROUP BY ALL
), span AS (
  SELECT {keys}, min(month) AS f, max(month) AS l FROM m GROUP BY ALL
), grid AS (
  SELECT {keys}, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span
), filled AS (
  SELECT {keys}, month, coalesce(m.units, 0) AS units, coalesce(m.revenue, 0) AS revenue
  FROM grid LEFT JOIN m USING ({keys}, month)
)
SELECT {keys}, month, CAST(units AS BIGINT) AS units, CAST(revenue AS DOUBLE) AS revenue,
       CAST(units - lag(units) OVER w AS BIGINT) AS units_change,
       CAST(revenue - lag(revenue) OVER w AS DOUBLE) AS revenue_change
FROM filled WINDOW w AS (PARTITION BY {keys} ORDER BY month)"""


PRODUCT_MONTHLY_TREND_SQL = _trend_sql("")
PRODUCT_MONTHLY_TREND_BY_COUNTRY_SQL = _trend_sql("country")


def _seasonality_sql(by: str) -> str:
    keys = f"{by}, product_id" if by else "product_id"
    return f"""
WITH q AS (
  SELECT {keys}, CAST(quarter(datetime) AS INTEGER) AS quarter, CAST(sum(qty) AS BIGINT) AS units
  FROM clean_orders WHERE payment_txn_success = 'Y' GROUP BY ALL
)
SELECT {keys}, quarter, units, units / sum(units) OVER (PARTITION BY {keys}) AS share FROM q"""


PRODUCT_SEASONALITY_SQL = _seasonality_sql("")
PRODUCT_SEASONALITY_BY_COUNTRY_SQL = _seasonality_sql("country")


def _traffic_sql(select: str, group: str, partition: str = "") -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    return f"""
SELECT {select}, count(DISTINCT order_id) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(rank() OVER ({over}ORDER BY count(DISTINCT order_id) DESC) AS INTEGER) AS rank
FROM clean_orders GROUP BY {group}"""


TRAFFIC_BY_COUNTRY_SQL = _traffic_sql("country", "country")
TRAFFIC_BY_CITY_SQL = _traffic_sql("country, city", "country, city")
PEAK_HOURS_SQL = _traffic_sql("CAST(hour(datetime) AS INTEGER) AS hour", "1")
PEAK_WEEKDAYS_SQL = _traffic_sql("CAST(isodow(datetime) AS INTEGER) AS weekday", "1")
PEAK_HOURS_BY_COUNTRY_SQL = _traffic_sql("country, CAST(hour(datetime) AS INTEGER) AS hour", "1, 2", "country")
PEAK_WEEKDAYS_BY_COUNTRY_SQL = _traffic_sql("country, CAST(isodow(datetime) AS INTEGER) AS weekday", "1, 2",
                                            "country")

ACTIVE_CUSTOMERS_BY_COUNTRY_MONTH_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', datetime) AS DATE) AS month FROM clean_orders),
f AS (SELECT customer_id, min(month) AS first_month FROM r WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT country, month, count(DISTINCT r.customer_id) AS customers, count(DISTINCT order_id) AS transactions,
       count(DISTINCT CASE WHEN r.month = f.first_month THEN r.customer_id END) AS new_customers
FROM r LEFT JOIN f ON r.customer_id = f.customer_id GROUP BY country, month"""

REPEAT_CUSTOMERS_BY_COUNTRY_SQL = """
WITH o AS (
  SELECT DISTINCT country, CAST(year(datetime) AS INTEGER) AS year, customer_id, order_id
  FROM clean_orders WHERE customer_id IS NOT NULL
), c AS (
  SELECT country, year, customer_id, count(order_id) AS n FROM o GROUP BY ALL
)
SELECT country, year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_share
FROM c GROUP BY country, year"""

PRODUCT_PEAK_MONTH_SQL = """
WITH m AS (
  SELECT product_id, CAST(month(datetime) AS INTEGER) AS month, CAST(sum(qty) AS BIGINT) AS units
  FROM clean_orders WHERE payment_txn_success = 'Y' GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY units DESC, month) AS k,
         CAST(sum(units) OVER (PARTITION BY product_id) AS BIGINT) AS total_units
  FROM m
)
SELECT product_id, month AS peak_month, units AS peak_units, total_units, units / total_units AS peak_share
FROM r WHERE k = 1"""
