"""Refreshing the sales report tables behind the dashboards.

The export is cleaned once and checkpointed; every report then reads the clean rows from the
checkpoint instead of cleaning again, and is written as its own Parquet table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import analytics
from orderlens.plans.cleaning import clean_orders
from orderlens.runtime import cut_lineage

# The twelve report tables and the operator behind each.
SALES_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_categories": analytics.top_categories,
    "top_categories_by_country": analytics.top_categories_by_country,
    "product_monthly_trend": analytics.product_monthly_trend,
    "product_monthly_trend_by_country": analytics.product_monthly_trend_by_country,
    "product_seasonality": analytics.product_seasonality,
    "product_seasonality_by_country": analytics.product_seasonality_by_country,
    "traffic_by_country": analytics.traffic_by_country,
    "traffic_by_city": analytics.traffic_by_city,
    "peak_hours": analytics.peak_hours,
    "peak_weekdays": analytics.peak_weekdays,
    "peak_hours_by_country": analytics.peak_hours_by_country,
    "peak_weekdays_by_country": analytics.peak_weekdays_by_country,
}


def refresh_sales_reports(spark: SparkSession, raw: DataFrame, out: str,
                          materialize: bool = True) -> DataFrame:
    """Clean ``raw`` once, write each report to ``<out>/<report>`` (``out`` must be a new
    folder) and return one row per report: ``report``, ``path``, ``rows``.  ``materialize`` as in
    ``clean_orders``."""
    clean = cut_lineage(clean_orders(raw, materialize=materialize))
    summary = []
    for name, build in SALES_REPORTS.items():
        path = f"{out}/{name}"
        build(clean).write.parquet(path)
        summary.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(summary, "report string, path string, rows bigint")
