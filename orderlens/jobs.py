"""Ready-to-run jobs.  Each takes a ``SparkSession`` and the folder holding the Parquet tables
(``order_lines.parquet``, ``mock_orders.parquet`` ...) and returns a lazy ``DataFrame``.

Jobs whose purpose includes a sink (a clean CSV folder, report tables, quarantine folders) write
it to a new run folder under ``out`` or else ``orderlens.runtime.job_dir``, and return the rows they
wrote.  The newest finished run (``orderlens.runtime.latest_finished``) holds the current output; no
earlier output is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from orderlens.functions.text import normalize_name, recode
from orderlens.operators import (
    analytics, approx, baskets, columns, corrections, customers, faults, forecast, integrity, payments, profiling, quality,
    repair, spec, synth,
)
from orderlens.operators.combine import conform_mock_orders
from orderlens.operators.rules import first_failed_rule, quarantine_rules
from orderlens.plans import cleaning, mock, scoring, star_schema
from orderlens.runtime import cut_lineage, output_dir
from orderlens.schema import ALLOWED_COUNTRIES, ORDER_COLUMNS, ORDER_SCHEMA, SALES_PERIOD_END
from orderlens.sources.csv import export_csv, read_export_csv, write_csv
from orderlens.sources.tables import read_order_lines, read_table

# The tables a full audit counts first.
AUDITED_TABLES = ["order_lines", "mock_orders", "mock_places", "mock_payments",
                  "product_catalog", "geo_cities", "geo_countries", "websites"]

# Version of the folder layout streaming jobs keep their output and progress in.
STREAM_LAYOUT = "layout-2"

# Seed of the repeatable draws the generator and fault-injection jobs make.
SEED = 42

# Values may hold line breaks, so one task reads each CSV file whole; this keeps files near 50 MB.
CSV_FILE_ROWS = 250_000

# Columns whose lowest values the frequency check lists.
PROFILED_COLUMNS = ["product_category", "payment_txn_success", "qty", "price", "datetime"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_order_lines(spark, folder)


def _clean(spark: SparkSession, folder: str, **options) -> DataFrame:
    return cleaning.clean_orders(_raw(spark, folder), **options)


def _clean_for_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows, possibly repeated: for reports made only of distinct counts, whose
    results repeats cannot change, without the full-row deduplication shuffle."""
    return _clean(spark, folder, drop_repeats=False)


# --- cleaning ---------------------------------------------------------------------------------

def clean_orders(spark: SparkSession, folder: str, out: str | None = None,
                 single_file: bool = False) -> DataFrame:
    """Full clean of the raw export; writes the clean rows as a headered CSV folder.

    The clean rows are checkpointed once, then both written and returned, so the pipeline runs
    once however the result is used."""
    clean = cut_lineage(_clean(spark, folder))
    write_csv(clean, output_dir(spark, "clean_orders", folder, out), single_file=single_file)
    return clean


def clean_orders_known_countries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The full clean with the country list on; writes a headered CSV folder."""
    clean = cut_lineage(cleaning.clean_orders_known_countries(_raw(spark, folder)))
    write_csv(clean, output_dir(spark, "clean_orders_known_countries", folder, out))
    return clean


def repair_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The full clean after product data were repaired from the catalogue, so that one bad name no
    longer removes every line of its product."""
    return cleaning.clean_orders(repair.repair_products(_raw(spark, folder), read_table(spark, folder, "product_catalog")))


def repair_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """The full clean after each order's customer, time, place and payment were repaired from its other
    lines, so that one bad cell no longer removes the line or the order."""
    repaired = repair.repair_orders(cleaning.normalise_values(_raw(spark, folder)))
    return cleaning.clean_orders(cut_lineage(repaired))


def trusted_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Order lines fit for analysis: products, orders and countries are repaired, the lines cleaned, and
    those that are still irregular set aside with the ``reason``.

    Writes the lines to the folders ``lines=trusted`` and ``lines=set_aside`` in one pass and returns all
    of them; ``reason`` is null for trusted ones."""
    out = output_dir(spark, "trusted_orders", folder, out)
    table = lambda name: read_table(spark, folder, name)
    catalog = table("product_catalog")
    repaired = repair.repair_orders(cleaning.normalise_values(repair.repair_products(_raw(spark, folder), catalog)))
    named = corrections.correct_spelling(repaired, "country", _known_countries(spark, folder)).withColumn(
        "country", recode("country", {"UNITED KINGDOM": "GREAT BRITAIN"}))
    clean = cleaning.drop_repeats(cleaning.clean_orders(cut_lineage(named), drop_repeats=False))
    checked = quality.first_irregularity(clean, catalog, table("geo_cities"), table("geo_countries"), table("websites"))
    lines = F.when(F.col("reason").isNull(), "trusted").otherwise("set_aside")
    checked.withColumn("lines", lines).write.partitionBy("lines").parquet(out)
    return spark.read.parquet(out).select(*ORDER_COLUMNS, "reason")


def publish_star_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clean orders as the data model behind the dashboards: the tables ``customers``, ``products``,
    ``places`` and ``websites``, and ``orders``, which refers to them by number.  Returns the last."""
    return star_schema.publish(_clean(spark, folder), output_dir(spark, "publish_star_schema", folder, out))


def clean_csv_export(spark: SparkSession, path: str, out: str | None = None,
                     line_breaks: bool = True, compression: str = "gzip") -> DataFrame:
    """The full clean of an export that arrives as a headered CSV file or folder with the columns of
    ``order_lines``.  Quoted commas, quotes and line breaks in values are read as they were written;
    empty text is read as null.  Writes the clean rows as a headered CSV folder, compressed unless
    ``compression`` is ``"none"``.  The export itself may be compressed too.

    With ``line_breaks=False``, for an export without line breaks in values, several tasks share a
    large file."""
    rows = read_export_csv(spark, path, ORDER_SCHEMA, line_breaks=line_breaks)
    clean = cut_lineage(cleaning.clean_orders(cut_lineage(rows)))
    write_csv(clean, output_dir(spark, "clean_csv_export", path, out), compression=compression)
    return clean


# --- sales reports over the clean rows ----------------------------------------------------------

def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_categories(_clean(spark, folder))


def top_categories_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_categories_by_country(_clean(spark, folder))


def category_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which categories sell best in each country, from the raw export with the country list on."""
    clean = cleaning.clean_orders_known_countries(_raw(spark, folder))
    return analytics.top_categories_by_country(clean)


def product_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_monthly_trend(_clean(spark, folder))


def product_monthly_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_monthly_trend_by_country(_clean(spark, folder))


def product_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_seasonality(_clean(spark, folder))


def product_seasonality_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_seasonality_by_country(_clean(spark, folder))


def traffic_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.traffic_by_country(_clean_for_distinct_counts(spark, folder))


def traffic_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.traffic_by_city(_clean_for_distinct_counts(spark, folder))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_hours(_clean_for_distinct_counts(spark, folder))


def peak_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_weekdays(_clean_for_distinct_counts(spark, folder))


def peak_hours_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_hours_by_country(_clean_for_distinct_counts(spark, folder))


def peak_weekdays_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_weekdays_by_country(_clean_for_distinct_counts(spark, folder))


def active_customers_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.active_customers_by_country_month(_clean_for_distinct_counts(spark, folder))


def product_peak_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_peak_month(_clean(spark, folder))


def repeat_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_customers_by_country(_clean(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of those first seen in a month, how many customers order again in each later month."""
    return customers.customer_retention(_clean_for_distinct_counts(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How recently, how often and for how much every customer bought, rated from 1 to 5."""
    return customers.customer_value_scores(_clean(spark, folder))


def basket_size_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and paid revenue per order, mean and median, per country and calendar month."""
    return baskets.basket_sizes(_clean(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than chance."""
    return baskets.products_bought_together(_clean_for_distinct_counts(spark, folder))


def payment_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed orders, their share, the revenue lost and the main reason per website and payment type."""
    return payments.payment_failures(_clean(spark, folder))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's monthly orders per category, and the same for the last recorded year as a test."""
    next_year = int(SALES_PERIOD_END[:4])
    rows = analytics.paid(_clean_for_distinct_counts(spark, folder)).where(
        F.col("datetime") < F.lit(SALES_PERIOD_END).cast("timestamp_ntz"))
    return forecast.forecast_orders(rows, [next_year - 1, next_year], next_year - 1)


def clean_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_until_stable(_raw(spark, folder))


def clean_locations(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_locations(_raw(spark, folder))


def clean_basic(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_basic(_raw(spark, folder))


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed and remaining after each removing stage of the full clean, in one pass."""
    return cleaning.full_clean_funnel(_raw(spark, folder))


def stage_funnel_known_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed and remaining per stage of the clean with the country list on, in one pass."""
    return cleaning.known_countries_funnel(_raw(spark, folder))


def audit_clean_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Integrity clean of the raw export with its audit reports.

    The rows are cleaned once, each tagged with the stage that removes it, and all reports read them.
    A run holds ``funnel`` (rows removed and remaining per stage), ``order_conflicts``,
    ``name_variants_raw`` and ``name_variants_normalised``, ``value_counts`` (Parquet tables) and
    ``clean`` (the surviving rows as headered CSV).  Returns the surviving rows."""
    out = output_dir(spark, "audit_clean_orders", folder, out)
    raw = _raw(spark, folder).withColumn("raw_name", F.col("product_name"))
    tagged = cut_lineage(cleaning.tag_stages(raw, cleaning.integrity_steps()))
    stage = F.coalesce("_stage", F.lit(99))  # the first stage that removes a row
    cleaning.integrity_funnel(tagged).write.parquet(f"{out}/funnel")
    integrity.order_conflicts(tagged).write.parquet(f"{out}/order_conflicts")
    after_orders = tagged.where(stage > 1)
    integrity.conflict_variants(after_orders.select("product_id", F.col("raw_name").alias("product_name")),
                                "product_id", "product_name").write.parquet(f"{out}/name_variants_raw")
    integrity.conflict_variants(after_orders, "product_id", "product_name") \
        .write.parquet(f"{out}/name_variants_normalised")
    profiling.value_counts_lowest(tagged.where(stage > 3), PROFILED_COLUMNS).write.parquet(f"{out}/value_counts")
    clean = tagged.where(F.col("_stage").isNull()).select(*ORDER_COLUMNS)
    export_csv(clean, f"{out}/clean")
    return clean


def quarantine_invalid_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tag each raw line with the first validity rule it breaks (null when valid) and write valid
    and quarantined lines to separate folders (``status=valid`` / ``status=quarantined``) in one
    pass.  Returns the tagged lines as written."""
    out = output_dir(spark, "quarantine_invalid_rows", folder, out)
    tagged = _raw(spark, folder).withColumn("reason", first_failed_rule(quarantine_rules()))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    tagged.withColumn("status", status).write.partitionBy("status").parquet(out)
    return spark.read.parquet(out).select(*ORDER_COLUMNS, "reason")


def export_orders_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the export as lossless headered CSV and read it back with the fixed schema."""
    out = output_dir(spark, "export_orders_csv", folder, out)
    export_csv(_raw(spark, folder), out, file_rows=CSV_FILE_ROWS)
    return read_export_csv(spark, out, ORDER_SCHEMA)


# --- integrity reports over raw lines -----------------------------------------------------------

def order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.order_conflicts(_raw(spark, folder))


def product_conflicts_raw(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.product_conflicts(_raw(spark, folder))


def _normalised_names(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).withColumn("product_name", normalize_name("product_name"))


def product_conflicts_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.product_conflicts(_normalised_names(spark, folder))


def conflict_variants(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.conflict_variants(_raw(spark, folder), "product_id", "product_name")


def conflict_variants_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.conflict_variants(_normalised_names(spark, folder), "product_id", "product_name")


def customer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_name_conflicts(_raw(spark, folder))


def product_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_attribute_conflicts(_raw(spark, folder))


def product_name_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of each product that the full clean removes for having several, in review order."""
    return corrections.product_name_worklist(cleaning.named_lines(_raw(spark, folder)),
                                             read_table(spark, folder, "product_catalog"))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the export decide which others, and how many lines break each such rule."""
    return columns.column_dependencies(_raw(spark, folder))


def _known_countries(spark: SparkSession, folder: str) -> DataFrame:
    listed = read_table(spark, folder, "geo_countries").select(F.upper("country_name").alias("country"))
    return listed.unionByName(spark.createDataFrame([(c,) for c in ALLOWED_COUNTRIES], "country string"))


def country_spelling_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown countries of the cleaned places, rarest first, each with the known one it may mean."""
    return corrections.spelling_fixes(cleaning.clean_locations(_raw(spark, folder)), "country", _known_countries(spark, folder))


# --- profiling ------------------------------------------------------------------------------

def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.row_counts({name: read_table(spark, folder, name) for name in AUDITED_TABLES})


def value_counts_lowest(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_counts_lowest(_raw(spark, folder), PROFILED_COLUMNS)


def rare_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.rare_values(cleaning.clean_basic(_raw(spark, folder)), ["qty", "product_id"])


def summarize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.summarize(cleaning.clean_basic(_raw(spark, folder)), ["qty", "price"])


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distinct_values(cleaning.clean_locations(_raw(spark, folder)), "country")


def distinct_websites(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distinct_websites(_raw(spark, folder))


def cities_by_country(spark: SparkSession, folder: str) -> DataFrame:
    places = cleaning.clean_locations(_raw(spark, folder))
    return profiling.distinct_values_by(places.where(F.col("country").isin(ALLOWED_COUNTRIES)), "country", "city")


def placeholder_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.placeholder_profile(_raw(spark, folder))


# --- checks against the reference dimensions -------------------------------------------------------

def orphan_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_product_ids(_raw(spark, folder), read_table(spark, folder, "product_catalog"))


def price_catalog_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_catalog_mismatch(_raw(spark, folder), read_table(spark, folder, "product_catalog"))


def city_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_country_mismatch(cleaning.clean_locations(_raw(spark, folder)),
                                         read_table(spark, folder, "geo_cities"),
                                         read_table(spark, folder, "geo_countries"))


def unknown_websites(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_websites(cleaning.clean_locations(_raw(spark, folder)),
                                    read_table(spark, folder, "websites"))


def future_dated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.future_dated_lines(_raw(spark, folder))


def quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quantity_outliers(_raw(spark, folder))


# --- approximate summaries of the clean rows ------------------------------------------------------

def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_by(_clean_for_distinct_counts(spark, folder), ["country"], "customer_id",
                                     "customers")


def approx_qty_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_quantiles_by(_clean(spark, folder), ["product_category"], "qty",
                                      [0.5, 0.9, 0.99], ["qty_p50", "qty_p90", "qty_p99"])


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitters(_clean(spark, folder), "product_id", 0.01, "lines")


# --- mock data --------------------------------------------------------------------------------------

def _fragments(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, folder, "mock_orders"), read_table(spark, folder, "mock_places"),
            read_table(spark, folder, "mock_payments"))


def merge_mock_fragments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The three mock fragments side by side by line position, written as a headered CSV folder
    (parts written in parallel and in line order, no index column).  Returns the merged rows."""
    merged = cut_lineage(mock.merge_fragments(*_fragments(spark, folder)))
    # Range-partitioned and sorted, so the part files taken in name order hold the lines in order.
    in_order = merged.repartitionByRange("line_no").sortWithinPartitions("line_no")
    write_csv(in_order, output_dir(spark, "merge_mock_fragments", folder, out))
    return merged


def conform_mock_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merged mock rows in the 16-column export shape."""
    return conform_mock_orders(mock.merge_fragments(*_fragments(spark, folder)))


def clean_mock_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The full clean of the conformed mock rows, written as a headered CSV folder."""
    rows = conform_mock_orders(mock.merge_fragments(*_fragments(spark, folder)))
    clean = cut_lineage(cleaning.clean_orders(rows))
    write_csv(clean, output_dir(spark, "clean_mock_orders", folder, out))
    return clean


def score_mock_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """How many mock lines carry each kind of planted fault, and how many of them the clean keeps."""
    return scoring.score_cleaning(conform_mock_orders_job(spark, folder), read_table(spark, folder, "geo_cities"),
                                  read_table(spark, folder, "geo_countries"))


def nullify_na_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The payment fragment with standard missing-value words in text cells turned into nulls."""
    from orderlens.sources.csv import nullify_text

    return nullify_text(read_table(spark, folder, "mock_payments"))


def restrict_geography(spark: SparkSession, folder: str) -> DataFrame:
    return synth.restrict_geography(read_table(spark, folder, "geo_cities"), read_table(spark, folder, "geo_countries"))


def sample_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Each mock order line with a uniformly drawn city of the mock geography."""
    lines = read_table(spark, folder, "mock_orders").select("line_no")
    geo = restrict_geography(spark, folder).select("city_id", "city_name", "country_name")
    out = synth.sample_dimension(lines, geo, SEED, "line_no", ["city_id"], tag="city")
    return out.select("line_no", "city_id", "city_name", "country_name")


def _mock_size(spark: SparkSession, folder: str) -> int:
    """Generated tables are as long as the mock order fragment of the folder."""
    return read_table(spark, folder, "mock_orders").count()


def synth_products(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """A mock product table with the catalogue's categories."""
    return synth.synth_products(spark, n, read_table(spark, folder, "product_catalog"), SEED)


def synth_websites(spark: SparkSession, folder: str) -> DataFrame:
    """A shop host name for each supplier."""
    return synth.synth_websites(read_table(spark, folder, "supplier"), "s_suppkey", "s_name", SEED)


def synth_orders(spark: SparkSession, folder: str) -> DataFrame:
    return synth.synth_orders(spark, _mock_size(spark, folder), read_table(spark, folder, "product_catalog"), SEED)


def synth_places(spark: SparkSession, folder: str) -> DataFrame:
    return synth.synth_places(spark, _mock_size(spark, folder), restrict_geography(spark, folder), SEED)


def synth_payments(spark: SparkSession, folder: str) -> DataFrame:
    return synth.synth_payments(spark, _mock_size(spark, folder), read_table(spark, folder, "websites"), SEED)


def generate_mock_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """A full 16-column mock order table as long as the folder's mock fragments, drawn from its
    catalogue, geography and website pool, with under 5% rogue rows."""
    return mock.synth_dataset(spark, _mock_size(spark, folder), read_table(spark, folder, "product_catalog"),
                              read_table(spark, folder, "geo_cities"), read_table(spark, folder, "geo_countries"),
                              read_table(spark, folder, "websites"), SEED)


def synth_from_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The order table's declarative specification, generated as long as the folder's export."""
    return spec.synth_from_spec(spark, spec.ORDER_SPEC, _raw(spark, folder).count(), SEED)


# --- fault injection ------------------------------------------------------------------------------

def corrupt_cells(spark: SparkSession, folder: str) -> DataFrame:
    return faults.corrupt_order_cells(read_table(spark, folder, "mock_orders"), 0.02, SEED)


def corrupt_places(spark: SparkSession, folder: str) -> DataFrame:
    return faults.corrupt_places(read_table(spark, folder, "mock_places"),
                                 read_table(spark, folder, "geo_countries"), 0.01, SEED)


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_duplicates(_raw(spark, folder), 0.01, SEED)


def inject_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_outliers(_raw(spark, folder), 0.005, 100, SEED)


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    return faults.shuffle_rows(_raw(spark, folder), SEED)


# --- streaming ------------------------------------------------------------------------------------

def _run_stream(spark: SparkSession, folder: str, job: str, build, complete: bool, stateful: bool,
                schema) -> DataFrame:
    """Run a streaming job over the order files of ``folder`` until all arrived files are
    processed, then return its output.  Progress lives in ``<output>/checkpoint``, so calling
    the job again resumes and adds only files that arrived since."""
    from orderlens.streaming import orders as streams

    from orderlens.runtime import job_dir

    # Output and progress of this layout live under a versioned folder, so state left by an
    # older layout is never resumed into (and never deleted).
    base = f"{job_dir(spark, job, folder)}/{STREAM_LAYOUT}"
    if stateful:
        streams.use_rocksdb_state(spark)
    df = build(streams.order_stream(spark, f"{folder}/order_lines*.parquet"))
    if complete:
        streams.run_complete(df, f"{base}/data", f"{base}/checkpoint").awaitTermination()
        return spark.read.schema(schema).parquet(streams.latest_result(spark, f"{base}/data"))
    streams.run_append(df, f"{base}/data", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(schema).parquet(f"{base}/data")


def stream_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming import orders as streams

    return _run_stream(spark, folder, "stream_clean_rows", streams.clean_rows, False, False, ORDER_SCHEMA)


def stream_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming import orders as streams

    return _run_stream(spark, folder, "stream_dedup_lines", streams.dedup_lines, False, True, ORDER_SCHEMA)


def stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming import orders as streams

    return _run_stream(spark, folder, "stream_hourly_orders", streams.hourly_orders, True, True,
                       "hour_start timestamp_ntz, orders bigint")


def stream_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming import orders as streams

    return _run_stream(spark, folder, "stream_category_revenue",
                       lambda s: streams.category_revenue(streams.clean_rows(s)), True, True,
                       "product_category string, revenue double, units bigint")


def refresh_sales_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the export once and write the twelve sales report tables; returns one row per table."""
    from orderlens.plans.reports import refresh_sales_reports as refresh

    return refresh(spark, _raw(spark, folder), output_dir(spark, "refresh_sales_reports", folder, out))
