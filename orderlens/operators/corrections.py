"""Work lists for people who mend the data: misspelt values and conflicting names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.values import format_id
from orderlens.operators.combine import positions
from orderlens.operators.integrity import conflict_variants


def _nearest(value: Column, known: Column) -> Column:
    """The known word that takes the fewest edits (``distance``), of equally near ones the first."""
    return F.array_min(F.transform(known, lambda k: F.struct(F.levenshtein(value, k).alias("distance"), k.alias("word"))))


def correct_spelling(df: DataFrame, column: str, known: DataFrame, most_edits: int = 2) -> DataFrame:
    """Replace every value of ``column`` that is not one of ``known`` by the suggestion that
    ``spelling_fixes`` lists for it, if there is one."""
    words = known.agg(F.array_sort(F.collect_set(known.columns[0]))).scalar()
    near = _nearest(F.col(column), F.col("_known"))
    meant = F.when(~F.array_contains("_known", F.col(column)), F.when(near["distance"] <= most_edits, near["word"]))
    return df.withColumn("_known", words).withColumn(column, F.coalesce(meant, column)).select(*df.columns)


def spelling_fixes(df: DataFrame, column: str, known: DataFrame, most_edits: int = 2) -> DataFrame:
    """Every value of ``column`` that is not one of ``known`` (one short text column), rarest first,
    with the known value nearest to it.

    ``distance`` is the number of characters to insert, delete or replace.  A suggestion needs
    ``most_edits`` at most; of equally near ones it is the first by code point.  The known values form
    one array inside the row expression, so no join compares every value with every other."""
    words = known.agg(F.array_sort(F.collect_set(known.columns[0]))).scalar()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("lines"))
    found = counts.withColumn("_known", words).where(~F.array_contains("_known", F.col(column))).withColumn(
        "_near", _nearest(F.col(column), F.col("_known")))
    listed = positions(found.select(column, "lines", "_near"), [F.col("lines"), F.col(column)])
    return listed.select("position", column, "lines", F.col("_near.distance").alias("distance"),
                         F.when(F.col("_near.distance") <= most_edits, F.col("_near.word")).alias("suggestion"))


def product_name_worklist(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every name of each product that has several, numbered in review order: products and then
    line counts descending, names ascending.  ``in_catalogue`` marks the catalogue's own name."""
    variants = conflict_variants(df, "product_id", "product_name")
    own = catalog.select(format_id("product_id", "pid_").alias("product_id"), "product_name", F.lit(True).alias("_own")).distinct()
    marked = variants.join(own, ["product_id", "product_name"], "left")
    order = [F.col("product_id").desc(), F.col("lines").desc(), F.col("product_name")]
    return positions(marked, order).select(
        "position", "product_id", "product_name", "lines", F.coalesce("_own", F.lit(False)).alias("in_catalogue"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------------

# Over clean_locations and geo_countries.
COUNTRY_SPELLING_FIXES_SQL = """
WITH k AS (
  SELECT upper(country_name) AS word FROM geo_countries
  UNION SELECT unnest(['CANADA', 'FRANCE', 'GERMANY', 'GREAT BRITAIN', 'MEXICO', 'UNITED STATES'])
), v AS (
  SELECT country, count(*) AS lines FROM clean_locations WHERE country NOT IN (SELECT word FROM k) GROUP BY 1
), d AS (
  SELECT country, lines, CAST(levenshtein(country, word) AS INTEGER) AS distance, word FROM v CROSS JOIN k
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY levenshtein(country, word), word) = 1
)
SELECT row_number() OVER (ORDER BY lines, country) AS position, country, lines, distance,
       CASE WHEN distance <= 2 THEN word END AS suggestion FROM d"""

# Over geo_countries and repaired_lines.  United Kingdom is then written as the clean data write it.
CORRECT_COUNTRIES_SQL = """
WITH k AS (
  SELECT upper(country_name) AS word FROM geo_countries
  UNION SELECT unnest(['CANADA', 'FRANCE', 'GERMANY', 'GREAT BRITAIN', 'MEXICO', 'UNITED STATES'])
), v AS (
  SELECT DISTINCT country FROM repaired_lines WHERE country NOT IN (SELECT word FROM k WHERE word IS NOT NULL)
), d AS (
  SELECT country, word FROM v JOIN k ON levenshtein(country, word) <= 2
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY levenshtein(country, word), word) = 1
)
SELECT r.* REPLACE (CASE coalesce(word, r.country) WHEN 'UNITED KINGDOM' THEN 'GREAT BRITAIN'
                    ELSE coalesce(word, r.country) END AS country)
FROM repaired_lines r LEFT JOIN d ON d.country = r.country"""

# Over product_catalog and named_lines, the lines that the clean checks for conflicting names.
PRODUCT_NAME_WORKLIST_SQL = """
WITH v AS (
  SELECT product_id, product_name, count(*) AS lines FROM named_lines WHERE product_id IS NOT NULL GROUP BY product_id, product_name
  QUALIFY count(*) OVER (PARTITION BY product_id) >= 2
)
SELECT row_number() OVER (ORDER BY product_id DESC, lines DESC, product_name) AS position, product_id, product_name, lines,
       EXISTS (SELECT 1 FROM product_catalog p WHERE 'pid_' || p.product_id = v.product_id AND p.product_name = v.product_name)
         AS in_catalogue
FROM v"""
