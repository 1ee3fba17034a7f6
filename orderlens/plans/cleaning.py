"""Cleaning pipelines as ordered lists of steps.

A pipeline is data, not code: a list of ``Step`` objects of four kinds.

* ``map``      - replace columns with expressions (per row, no shuffle)
* ``filter``   - keep rows for which a predicate holds (null counts as broken)
* ``dedup``    - keep one copy of rows equal in every column
* ``conflict`` - drop every row of a key that carries two or more distinct non-null values

``apply_steps`` runs a pipeline as ordinary DataFrame operations.  ``tag_stages`` runs the
same pipeline in one pass without dropping anything: each row is tagged with the first stage
that removes it, deduplication carries a copy count, and rows already removed are masked out of
later conflict tests.  The stage funnel and the quarantine reports come from the tagged rows, so
an audit costs one scan of the input instead of one per stage.

The order of steps changes the result (a conflict found before the validity gate removes rows
the gate would have kept), so every pipeline keeps the order listed here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import collapse_whitespace, normalize_name, recode, strip_tabs, upper_trim
from orderlens.operators.rules import PLACE_COLUMNS, all_present, allowed, complete_line, gate_rules, holds, passes
from orderlens.runtime import cut_lineage
from orderlens.schema import ALLOWED_COUNTRIES, ORDER_COLUMNS


@dataclass(frozen=True)
class Step:
    kind: str
    name: str
    columns: dict[str, Column] = field(default_factory=dict)
    keep: Column | None = None
    key: str | None = None
    value: str | None = None


def map_step(name: str, **columns: Column) -> Step:
    return Step("map", name, columns=columns)


def filter_step(name: str, keep: Column) -> Step:
    return Step("filter", name, keep=keep)


def dedup_step(name: str = "duplicate") -> Step:
    return Step("dedup", name)


def conflict_step(name: str, key: str, value: str) -> Step:
    return Step("conflict", name, key=key, value=value)


# --- the steps of the full clean, numbered as in the cleaning specification -------------------

def place_steps(countries: Sequence[str] | None = None) -> list[Step]:
    """Steps 1-4: normalise country and city, drop rows missing a place, collapse city
    whitespace, clean the website.  With ``countries``, rows whose country is not one of them
    are dropped right after the city is cleaned."""
    steps = [
        map_step("normalise_places", country=upper_trim("country"), city=upper_trim("city")),
        filter_step("missing_place", all_present(PLACE_COLUMNS)),
        map_step("collapse_city", city=collapse_whitespace("city")),
    ]
    if countries is not None:
        steps.append(filter_step("unknown_country", allowed("country", countries)))
    steps.append(map_step("clean_website", ecommerce_website_name=strip_tabs("ecommerce_website_name")))
    return steps


def completeness_steps() -> list[Step]:
    """Step 5: an order time, a product ID and a positive quantity."""
    return [filter_step("incomplete_line", complete_line())]


def integrity_steps() -> list[Step]:
    """Steps 7-11: order conflicts, product names and their conflicts, flag recoding, gate."""
    return [
        conflict_step("order_conflict", "order_id", "payment_txn_id"),
        map_step("normalise_name", product_name=normalize_name("product_name")),
        filter_step("blank_product_name", F.col("product_name").isNotNull()),
        conflict_step("product_conflict", "product_id", "product_name"),
        map_step("recode_flag", payment_txn_success=recode("payment_txn_success", {"F": "N"})),
        filter_step("invalid", passes(gate_rules())),
    ]


def full_clean_steps(countries: Sequence[str] | None = None, drop_repeats: bool = True) -> list[Step]:
    """Steps 1-11 of the full clean; ``drop_repeats=False`` leaves out step 6 (see
    ``clean_orders``)."""
    repeats = [dedup_step("duplicate")] if drop_repeats else []
    return place_steps(countries) + completeness_steps() + repeats + integrity_steps()


def row_wise_steps() -> list[Step]:
    """The steps of the full clean that judge each row alone (1-5, 8, 10, 11): no
    deduplication and no conflict checks, so they can run on a stream."""
    return place_steps() + completeness_steps() + [
        s for s in integrity_steps() if s.kind in ("map", "filter")
    ]


# --- interpreters ------------------------------------------------------------------------------

def drop_repeats(df: DataFrame) -> DataFrame:
    """One copy of rows equal in every column.

    The lines of an order stay together on the way, where they compress well and later counts of orders
    and customers combine them.  The time spreads lines that share a placeholder for their order."""
    together = [c for c in ("order_id", "datetime") if c in df.columns]
    return (df.repartition(*together) if together else df).dropDuplicates()


def apply_steps(df: DataFrame, steps: Sequence[Step], materialize: bool = True) -> DataFrame:
    """Run a pipeline with ordinary DataFrame operations; columns keep their order.

    With ``materialize``, each conflict set (one row per conflicting key) is written once to the
    checkpoint folder before it is used.  A later conflict step then reads the earlier set instead
    of deriving it again.  Adaptive execution broadcasts a set that turns out small and splits the
    skewed keys of a larger one.  Repeated rows cannot make a conflict, so the sets are found without
    removing them first.
    """
    columns = df.columns
    repeated = df  # the same rows before deduplication
    for step in steps:
        if step.kind == "map":
            df, repeated = (x.withColumns(step.columns) for x in (df, repeated))
        elif step.kind == "filter":
            df, repeated = (x.where(holds(step.keep)) for x in (df, repeated))
        elif step.kind == "dedup":
            df = drop_repeats(df)
        elif step.kind == "conflict":
            bad = (
                repeated.where(F.col(step.key).isNotNull() & F.col(step.value).isNotNull())
                .groupBy(step.key)
                .agg(F.count_distinct(step.value).alias("_values"))
                .where(F.col("_values") >= 2)
                .select(step.key)
            )
            if materialize:
                bad = cut_lineage(bad)
            df, repeated = (x.join(bad, on=step.key, how="left_anti").select(*columns) for x in (df, repeated))
        else:
            raise ValueError(f"unknown step kind {step.kind!r}")
    return df


def removing_steps(steps: Sequence[Step]) -> list[Step]:
    return [s for s in steps if s.kind != "map"]


def tag_stages(df: DataFrame, steps: Sequence[Step], materialize: bool = True, sums: Sequence[str] = ()) -> DataFrame:
    """Run a pipeline without removing rows.

    Output: the data columns (with every ``map`` applied) plus ``_stage`` (the 1-based number of
    the first removing step that drops the row, null for survivors), ``_n`` (how many input rows
    the output row stands for) and ``_dups`` (copies merged into it by deduplication).

    With ``materialize`` the deduplicated rows are written once and each conflict set is written
    and counted before use, so the conflict branches read those tables instead of deriving the
    deduplication again.

    ``sums`` names number columns that are no part of the rows: rows merged into one add them up, so
    each input row can be followed through the deduplication.
    """
    columns = [c for c in df.columns if c not in sums]
    if sum(1 for s in steps if s.kind == "dedup") > 1:
        raise ValueError("a tagged pipeline supports one deduplication step")
    x = df.withColumns({
        "_stage": F.lit(None).cast("int"),
        "_n": F.lit(1).cast("long"),
        "_dups": F.lit(0).cast("long"),
    })
    live = F.col("_stage").isNull()
    stage = 0
    for step in steps:
        if step.kind == "map":
            x = x.withColumns(step.columns)
            continue
        stage += 1
        if step.kind == "filter":
            x = x.withColumn("_stage", F.when(live & ~holds(step.keep), F.lit(stage)).otherwise(F.col("_stage")))
        elif step.kind == "dedup":
            x = x.groupBy(*columns, "_stage").agg(
                F.sum("_n").alias("_n"), F.sum("_dups").alias("_dups"), *[F.sum(c).alias(c) for c in sums])
            x = x.withColumns({
                "_dups": F.when(live, F.col("_dups") + F.col("_n") - 1).otherwise(F.col("_dups")),
                "_n": F.when(live, F.lit(1).cast("long")).otherwise(F.col("_n")),
            })
            if materialize:
                x = cut_lineage(x)
        elif step.kind == "conflict":
            bad = (
                x.where(live & F.col(step.key).isNotNull() & F.col(step.value).isNotNull())
                .groupBy(step.key)
                .agg(F.count_distinct(step.value).alias("_values"))
                .where(F.col("_values") >= 2)
                .select(step.key, F.lit(True).alias("_bad"))
            )
            if materialize:
                bad = cut_lineage(bad)
            x = (
                x.join(bad, on=step.key, how="left")
                .withColumn("_stage", F.when(live & F.coalesce(F.col("_bad"), F.lit(False)), F.lit(stage))
                            .otherwise(F.col("_stage")))
                .drop("_bad")
            )
        else:
            raise ValueError(f"unknown step kind {step.kind!r}")
    return x.select(*columns, *sums, "_stage", "_n", "_dups")


def stage_funnel(df: DataFrame, steps: Sequence[Step], materialize: bool = True) -> DataFrame:
    """Rows removed and remaining after each removing step, computed in one pass over the input.

    Output: ``stage`` (0 = input), ``stage_name``, ``removed``, ``remaining``.  Each stage sees
    only rows that survived the stages before it.  ``materialize`` as in ``clean_orders``.
    """
    return count_stages(tag_stages(df, steps, materialize), steps)


def count_stages(tagged: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """The stage funnel of rows that ``tag_stages`` has tagged."""
    stages = removing_steps(steps)
    sums = [F.sum(F.when(F.col("_stage") == i, F.col("_n")).otherwise(F.lit(0))).alias(f"r{i}")
            for i in range(1, len(stages) + 1)]
    totals = tagged.agg(*sums, F.sum("_n").alias("kept_or_tagged"), F.sum("_dups").alias("dups"))
    dedup_stage = next((i for i, s in enumerate(stages, 1) if s.kind == "dedup"), None)

    def removed(i: int) -> Column:
        r = F.coalesce(F.col(f"r{i}"), F.lit(0))
        return r + F.coalesce(F.col("dups"), F.lit(0)) if i == dedup_stage else r

    total_in = F.coalesce(F.col("kept_or_tagged"), F.lit(0)) + F.coalesce(F.col("dups"), F.lit(0))
    rows = [F.struct(F.lit(0).alias("stage"), F.lit("input").alias("stage_name"),
                     F.lit(0).cast("long").alias("removed"), total_in.cast("long").alias("remaining"))]
    gone = F.lit(0).cast("long")
    for i, s in enumerate(stages, 1):
        gone = gone + removed(i)
        rows.append(F.struct(F.lit(i).alias("stage"), F.lit(s.name).alias("stage_name"),
                             removed(i).cast("long").alias("removed"),
                             (total_in - gone).cast("long").alias("remaining")))
    return totals.select(F.inline(F.array(*rows)))


# --- the named pipelines -----------------------------------------------------------------------

def clean_orders(df: DataFrame, countries: Sequence[str] | None = None, materialize: bool = True,
                 drop_repeats: bool = True) -> DataFrame:
    """Full clean of the order export (steps 1-11); with ``countries`` the country list is on.
    Repeated rows can remain, because names and flags are normalised after deduplication.

    Each conflict set is written once before it is used (see ``apply_steps``), so later steps and
    the main plan read it instead of scanning and normalising the line table again.
    ``materialize=False`` keeps the plan lazy.
    """
    steps = full_clean_steps(countries, drop_repeats)
    return apply_steps(df, steps, materialize).select(*ORDER_COLUMNS)


def normalise_values(df: DataFrame) -> DataFrame:
    """Places, websites and payment flags as the full clean writes them; no row is dropped."""
    return apply_steps(df, [s for s in full_clean_steps() if s.kind == "map" and s.name != "normalise_name"])


def named_lines(df: DataFrame) -> DataFrame:
    """The lines that the full clean checks for products with several names: its steps up to there,
    with normalised names."""
    steps = full_clean_steps()
    return apply_steps(df, steps[:[s.name for s in steps].index("product_conflict")]).select(*ORDER_COLUMNS)


def clean_orders_known_countries(df: DataFrame, materialize: bool = True) -> DataFrame:
    """The full clean with the country list on: misspelt or unlisted countries are removed
    before the conflict checks, so they no longer take part in them."""
    return clean_orders(df, countries=ALLOWED_COUNTRIES, materialize=materialize)


def clean_integrity(df: DataFrame, materialize: bool = True) -> DataFrame:
    """Integrity clean of raw rows (steps 7-11): no place cleaning, completeness filter or
    deduplication."""
    return apply_steps(df, integrity_steps(), materialize).select(*ORDER_COLUMNS)


def integrity_funnel(tagged: DataFrame) -> DataFrame:
    """Rows removed and remaining after each of the integrity clean's three stages.  Lines without a
    product name go with those of products that have several."""
    counts = count_stages(tagged, integrity_steps())
    name = recode("stage_name", {"blank_product_name": "product_conflict"})
    return counts.groupBy(F.when(F.col("stage") > 2, F.col("stage") - 1).otherwise(F.col("stage")).alias("stage"),
                          name.alias("stage_name")).agg(F.sum("removed").alias("removed"), F.min("remaining").alias("remaining"))


def clean_locations(df: DataFrame) -> DataFrame:
    """Place and website cleaning (steps 1-4); all other columns pass unchanged."""
    return apply_steps(df, place_steps()).select(*ORDER_COLUMNS)


def clean_basic(df: DataFrame) -> DataFrame:
    """Complete lines with a positive quantity, then exact repeats removed; no value changes."""
    return apply_steps(df, completeness_steps() + [dedup_step()]).select(*ORDER_COLUMNS)


def clean_row_wise(df: DataFrame) -> DataFrame:
    """The per-row part of the full clean (steps 1-5, 8, 10, 11)."""
    return apply_steps(df, row_wise_steps(), materialize=False).select(*ORDER_COLUMNS)


def full_clean_funnel(df: DataFrame, materialize: bool = True) -> DataFrame:
    """Stage funnel of the full clean: input, missing_place, incomplete_line, duplicate,
    order_conflict, blank_product_name, product_conflict, invalid."""
    return stage_funnel(df, full_clean_steps(), materialize)


def known_countries_funnel(df: DataFrame, materialize: bool = True) -> DataFrame:
    """Stage funnel of the full clean with the country list on; ``unknown_country`` is stage 2."""
    return stage_funnel(df, full_clean_steps(ALLOWED_COUNTRIES), materialize)


def clean_until_stable(df: DataFrame) -> DataFrame:
    """Repeat the full clean on its own output until a pass returns exactly its input rows.

    One pass can leave repeated rows, because product names and flags are normalised after
    deduplication.  Each pass therefore drops repeats at its end, and the next has none to drop.
    Each pass is checkpointed, so lineage stays short however many passes run.

    A further pass that changes something removes rows or rewrites values.  Rewriting only ever shortens,
    recodes or upper-cases a value, so no other row can take a rewritten one's place: the pass is compared
    row by row, without writing or sorting its output.
    """
    steps = full_clean_steps(drop_repeats=False)
    current = cut_lineage(drop_repeats(clean_orders(df, drop_repeats=False)))
    while True:
        kept = [f"_{c}" for c in ORDER_COLUMNS]
        given = current.select(*ORDER_COLUMNS, *[F.col(c).alias(k) for c, k in zip(ORDER_COLUMNS, kept)])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(ORDER_COLUMNS, kept)])
        if apply_steps(given, steps).where(same).count() == current.count():
            return current
        current = cut_lineage(drop_repeats(clean_orders(current, drop_repeats=False)))


# --- reference SQL (DuckDB) over a view named order_lines ---------------------------------------
# Each statement states what a pipeline returns; the tests compare the Spark pipelines with it.

ORDER_COLUMNS_SQL = ", ".join(ORDER_COLUMNS)

# Product-name normalisation of step 8 as a DuckDB expression over a column named product_name.
NORMALIZE_NAME_SQL = """CASE WHEN nn = '' OR lower(nn) = 'null' THEN NULL ELSE nn END"""
_NAME_STEPS_SQL = """trim(regexp_replace(regexp_replace(product_name, '[\\t\\n\\r]+', ' ', 'g'),
                   '[ \\t\\n\\x0B\\f\\r]{2,}', ' ', 'g'), ' ')"""


def normalize_name_sql(relation: str) -> str:
    """``relation`` with product_name normalised as in step 8 (no rows dropped)."""
    return (f"SELECT * EXCLUDE (nn) REPLACE ({NORMALIZE_NAME_SQL} AS product_name) "
            f"FROM (SELECT *, {_NAME_STEPS_SQL} AS nn FROM {relation})")


def _place_ctes(country_filter: bool) -> str:
    keep_country = (
        "WHERE country IN ('CANADA', 'FRANCE', 'GERMANY', 'GREAT BRITAIN', 'MEXICO', 'UNITED STATES')"
        if country_filter else ""
    )
    return f"""
s1 AS (
  SELECT * REPLACE (upper(trim(country, ' ')) AS country, upper(trim(city, ' ')) AS city)
  FROM order_lines
), s2 AS (
  SELECT * FROM s1
  WHERE country IS NOT NULL AND city IS NOT NULL AND ecommerce_website_name IS NOT NULL
), s3 AS (
  SELECT * REPLACE (trim(regexp_replace(city, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS city) FROM s2
), s3c AS (
  SELECT * FROM s3 {keep_country}
), s4 AS (
  SELECT * REPLACE (
    trim(regexp_replace(ecommerce_website_name, '\\\\t|\\t', '', 'g'), ' ') AS ecommerce_website_name)
  FROM s3c
)"""


def _integrity_ctes(source: str) -> str:
    return f"""
oc AS (
  SELECT order_id FROM {source} WHERE order_id IS NOT NULL AND payment_txn_id IS NOT NULL
  GROUP BY order_id HAVING count(DISTINCT payment_txn_id) >= 2
), s7 AS (
  SELECT * FROM {source} WHERE NOT EXISTS (SELECT 1 FROM oc WHERE oc.order_id = {source}.order_id)
), s8a AS (
  {normalize_name_sql("s7")}
), s8 AS (
  SELECT * FROM s8a WHERE product_name IS NOT NULL
), pc AS (
  SELECT product_id FROM s8 WHERE product_id IS NOT NULL
  GROUP BY product_id HAVING count(DISTINCT product_name) >= 2
), s9 AS (
  SELECT * FROM s8 WHERE NOT EXISTS (SELECT 1 FROM pc WHERE pc.product_id = s8.product_id)
), s10 AS (
  SELECT * REPLACE (CASE WHEN payment_txn_success = 'F' THEN 'N' ELSE payment_txn_success END
                    AS payment_txn_success)
  FROM s9
), s11 AS (
  SELECT {ORDER_COLUMNS_SQL} FROM s10
  WHERE regexp_full_match(order_id, 'oid_[1-9][0-9]*')
    AND regexp_full_match(product_id, 'pid_[1-9][0-9]*')
    AND product_category IS NOT NULL AND qty > 0 AND price > 0 AND datetime IS NOT NULL
    AND payment_txn_success IN ('Y', 'N')
)"""


def _full_clean_ctes(country_filter: bool) -> str:
    return "WITH " + _place_ctes(country_filter) + """, s5 AS (
  SELECT * FROM s4 WHERE datetime IS NOT NULL AND product_id IS NOT NULL AND qty > 0
), s6 AS (
  SELECT DISTINCT * FROM s5
),""" + _integrity_ctes("s6")


CLEAN_ORDERS_CTES = _full_clean_ctes(False)
CLEAN_ORDERS_SQL = CLEAN_ORDERS_CTES + "\nSELECT * FROM s11"
CLEAN_ORDERS_KNOWN_COUNTRIES_SQL = _full_clean_ctes(True) + "\nSELECT * FROM s11"
NORMALISE_VALUES_SQL = """
SELECT * REPLACE (
  upper(trim(country, ' ')) AS country,
  trim(regexp_replace(upper(trim(city, ' ')), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS city,
  trim(regexp_replace(ecommerce_website_name, '\\\\t|\\t', '', 'g'), ' ') AS ecommerce_website_name,
  CASE WHEN payment_txn_success = 'F' THEN 'N' ELSE payment_txn_success END AS payment_txn_success)
FROM order_lines"""
NAMED_LINES_SQL = _full_clean_ctes(False) + "\nSELECT * FROM s8"
CLEAN_LOCATIONS_SQL = "WITH " + _place_ctes(False) + f"\nSELECT {ORDER_COLUMNS_SQL} FROM s4"
CLEAN_BASIC_SQL = f"""SELECT DISTINCT {ORDER_COLUMNS_SQL} FROM order_lines
WHERE datetime IS NOT NULL AND product_id IS NOT NULL AND qty > 0"""
AUDIT_CLEAN_ORDERS_SQL = "WITH raw AS (SELECT * FROM order_lines)," + _integrity_ctes("raw") + "\nSELECT * FROM s11"

ROW_WISE_CLEAN_SQL = "WITH " + _place_ctes(False) + f""", s5 AS (
  SELECT * FROM s4 WHERE datetime IS NOT NULL AND product_id IS NOT NULL AND qty > 0
), r8a AS (
  {normalize_name_sql("s5")}
), r10 AS (
  SELECT * REPLACE (CASE WHEN payment_txn_success = 'F' THEN 'N' ELSE payment_txn_success END
                    AS payment_txn_success)
  FROM r8a WHERE product_name IS NOT NULL
)
SELECT {ORDER_COLUMNS_SQL} FROM r10
WHERE regexp_full_match(order_id, 'oid_[1-9][0-9]*')
  AND regexp_full_match(product_id, 'pid_[1-9][0-9]*')
  AND product_category IS NOT NULL AND qty > 0 AND price > 0 AND datetime IS NOT NULL
  AND payment_txn_success IN ('Y', 'N')"""

STAGE_FUNNEL_SQL = _full_clean_ctes(False) + """, counted AS (
  SELECT 0 AS stage, 'input' AS stage_name, (SELECT count(*) FROM order_lines) AS n
  UNION ALL SELECT 1, 'missing_place', (SELECT count(*) FROM s2)
  UNION ALL SELECT 2, 'incomplete_line', (SELECT count(*) FROM s5)
  UNION ALL SELECT 3, 'duplicate', (SELECT count(*) FROM s6)
  UNION ALL SELECT 4, 'order_conflict', (SELECT count(*) FROM s7)
  UNION ALL SELECT 5, 'blank_product_name', (SELECT count(*) FROM s8)
  UNION ALL SELECT 6, 'product_conflict', (SELECT count(*) FROM s9)
  UNION ALL SELECT 7, 'invalid', (SELECT count(*) FROM s11)
)
SELECT CAST(stage AS INTEGER) AS stage, stage_name,
       CAST(coalesce(lag(n) OVER (ORDER BY stage) - n, 0) AS BIGINT) AS removed,
       CAST(n AS BIGINT) AS remaining
FROM counted"""

STAGE_FUNNEL_KNOWN_COUNTRIES_SQL = _full_clean_ctes(True) + """, counted AS (
  SELECT 0 AS stage, 'input' AS stage_name, (SELECT count(*) FROM order_lines) AS n
  UNION ALL SELECT 1, 'missing_place', (SELECT count(*) FROM s2)
  UNION ALL SELECT 2, 'unknown_country', (SELECT count(*) FROM s3c)
  UNION ALL SELECT 3, 'incomplete_line', (SELECT count(*) FROM s5)
  UNION ALL SELECT 4, 'duplicate', (SELECT count(*) FROM s6)
  UNION ALL SELECT 5, 'order_conflict', (SELECT count(*) FROM s7)
  UNION ALL SELECT 6, 'blank_product_name', (SELECT count(*) FROM s8)
  UNION ALL SELECT 7, 'product_conflict', (SELECT count(*) FROM s9)
  UNION ALL SELECT 8, 'invalid', (SELECT count(*) FROM s11)
)
SELECT CAST(stage AS INTEGER) AS stage, stage_name,
       CAST(coalesce(lag(n) OVER (ORDER BY stage) - n, 0) AS BIGINT) AS removed,
       CAST(n AS BIGINT) AS remaining
FROM counted"""
