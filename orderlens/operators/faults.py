"""Fault injection: controlled defects added to a table, to test the cleaning rules.

Which rows are hit, and how, is decided by hashes of (seed, tag, key), so the same parameters
give the same rows for any partitioning.  For tables without a key column the key is the whole
row, so equal rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.draws import draw_index, draw_uniform
from orderlens.functions.values import format_timestamp, parse_timestamp, shift_days
from orderlens.operators.combine import prefix_sums
from orderlens.runtime import with_dense_index

# Bad values that the mock generator writes into each column of the order fragment.
ORDER_CELL_FAULTS: dict[str, list] = {
    "order_id": [-1],
    "customer_id": [-1],
    "customer_name": ["", None, "Undefined", "N/A", "?"],
    "product_id": [None],
    "product_name": ["", None, "???", "@#%", "Unknown"],
    "product_category": ["", None, "Undefined", "N/A", "?", "$"],
    "payment_type": ["", None, "None", "Undefined", "N/A"],
    "price": [0.0, None, -1.0],
}

# Bad values for the payment fragment: gaps, cut-off values and words from other columns.
PAYMENT_CELL_FAULTS: dict[str, list] = {
    "ecommerce_website_name": [None, "www.", "localhost"],
    "payment_txn_id": [None, "TXN", "pending"],
    "payment_txn_success": [None, "maybe", "0"],
    "failure_reason": [None, "-", "see log"],
}

# Syllables of invented city names.
CITY_SYLLABLES = ["bar", "cal", "dun", "fen", "gor", "hal", "kir", "lom",
                  "mar", "nor", "pel", "quen", "ros", "tam", "vel", "wyn"]


def _whole_row(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in df.columns]


def corrupt_cells(df: DataFrame, faults: Mapping[str, Sequence], rate: float, seed: int,
                  key: str = "line_no") -> DataFrame:
    """Replace one cell in about ``rate`` of the rows by a bad value for its column.

    A hit row gets one column of ``faults`` chosen uniformly and one of that column's bad values;
    when that value equals the cell already, the next value of the list is used, so a hit
    changes the row whenever the list offers a different value."""
    cols = list(faults)
    hit = draw_uniform(seed, "cell_hit", key) < F.lit(rate)
    which = draw_index(seed, "cell_column", len(cols), key)
    changes = {}
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        values = F.array(*[F.lit(v).cast(dtype) for v in faults[c]])
        k = draw_index(seed, f"cell_value_{c}", len(faults[c]), key)
        chosen = F.element_at(values, (k + 1).cast("int"))
        following = F.element_at(values, (F.pmod(k + 1, F.lit(len(faults[c]))) + 1).cast("int"))
        bad = F.when(chosen.eqNullSafe(F.col(c)), following).otherwise(chosen)
        changes[c] = F.when(hit & (which == i), bad).otherwise(F.col(c))
    return df.withColumns(changes)


def corrupt_order_cells(df: DataFrame, rate: float = 0.02, seed: int = 0) -> DataFrame:
    """About ``rate`` of order-fragment rows get one bad cell; quantities never change."""
    return corrupt_cells(df, ORDER_CELL_FAULTS, rate, seed)


def corrupt_payment_cells(df: DataFrame, rate: float = 0.01, seed: int = 0) -> DataFrame:
    return corrupt_cells(df, PAYMENT_CELL_FAULTS, rate, seed)


def invented_city(seed: int, key: str) -> Column:
    parts = [F.element_at(F.array(*[F.lit(s) for s in CITY_SYLLABLES]),
                          (draw_index(seed, f"city_syllable_{i}", len(CITY_SYLLABLES), key) + 1).cast("int"))
             for i in range(3)]
    return F.initcap(F.concat(*parts))


def corrupt_places(df: DataFrame, countries: DataFrame, rate: float = 0.01, seed: int = 0,
                   key: str = "line_no", days: int = 10950) -> DataFrame:
    """Give about ``rate`` of time-and-place rows one fault, the three kinds equally likely: the
    date ``days`` later (same text format), another country name from ``countries``, or an
    invented city.  A replacement always differs from the old value."""
    names, m = with_dense_index(countries.select("country_name").distinct(), ["country_name"], "_ci")
    if m < 2:
        raise ValueError("need at least two country names to replace one")
    hit = draw_uniform(seed, "place_hit", key) < F.lit(rate)
    kind = draw_index(seed, "place_kind", 3, key)
    first = names.select(F.col("_ci").alias("_c1_idx"), F.col("country_name").alias("_c1"))
    # The last name stands in when the drawn one equals the old value (draws cover 0..m-2).
    last = names.where(F.col("_ci") == m - 1).select("country_name").scalar()
    x = (
        df.withColumn("_c1_idx", F.when(hit & (kind == 1), draw_index(seed, "place_country", m - 1, key)))
        .join(first, on="_c1_idx", how="left")
    )
    new_country = F.when(F.col("_c1") == F.col("Country"), last).otherwise(F.col("_c1"))
    city = invented_city(seed, key)
    new_city = F.when(city == F.col("City"), F.concat(city, F.lit(" Vale"))).otherwise(city)
    new_date = F.coalesce(format_timestamp(shift_days(parse_timestamp("Date"), days)), F.col("Date"))
    out = x.withColumns({
        "Date": F.when(hit & (kind == 0), new_date).otherwise(F.col("Date")),
        "Country": F.when(hit & (kind == 1), new_country).otherwise(F.col("Country")),
        "City": F.when(hit & (kind == 2), new_city).otherwise(F.col("City")),
    })
    return out.select(*df.columns)


def choose_share(df: DataFrame, rate: float, seed: int, tag: str,
                 eligible: Column | None = None) -> DataFrame:
    """Expand ``df`` to one row per input row with ``_chosen`` true for exactly
    floor(rate x eligible rows) of them.

    Independent per-row draws would give a binomial count; instead equal rows are first counted
    (a partial aggregate, so a large group of copies costs one row per task), the distinct rows
    are put in the order of a hash of (seed, tag, values) by a distributed sort, and a row whose
    copies cover the positions [a, b) of that order gets floor(b x rate) - floor(a x rate) of
    its copies chosen.  The result depends only on the seed and the multiset of rows."""
    cols = df.columns
    ok = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_ok", ok)
    weight = F.when(F.col("_ok"), F.col("_copies")).otherwise(F.lit(0))
    key = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[F.col(c) for c in cols])
    keyed = grouped.withColumns({"_w": weight, "_key": key})
    order = [F.col("_key")] + [F.col(c).asc_nulls_first() for c in cols]
    summed = prefix_sums(keyed, order, "_w", "_before")
    quota = (F.floor((F.col("_before") + F.col("_w")) * F.lit(rate))
             - F.floor(F.col("_before") * F.lit(rate))).cast("long")
    return (
        summed.withColumn("_quota", quota)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .withColumn("_chosen", F.col("_copy") <= F.col("_quota"))
        .select(*cols, "_chosen")
    )


def inject_duplicates(df: DataFrame, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """Every row as often as it occurs, plus one extra exact copy of floor(rate x rows) of the
    rows (chosen by ``choose_share``)."""
    chosen = choose_share(df, rate, seed, "duplicate")
    copies = F.when(F.col("_chosen"), F.lit(2)).otherwise(F.lit(1))
    return chosen.withColumn("_extra", F.explode(F.sequence(F.lit(1), copies))).select(*df.columns)


def inject_outliers(df: DataFrame, rate: float = 0.005, factor: int = 100, seed: int = 0,
                    col: str = "qty") -> DataFrame:
    """Multiply ``col`` by ``factor`` in floor(rate x rows with ``col`` present) of the rows;
    every other cell is unchanged."""
    chosen = choose_share(df, rate, seed, "outlier", eligible=F.col(col).isNotNull())
    return chosen.withColumn(col, F.when(F.col("_chosen"), F.col(col) * F.lit(factor)).otherwise(F.col(col))) \
        .select(*df.columns)


def shuffle_rows(df: DataFrame, seed: int = 0, name: str = "position") -> DataFrame:
    """Randomly permute rows: ``position`` 1..N in the order of a hash of (seed, row values),
    ties broken by the values themselves; equal rows are interchangeable."""
    from orderlens.operators.combine import positions

    # The last key only orders copies of one row among themselves.  Copies are interchangeable,
    # so it does not change which (row, position) pairs come out, but it lets the range
    # partitioner split a group of copies that holds a large share of the table.
    keyed = df.withColumns({"_shuffle_key": F.xxhash64(F.lit(seed), *_whole_row(df)),
                            "_copy_key": F.monotonically_increasing_id()})
    order = [F.col("_shuffle_key")] + [F.col(c).asc_nulls_first() for c in df.columns] + [F.col("_copy_key")]
    return positions(keyed, order, name).drop("_shuffle_key", "_copy_key").select(*df.columns, name)
