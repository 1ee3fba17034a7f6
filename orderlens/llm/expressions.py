"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: what separates words and what is stripped from lines.
WHITE_SPACE = " \t\n\u000b\f\r"
_WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.  Spark evaluates an outer expression again for
    every element a higher-order function visits; a lambda variable holds its result instead."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def whole_text(text: str | Column = "text") -> Column:
    """The text, with a missing one taken as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def strip_white_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII text takes the faster general function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text: its longest runs of characters other than ASCII white space."""
    return bind(strip_white_space(text), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(t, _WHITE_SPACE_RUN)))


def hash_bucket(key: str | Column, buckets: int) -> Column:
    """CRC-32 of a key's text modulo ``buckets``: a stable split into folds."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit(""))) % buckets


def hash_sample(df: DataFrame, rows: int, key: str, *ties: str) -> DataFrame:
    """At most ``rows`` rows: those with the smallest hashes of ``key``, equal ones by the ``ties`` columns.

    The rows are counted first.  A bound on the hash then leaves about four times as many as are
    wanted, so what reaches the driver does not grow with the table."""
    total = df.count()
    drawn = F.xxhash64(key)
    if total > 4 * rows:
        # Rows without a key share one hash, so they are thinned out by the other columns.
        spread = F.when(F.col(key).isNull(), F.xxhash64(*ties)).otherwise(drawn)
        df = df.where(spread < F.lit((4 * rows << 64) // total - (1 << 63)))
    return df.orderBy(drawn, key, *ties).limit(rows)
