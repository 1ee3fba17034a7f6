"""CSV sources and sinks.

``write_csv``/``read_csv`` are the plain headered CSV the cleaning jobs exchange.  ``export_csv``
and ``read_export_csv`` form a lossless pair for other tools: quotes are doubled, surrounding
whitespace is kept, line breaks inside values are quoted and read back with ``multiLine``, and
timestamps keep whole seconds.  The only change a round trip makes is that empty text comes back
as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import nullify_tokens
from orderlens.schema import NA_TOKENS, TIMESTAMP_FORMAT

_LOSSLESS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headered CSV as ``write_csv`` writes it, with quotes, commas and line breaks inside
    values; with ``schema`` no inference scan is made."""
    reader = spark.read.options(**_LOSSLESS).option("multiLine", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_na(spark: SparkSession, path: str, schema: T.StructType | str,
                na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Read a headered CSV whose text cells equal to a missing-value word become null.

    Spark's ``nullValue`` takes one token, so text columns are read as text and nulled by an
    ``isin`` test, exactly and case-sensitively."""
    df = read_export_csv(spark, path, schema)
    return nullify_text(df, na_tokens)


def nullify_text(df: DataFrame, na_tokens: Iterable[str] = NA_TOKENS) -> DataFrame:
    """Null every text cell exactly equal to one of ``na_tokens``; other columns pass unchanged."""
    tokens = list(na_tokens)
    return df.select(*[
        nullify_tokens(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
              file_rows: int = 0, compression: str = "none") -> None:
    """Write a headered CSV folder in parallel to ``path`` (a new folder unless ``mode`` says
    otherwise).

    ``single_file=True`` writes one part file, which sends the whole table through one task;
    request it only for small results.  ``file_rows`` limits the rows of a part file; with 0
    the session's setting holds.  ``compression="gzip"`` writes ``.csv.gz`` files, about a quarter
    as large, which Spark and most other tools read like plain ones."""
    if single_file:
        df = df.repartition(1)
    limit = {"maxRecordsPerFile": file_rows} if file_rows else {}
    df.write.mode(mode).options(**_LOSSLESS, **limit).csv(path, compression=compression)


def export_csv(df: DataFrame, path: str, single_file: bool = False, file_rows: int = 0,
               compression: str = "none") -> None:
    """Write a lossless headered CSV folder for other tools (see the module notes)."""
    write_csv(df, path, single_file=single_file, file_rows=file_rows, compression=compression)


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType | str,
                    line_breaks: bool = True) -> DataFrame:
    """Read a folder written by ``export_csv``/``write_csv`` back with a fixed schema.

    Values may hold line breaks, so one task reads each file whole.  Where none do,
    ``line_breaks=False`` lets several tasks share a large file."""
    return spark.read.options(**_LOSSLESS).option("multiLine", line_breaks).schema(schema).csv(path)
