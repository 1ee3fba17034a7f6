"""Reading the Parquet tables a job works on: one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import ORDER_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as a lazy DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def conform_order_schema(df: DataFrame) -> DataFrame:
    """Select the 16 order columns in canonical order, cast to the fixed schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA.fields])


def read_order_lines(spark: SparkSession, folder: str, name: str = "order_lines") -> DataFrame:
    """The raw order export with the fixed 16-column schema."""
    return conform_order_schema(read_table(spark, folder, name))
