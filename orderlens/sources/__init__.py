"""Readers and writers: Parquet tables, CSV with a fixed schema, and lossless CSV export."""

from orderlens.sources.tables import read_order_lines, read_table
from orderlens.sources.csv import (
    export_csv,
    read_csv,
    read_csv_na,
    read_export_csv,
    write_csv,
)

__all__ = [
    "read_order_lines",
    "read_table",
    "export_csv",
    "read_csv",
    "read_csv_na",
    "read_export_csv",
    "write_csv",
]
