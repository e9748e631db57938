"""Scans and sinks: typed table reads with schema checks, CSV series, partitioned writes."""

from quantlane.sources.tables import (
    SCHEMAS,
    read_bars,
    read_indicators,
    read_table,
    table_path,
)
from quantlane.sources.files import (
    read_csv_table,
    read_month_series,
    write_dense_csv,
    write_partitioned,
)

__all__ = [
    "SCHEMAS",
    "read_bars",
    "read_indicators",
    "read_table",
    "table_path",
    "read_csv_table",
    "read_month_series",
    "write_dense_csv",
    "write_partitioned",
]
