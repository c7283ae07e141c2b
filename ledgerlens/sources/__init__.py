"""Sources and sinks: declared schemas, Parquet and CSV readers and writers."""

from ledgerlens.sources.schemas import RAW_SCHEMAS
from ledgerlens.sources.tables import (
    MissingInputError, conform, read_csv, read_parquet, read_table, stage_tables,
    write_csv, write_parquet,
)

__all__ = [
    "RAW_SCHEMAS", "MissingInputError", "conform", "read_csv", "read_parquet", "read_table",
    "stage_tables", "write_csv", "write_parquet",
]
