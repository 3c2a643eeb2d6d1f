"""Readers and writers: Parquet tables, monthly raw files, text, TSV and JDBC."""

from tripscope.sources.files import (
    check_raw_schema,
    conform_raw_trips,
    ingest_to_lake,
    month_file_name,
    scan_monthly_files,
    scan_parquet,
    scan_text,
)
from tripscope.sources.sinks import metrics_table, sink_jdbc, sink_parquet, sink_tsv

__all__ = [
    "check_raw_schema",
    "conform_raw_trips",
    "ingest_to_lake",
    "metrics_table",
    "month_file_name",
    "scan_monthly_files",
    "scan_parquet",
    "scan_text",
    "sink_jdbc",
    "sink_parquet",
    "sink_tsv",
]
