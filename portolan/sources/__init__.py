"""Readers and writers: raw tables, CSV, text lines and Parquet sinks."""

from portolan.sources.files import (
    scan_csv,
    scan_csv_delimited,
    scan_csv_inferred,
    scan_parquet,
    scan_text_lines,
    sink_csv,
    sink_parquet,
)
from portolan.sources.raw import read_raw

__all__ = [
    "read_raw",
    "scan_csv",
    "scan_csv_delimited",
    "scan_csv_inferred",
    "scan_parquet",
    "scan_text_lines",
    "sink_csv",
    "sink_parquet",
]
