"""Readers, writers and storage settings."""

from nightjar.sources.files import (
    scan_csv,
    scan_csv_files,
    scan_parquet,
    write_csv,
    write_parquet,
)
from nightjar.sources.object_store import s3a_options
from nightjar.sources.tables import read_table, scratch_path

__all__ = [
     "read_table",
    "s3a_options", "scan_csv", "scan_csv_files", "scan_parquet",
    "scratch_path", "write_csv", "write_parquet",
]
