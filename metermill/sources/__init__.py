"""Sources: typed Parquet scans, period scans, the CSV dimension and the landing area."""
from .ingest import ingest_files, repair_landed_files
from .landing import list_landing, month_range, pending_files, period_manifest, period_paths, plain_path
from .parquet import (
    ROW_ID,
    PeriodScan,
    period_from_file,
    raw_schema_check,
    scan_partitioned_parquet,
    scan_periods,
    scan_typed_parquet,
    with_row_identity,
)

__all__ = [
    "ROW_ID",
    "PeriodScan",
    "ingest_files",
    "list_landing",
    "month_range",
    "pending_files",
    "period_from_file",
    "period_manifest",
    "period_paths",
    "plain_path",
    "raw_schema_check",
    "repair_landed_files",
    "scan_partitioned_parquet",
    "scan_periods",
    "scan_typed_parquet",
    "with_row_identity",
]
