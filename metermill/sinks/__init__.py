"""Sinks: period-partitioned Parquet replaced whole, and JDBC warehouse tables."""
from .parquet import (
    StagedWrite,
    done_periods,
    finish,
    mark_done,
    new_run_id,
    period_folder,
    publish_periods,
    stage_partitioned,
    write_periods,
)

__all__ = [
    "StagedWrite",
    "done_periods",
    "finish",
    "mark_done",
    "new_run_id",
    "period_folder",
    "publish_periods",
    "stage_partitioned",
    "write_periods",
]
