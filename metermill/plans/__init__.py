"""Plans: the monthly cleaning job, its multi-period runs and warehouse loads."""

from .cleaning import (
    BackfillReport,
    backfill_periods,
    candidates,
    checked_zones,
    clean_rows,
    clean_trips,
    present_periods,
    quarantine_rows,
    rerun_period,
    unique_trips,
)

__all__ = [
    "BackfillReport",
    "backfill_periods",
    "candidates",
    "checked_zones",
    "clean_rows",
    "clean_trips",
    "present_periods",
    "quarantine_rows",
    "rerun_period",
    "unique_trips",
]
