"""Lineage stamp and the published clean projection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CLEAN_COLUMNS, PERIOD


def run_time(now: dt.datetime | None = None) -> dt.datetime:
    """The run's instant in UTC, truncated to milliseconds; fixed once per run on the driver."""
    t = now or dt.datetime.now(dt.timezone.utc)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)


def stamp_lineage(df: DataFrame, version: str = "v1.0", at: dt.datetime | None = None) -> DataFrame:
    """Add ``data_version`` and ``ingestion_timestamp``; every row of one run carries the same two values."""
    stamp = run_time(at)
    return df.withColumns(
        {
            "data_version": F.lit(version).cast(T.StringType()),
            "ingestion_timestamp": F.lit(stamp).cast(T.TimestampType()),
        }
    )


def project_clean(df: DataFrame, keep_period: bool = False) -> DataFrame:
    """The published clean columns in order; ``airport_fee`` is published as ``Airport_fee``.

    The raw Y/N flag is dropped. With ``keep_period`` the period column leads.
    """
    src = df
    if "airport_fee" in df.columns and "Airport_fee" not in df.columns:
        src = df.withColumnRenamed("airport_fee", "Airport_fee")
    lead = [PERIOD] if keep_period else []
    return src.select(*lead, *CLEAN_COLUMNS)
