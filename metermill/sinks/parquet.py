"""Period-partitioned Parquet outputs that are replaced whole, one period at a time.

Layout: ``<root>/source_period=P/pickup_date=D/part-*.parquet``.

A write goes to ``<root>/_staging/<run>`` first. Only when Spark has committed
the whole job are the periods' staged folders moved into place, by moves written
down beforehand (see :mod:`metermill.publishing`). The folder that one replaces
is moved aside to ``<root>/_superseded/<run>`` and kept for rollback until its
owners purge it. Runs that publish to one root at the same time take turns. Folders whose names start with ``_`` are invisible
to Spark readers, so a stopped write leaves nothing partial in view, other
periods are never touched, and a period that produced no rows ends with no
folder at all rather than with stale days of an earlier run.

Before writing, rows are rebalanced on the partition columns: adaptive
execution splits a large day over several tasks and merges small ones, so
each day gets a few files of a useful size instead of one file per task per
day, and a hot day is not written by a single task.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..fs import FileSystem
from ..publishing import publish
from ..schemas import PERIOD

STAGING = "_staging"
SUPERSEDED = "_superseded"
PROGRESS = "_progress"


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def period_folder(root: str, period: str) -> str:
    return f"{root.rstrip('/')}/{PERIOD}={period}"


@dataclass
class StagedWrite:
    """A job's output written to staging, waiting to be moved into place period by period."""

    root: str
    staging: str
    run_id: str
    counts: dict[str, int] = field(default_factory=dict)


def count_by_period(periods: Iterable[str], prefix: str) -> list:
    """Observed metrics: one row count per period, evaluated while the data is written."""
    return [F.count_if(F.col(PERIOD) == F.lit(p)).alias(f"{prefix}{p}") for p in periods]


def stage_partitioned(
    df: DataFrame,
    root: str,
    periods: Sequence[str],
    run_id: str,
    sort_within: Sequence[str] = ("tpep_pickup_datetime",),
    max_records_per_file: int = 5_000_000,
    partition_by: Sequence[str] = (PERIOD, "pickup_date"),
) -> StagedWrite:
    """Write ``df`` partitioned by period and pickup day under ``<root>/_staging/<run>``.

    Row counts per period are observed during the write, with no second pass.
    """
    staging = staging_folder(root, run_id)
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    metrics = count_by_period(periods, "n_") or [F.count(F.lit(1)).alias("n_all")]
    observed = df.observe(obs, *metrics)
    laid_out = observed.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *[c for c in sort_within if c in df.columns]
    )
    (
        laid_out.write.partitionBy(*partition_by)
        .option("maxRecordsPerFile", max_records_per_file)
        .mode("errorifexists")
        .parquet(staging)
    )
    counts = observed_counts(obs, periods)
    if counts is None:
        counts = {p: 0 for p in periods}
        folders = [n for n in FileSystem(df.sparkSession).list_names(staging, dirs_only=True) if n.startswith(f"{PERIOD}=")]
        if folders:
            written = df.sparkSession.read.option("basePath", staging).parquet(staging)
            for row in written.groupBy(PERIOD).count().collect():
                counts[row[0]] = int(row[1])
    return StagedWrite(root=root, staging=staging, run_id=run_id, counts=counts)


def observed_counts(obs: Observation, periods: Iterable[str]) -> dict[str, int] | None:
    """Per-period counts from an observation, or None when the metrics cannot be read back.

    Inside a streaming ``foreachBatch`` a plan with two observations can return
    metrics without a schema; callers then count what was written instead.
    """
    try:
        got = obs.get
    except Exception:
        return None
    return {p: int(got.get(f"n_{p}", 0) or 0) for p in periods}


def staging_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{STAGING}/{run_id}"


def publish_periods(fs: FileSystem, staged: Sequence[StagedWrite], periods: Sequence[str], name: str | None = None) -> None:
    """Move the staged folders of ``periods`` into place, all together; the folders they replace are moved aside.

    With a ``name`` of its own a record of the publication is kept.
    """
    moves = [
        (period_folder(s.root, p), period_folder(s.staging, p), period_folder(f"{s.root.rstrip('/')}/{SUPERSEDED}/{s.run_id}", p))
        for s in staged
        for p in periods
    ]
    publish(fs, [s.root for s in staged], name or new_run_id(), moves, keep_record=name is not None)


def finish(fs: FileSystem, staged: StagedWrite) -> None:
    """Remove this run's emptied staging folder."""
    fs.delete_own(staged.staging)


def write_periods(
    df: DataFrame,
    root: str,
    periods: Sequence[str],
    run_id: str | None = None,
    max_records_per_file: int = 5_000_000,
    partition_by: Sequence[str] = (PERIOD, "pickup_date"),
) -> dict[str, int]:
    """Replace the output of each period in ``periods`` with the rows of ``df``; return rows per period.

    A period listed but absent from ``df`` ends with no output. Periods not
    listed are untouched even if ``df`` holds rows for them (they are staged and dropped).
    """
    spark = df.sparkSession
    fs = FileSystem(spark)
    run_id = run_id or new_run_id()
    wanted = df.where(F.col(PERIOD).isin(list(periods))) if periods else df.limit(0)
    staged = stage_partitioned(
        wanted, root, periods, run_id, max_records_per_file=max_records_per_file, partition_by=partition_by
    )
    publish_periods(fs, [staged], periods)
    finish(fs, staged)
    return staged.counts


def mark_done(fs: FileSystem, root: str, token: str, period: str, info: dict) -> None:
    """Record that ``period`` was fully published under progress ``token``."""
    fs.write_text(f"{root.rstrip('/')}/{PROGRESS}/{token}/{period}.json", json.dumps(info, sort_keys=True))


def done_periods(fs: FileSystem, root: str, token: str) -> set[str]:
    names = fs.list_names(f"{root.rstrip('/')}/{PROGRESS}/{token}")
    return {n[: -len(".json")] for n in names if n.endswith(".json")}
