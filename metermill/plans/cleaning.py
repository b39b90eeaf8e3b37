"""The monthly cleaning job and its multi-period forms.

Plan of one period (the same plan serves any number of periods, since every
step is per row or keyed by the period):

    scan -> decode times, codes, flags (one projection)
         -> valid measures (pushed into the Parquet scan) -> duration > 0
         -> one survivor per (period, pickup second, zone pair)   [one shuffle]
         -> zone names (broadcast of a checked dimension) -> speed, lineage
         -> rebalance on (period, day) -> staged write -> publish per period

    scan -> decode, zone names, flags -> any measure <= 0 -> staged write

Zone names are attached after deduplication: they depend only on the zone ids
in the key, and leaving them out of the shuffle keeps it narrower.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as MF
from ..fs import FileSystem
from ..operators.enrich import DERIVED_FLAGS, attach_zones, decode_trips, derive_flags, enrich_trips, enriched_layout
from ..operators.lineage import project_clean, run_time, stamp_lineage
from ..operators.lookup import prepare_dimension
from ..operators.quality import (
    dedup_trips,
    drop_null_required,
    filter_positive_duration,
    filter_valid,
    quarantine_invalid,
    survivor_order,
    with_trip_duration,
)
from ..schemas import ENRICHED_COLUMNS, PERIOD, TRIP_KEY
from ..settings import DEFAULT_RULES, TripRules
from ..sinks.parquet import (
    done_periods,
    finish,
    mark_done,
    new_run_id,
    publish_periods,
    stage_partitioned,
)

#: Periods cleaned by one job of a resumable backfill, unless told otherwise.
RESUMABLE_GROUP = 3
_ZONE_COLUMNS = ("Pickup_Zone", "Dropoff_Zone", "trip_type")
# Columns of a candidate row before zone names are attached, in the published order.
_CANDIDATE_COLUMNS = [PERIOD] + [c for c in ENRICHED_COLUMNS if c not in _ZONE_COLUMNS] + ["trip_duration"]


def checked_zones(zones: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """The zone dimension reduced to id and name, key-checked and size-checked once for a whole run."""
    return prepare_dimension(zones.select("LocationID", "Zone"), "LocationID", rules.max_broadcast_rows)


def candidates(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Decoded rows with valid measures and a positive duration, without zone names."""
    decoded = decode_trips(raw, rules)
    valid = drop_null_required(filter_valid(decoded, rules.measures), rules.required)
    return filter_positive_duration(valid).select(*_CANDIDATE_COLUMNS)


def dedup_rows(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Candidates with only the columns that deduplication needs.

    Flags, pickup date and duration are functions of columns in the key or
    earlier in the survivor order, so they cannot change which row survives:
    they are left out of the shuffle and derived again after it, like the zone names.
    """
    return candidates(raw, rules).drop(*DERIVED_FLAGS, "trip_duration")


def one_per_key(rows: DataFrame) -> DataFrame:
    """The surviving row of every trip key and period."""
    return dedup_trips(rows, TRIP_KEY, survivor_order(rows.columns, TRIP_KEY))


def described(unique: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES, checked: bool = False) -> DataFrame:
    """Surviving rows with zone names, flags and duration, in the enriched layout."""
    derived = with_trip_duration(derive_flags(unique, rules))
    return enriched_layout(attach_zones(derived, zones, rules, checked=checked), extra=("trip_duration",))


def unique_trips(raw: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES, checked: bool = False) -> DataFrame:
    """One candidate row per trip key and period, with zone names; enriched layout plus ``trip_duration``."""
    return described(one_per_key(dedup_rows(raw, rules)), zones, rules, checked)


def clean_layout(unique: DataFrame, rules: TripRules = DEFAULT_RULES, at: dt.datetime | None = None) -> DataFrame:
    """The published clean columns, period first, of rows from :func:`described`."""
    fast = unique.withColumn("average_speed", MF.average_speed("trip_distance", "trip_duration"))
    return project_clean(stamp_lineage(fast, rules.data_version, at), keep_period=True)


def clean_rows(
    raw: DataFrame,
    zones: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    at: dt.datetime | None = None,
    checked: bool = False,
) -> DataFrame:
    """Published clean rows of every period in ``raw``, each period deduplicated on its own; period first."""
    return clean_layout(unique_trips(raw, zones, rules, checked), rules, at)


def quarantine_rows(raw: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES, checked: bool = False) -> DataFrame:
    """Enriched rows with any measure <= 0, repeats kept; period first."""
    return quarantine_invalid(enrich_trips(raw, zones, rules, checked=checked), rules.measures)


@dataclass
class BackfillReport:
    """What a run did: periods published, skipped as already done, missing from the input, and counts."""

    run_id: str
    published: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)
    counts: dict[str, dict[str, int]] = field(default_factory=dict)


def present_periods(raw: DataFrame) -> list[str]:
    """Distinct periods of the input: one narrow aggregation, a handful of rows back."""
    return sorted(rows_per_period(raw))


def rows_per_period(raw: DataFrame) -> dict[str, int]:
    """Rows of every period; reads no other column."""
    return {r[0]: r[1] for r in raw.where(F.col(PERIOD).isNotNull()).groupBy(PERIOD).count().collect()}


def in_groups(items: Sequence[str], size: int | None) -> list[list[str]]:
    """``items`` in lists of up to ``size``; without a size in one."""
    if not items:
        return []
    if not size or size >= len(items):
        return [list(items)]
    return [list(items[i : i + size]) for i in range(0, len(items), size)]


def backfill_periods(
    raw: DataFrame,
    zones: DataFrame,
    clean_root: str,
    quarantine_root: str,
    periods: Sequence[str] | None = None,
    present: Sequence[str] | None = None,
    rules: TripRules = DEFAULT_RULES,
    at: dt.datetime | None = None,
    resume_token: str | None = None,
    periods_per_job: int | None = None,
) -> BackfillReport:
    """Clean every requested period and replace exactly those periods' clean and quarantine outputs.

    ``raw`` holds raw rows tagged with ``source_period``. ``periods`` defaults
    to every period present; requested periods absent from the input are
    reported, not an error, and their earlier output is left untouched.
    ``present`` lists the periods known to have input (for example from a
    file listing); a period in it with no rows is replaced by nothing. Periods are processed
    ``periods_per_job`` at a time (by default all at once, or ``RESUMABLE_GROUP``
    with a ``resume_token``); each group is one clean and one quarantine write to
    staging, then both outputs of its periods are published together. With
    ``resume_token`` every published period is recorded, and periods already
    recorded under that token are skipped, so a restarted run redoes only
    unfinished periods and replaces any of them whole.
    """
    spark: SparkSession = raw.sparkSession
    fs = FileSystem(spark)
    run_id = new_run_id()
    stamp = run_time(at)
    # Counting inside the writes would keep their filters from reaching the scan.
    raw_counts = rows_per_period(raw if periods is None else raw.where(F.col(PERIOD).isin(list(periods))))
    have = set(raw_counts if present is None else present)
    wanted = list(periods) if periods is not None else sorted(have)
    report = BackfillReport(run_id=run_id)
    report.missing = [p for p in wanted if p not in have]
    todo = [p for p in wanted if p in have]
    if resume_token:
        done = done_periods(fs, clean_root, resume_token)
        report.skipped = [p for p in todo if p in done]
        todo = [p for p in todo if p not in done]
    if not todo:
        return report
    zones_ok = checked_zones(zones, rules)
    for group in in_groups(todo, periods_per_job or (RESUMABLE_GROUP if resume_token else None)):
        part = raw.where(F.col(PERIOD).isin(group))
        clean = clean_rows(part, zones_ok, rules, stamp, checked=True)
        quarantine = quarantine_rows(part, zones_ok, rules, checked=True)
        # The two writes are independent Spark jobs; submitting them together lets
        # the scheduler fill the cluster with both instead of idling on the tail of one.
        with ThreadPoolExecutor(max_workers=2) as pool:
            clean_job = pool.submit(stage_partitioned, clean, clean_root, group, run_id)
            quarantine_job = pool.submit(stage_partitioned, quarantine, quarantine_root, group, run_id)
            staged_clean, staged_quarantine = clean_job.result(), quarantine_job.result()
        publish_periods(fs, [staged_clean, staged_quarantine], group)
        for p in group:
            counts = {
                "n_raw": raw_counts.get(p, 0),
                "n_clean": staged_clean.counts.get(p, 0),
                "n_quarantine": staged_quarantine.counts.get(p, 0),
            }
            report.counts[p] = counts
            if resume_token:
                mark_done(fs, clean_root, resume_token, p, {"run_id": run_id, **counts})
            report.published.append(p)
        finish(fs, staged_clean)
        finish(fs, staged_quarantine)
    return report


def clean_trips(
    raw: DataFrame,
    zones: DataFrame,
    period: str,
    clean_root: str,
    quarantine_root: str,
    rules: TripRules = DEFAULT_RULES,
    at: dt.datetime | None = None,
) -> BackfillReport:
    """The monthly job: one period from raw to published clean and quarantine outputs."""
    return backfill_periods(raw, zones, clean_root, quarantine_root, periods=[period], rules=rules, at=at)


def rerun_period(
    raw: DataFrame,
    zones: DataFrame,
    period: str,
    clean_root: str,
    quarantine_root: str,
    rules: TripRules = DEFAULT_RULES,
    at: dt.datetime | None = None,
) -> BackfillReport:
    """Rerun one period after a stop or changed input; its outputs are replaced whole, others untouched.

    Output of an earlier stopped attempt lies in that attempt's staging folder,
    which readers never see.
    """
    return backfill_periods(raw, zones, clean_root, quarantine_root, periods=[period], present=[period], rules=rules, at=at)
