"""Cleaning only the months whose raw file is new or was delivered again.

The landing area's listing is compared with what each month's file looked like when it
was last cleaned: the number, total size and latest modification time of its
parts, kept as one small file per month in ``<clean root>/_deliveries``. That is written only once
the month is published, so a stopped run leaves its unfinished months to the next one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..fs import FileSystem
from ..schemas import PERIOD, RAW_TRIP_SCHEMA
from ..settings import DEFAULT_RULES, TripRules
from ..sources.landing import list_landing
from ..sources.parquet import period_from_file, scan_typed_parquet
from .cleaning import RESUMABLE_GROUP, backfill_periods, in_groups

DELIVERIES = "_deliveries"


@dataclass
class ChangesReport:
    """Months with a new file, with one delivered again, and with the file they were cleaned from."""

    new: list[str] = field(default_factory=list)
    redelivered: list[str] = field(default_factory=list)
    unchanged: list[str] = field(default_factory=list)


def deliveries(spark: SparkSession, raw_root: str) -> dict[str, tuple[str, str]]:
    """For each month with a raw file under ``raw_root``, the file's path and its size and time as a text.

    A month is delivered as one file, or folder of part files, whose name ends with it.
    """
    files = list_landing(spark, raw_root).select(
        period_from_file("path").alias("period"), F.regexp_extract("path", r"^(.*\d{4}-\d{2}\.parquet)", 1).alias("file"), "length", "modification_time"
    )
    state = F.concat_ws(" ", F.count(F.lit(1)), F.sum("length"), F.unix_micros(F.max("modification_time")))
    found = files.where("period <> ''").groupBy("period").agg(F.sort_array(F.collect_set("file")).alias("files"), state).collect()
    for period, paths, _ in found:
        if len(paths) > 1:
            raise ValueError(f"{period} has more than one raw file: {', '.join(paths)}")
    return {period: (paths[0], text) for period, paths, text in found}


def backfill_changed_periods(
    spark: SparkSession,
    raw_root: str,
    zones: DataFrame,
    clean_root: str,
    quarantine_root: str,
    rules: TripRules = DEFAULT_RULES,
    at: dt.datetime | None = None,
    periods_per_job: int = RESUMABLE_GROUP,
) -> ChangesReport:
    """Clean the months whose raw file is new or changed in size or time, and replace their outputs whole.

    Other months' outputs are not touched; nor are those of months whose file is gone.
    """
    fs, report = FileSystem(spark), ChangesReport()
    found = deliveries(spark, raw_root)
    record = f"{clean_root.rstrip('/')}/{DELIVERIES}/{{}}.txt".format
    for period, (_, state) in sorted(found.items()):
        before = fs.read_text(record(period))
        (report.new if before is None else report.unchanged if before == state else report.redelivered).append(period)
    for group in in_groups(sorted(report.new + report.redelivered), periods_per_job):
        scan = scan_typed_parquet(spark, *(found[p][0] for p in group))
        trips = scan.select(period_from_file().alias(PERIOD), *RAW_TRIP_SCHEMA.fieldNames())
        backfill_periods(trips, zones, clean_root, quarantine_root, periods=group, present=group, rules=rules, at=at)
        for period in group:
            fs.write_text(record(period), found[period][1])
    return report
