"""The cleaning job over raw files as they arrive, with Structured Streaming.

A later file of a month can bring a better survivor for a trip than an earlier
one, so appending per-batch results would be wrong. The stream therefore keeps the surviving row of
each trip key, by period and pickup day. A micro-batch

1. cleans its own rows,
2. merges them with the survivors of the days it touches, and
3. replaces those days in the survivors and in the clean output, and adds its
   quarantined rows to the other output.

It never reads the raw files of earlier batches. All changes of a batch take effect together, and
under the batch's number: a batch that Spark replays after a stop finds that it
was published and changes nothing, so no row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..fs import FileSystem
from ..operators.enrich import decode_times
from ..operators.joins import materialize
from ..operators.quality import candidate_condition, with_trip_duration
from ..plans.cleaning import checked_zones, clean_layout, dedup_rows, described, one_per_key, quarantine_rows
from ..publishing import Move, publish, record_path, was_published
from ..functions import any_not_positive, pickup_date
from ..schemas import PERIOD, RAW_TRIP_SCHEMA, TRIP_KEY
from ..settings import DEFAULT_RULES, TripRules
from ..sinks.parquet import SUPERSEDED, StagedWrite, finish, new_run_id, stage_partitioned
from ..sources.parquet import period_from_file, scan_partitioned_parquet

DAY = "pickup_date"


def raw_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip files under ``source`` (a folder or glob) as a stream, tagged with their period."""
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(period_from_file().alias(PERIOD), *RAW_TRIP_SCHEMA.fieldNames())


class BatchPublisher:
    """``foreachBatch`` handler whose outputs take effect once per batch and all together.

    ``state_root`` holds what the stream remembers, and the record of published batches.
    """

    def __init__(self, state_root: str):
        self.state_root = state_root.rstrip("/")
        self._written: set[str] = set()
        self._last_record: str | None = None

    def stage(self, batch: DataFrame, run_id: str) -> tuple[list[StagedWrite], list[StagedWrite]]:
        """Write the batch's outputs to staging: those whose folders replace older ones, and those whose files are added."""
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fs, name = FileSystem(batch.sparkSession), f"batch-{batch_id:012d}"
        if was_published(fs, self.state_root, name):
            return
        run_id = new_run_id()
        replacing, adding = self.stage(batch, run_id)
        moves: list[Move] = []
        for staged, whole in [(s, True) for s in replacing] + [(s, False) for s in adding]:
            for inside in _partitions(fs, staged.staging):
                parts = [inside] if whole else [f"{inside}/{n}" for n in fs.list_names(f"{staged.staging}/{inside}") if n.endswith(".parquet")]
                root = staged.root.rstrip("/")
                moves += [(f"{root}/{p}", f"{staged.staging}/{p}", f"{root}/{SUPERSEDED}/{run_id}/{p}") for p in parts]
        roots = dict.fromkeys([self.state_root, *(s.root for s in [*replacing, *adding])])
        publish(fs, list(roots), name, moves, keep_record=True)
        for staged in [*replacing, *adding]:
            finish(fs, staged)
        self._tidy(fs, name, moves)

    def _tidy(self, fs: FileSystem, name: str, moves: Sequence[Move]) -> None:
        """Remove what this handler itself wrote in earlier batches and has now replaced."""
        for live, _, aside in moves:
            if live in self._written:
                fs.delete_own(aside)
        self._written.update(live for live, _, _ in moves)
        if self._last_record:
            fs.delete_own(self._last_record)
        self._last_record = f"{record_path(self.state_root, name)}.closed"


def _partitions(fs: FileSystem, folder: str, inside: str = "") -> list[str]:
    """The innermost partition folders under ``folder``, relative to it."""
    names = [n for n in fs.list_names(f"{folder}/{inside}".rstrip("/"), dirs_only=True) if "=" in n]
    return [p for n in names for p in _partitions(fs, folder, f"{inside}/{n}".lstrip("/"))] or ([inside] if inside else [])


def _of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of the periods and days in ``days``; other folders aren't read."""
    wanted: dict[str, list] = {}
    for period, day in days.select(PERIOD, DAY).distinct().collect():
        wanted.setdefault(period, []).append(day)
    return rows.where(reduce(or_, [(F.col(PERIOD) == p) & F.col(DAY).isin(d) for p, d in wanted.items()], F.lit(False)))


class TripMerger(BatchPublisher):
    """Merges each batch's trips into the survivors and the clean output."""

    def __init__(self, state_root: str, zones: DataFrame, clean_root: str, quarantine_root: str, rules: TripRules):
        super().__init__(state_root)
        self.zones, self.clean_root, self.quarantine_root, self.rules = zones, clean_root, quarantine_root, rules

    def stage(self, batch: DataFrame, run_id: str) -> tuple[list[StagedWrite], list[StagedWrite]]:
        rows = dedup_rows(batch, self.rules)
        columns = rows.columns
        brought = materialize(one_per_key(rows).withColumn(DAY, pickup_date("tpep_pickup_datetime")))
        known = _of_days(scan_partitioned_parquet(batch.sparkSession, self.state_root, brought.schema), brought)
        merged = one_per_key(brought.unionByName(known).select(*columns))
        survivors = stage_partitioned(merged.withColumn(DAY, pickup_date("tpep_pickup_datetime")), self.state_root, [], run_id)
        unique = scan_partitioned_parquet(batch.sparkSession, survivors.staging, brought.schema).select(*columns)
        clean = clean_layout(described(unique, self.zones, self.rules, checked=True), self.rules)
        quarantine = quarantine_rows(batch, self.zones, self.rules, checked=True)
        return (
            [survivors, stage_partitioned(clean, self.clean_root, [], run_id)],
            [stage_partitioned(quarantine, self.quarantine_root, [], run_id)],
        )


COUNTS_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in ("n_raw", "n_clean", "n_quarantine")] + [T.StructField(PERIOD, T.StringType())])


class CountKeeper(BatchPublisher):
    """Adds each batch's rows to the counts; a trip key counts as clean when it is first met in its period."""

    def __init__(self, state_root: str, counts_root: str, rules: TripRules):
        super().__init__(state_root)
        self.counts_root, self.rules = counts_root, rules

    def stage(self, batch: DataFrame, run_id: str) -> tuple[list[StagedWrite], list[StagedWrite]]:
        spark = batch.sparkSession
        rows = with_trip_duration(decode_times(batch, self.rules))
        keys = rows.where(candidate_condition(self.rules.measures)).select(*TRIP_KEY).distinct()
        brought = materialize(keys.withColumn(DAY, pickup_date("tpep_pickup_datetime")))
        known = _of_days(scan_partitioned_parquet(spark, self.state_root, brought.schema), brought).select(*[F.col(k).alias(f"__{k}") for k in TRIP_KEY])
        new = stage_partitioned(
            brought.join(known, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in TRIP_KEY], "left_anti"), self.state_root, [], run_id
        )
        none = F.lit(0).cast("long")
        counted = [
            rows.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("n_raw"), none.alias("n_clean"), F.count_if(any_not_positive(self.rules.measures)).alias("n_quarantine")),
            scan_partitioned_parquet(spark, new.staging, brought.schema).groupBy(PERIOD).agg(none.alias("n_raw"), F.count(F.lit(1)).alias("n_clean"), none.alias("n_quarantine")),
        ]
        changed = materialize(reduce(DataFrame.unionByName, counted))
        periods = [r[0] for r in changed.select(PERIOD).distinct().collect()]
        before = read_period_counts(spark, self.counts_root).where(F.col(PERIOD).isin(periods))
        totals = changed.unionByName(before).groupBy(PERIOD).agg(*[F.sum(n).alias(n) for n in ("n_raw", "n_clean", "n_quarantine")])
        return [stage_partitioned(totals, self.counts_root, [], run_id, partition_by=(PERIOD,))], [new]


def _started(stream: DataFrame, handler: BatchPublisher, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_clean_trips(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    clean_root: str,
    quarantine_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rules: TripRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start the streaming cleaning job; outputs equal a batch backfill of the files seen so far.

    The outputs' months must come from this stream alone: it doesn't know of rows that a
    backfill published, and replaces the days that it touches.
    """
    handler = TripMerger(f"{checkpoint.rstrip('/')}/survivors", checked_zones(zones, rules), clean_root, quarantine_root, rules)
    return _started(raw_file_stream(spark, source, max_files_per_trigger), handler, checkpoint, available_now)


def stream_period_counts(
    spark: SparkSession,
    source: str,
    counts_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rules: TripRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep raw, clean and quarantined row counts per period up to date as files arrive.

    They are exact at any time, and a replayed batch never counts twice.
    """
    handler = CountKeeper(f"{checkpoint.rstrip('/')}/keys", counts_root, rules)
    return _started(raw_file_stream(spark, source, max_files_per_trigger), handler, checkpoint, available_now)


def read_period_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The current counts table."""
    return scan_partitioned_parquet(spark, counts_root, COUNTS_SCHEMA).select(PERIOD, "n_raw", "n_clean", "n_quarantine")
