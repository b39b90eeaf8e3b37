"""The streaming job over files as they arrive equals the batch job over the same files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from metermill.plans import cleaning
from metermill.plans.cleaning import checked_zones
from metermill.schemas import PERIOD, PERIOD_CLEAN_SCHEMA, PERIOD_QUARANTINE_SCHEMA, RAW_COLUMNS
from metermill.settings import DEFAULT_RULES
from metermill.sources import scan_partitioned_parquet
from metermill.streaming import read_period_counts, stream_clean_trips, stream_period_counts, trips
from metermill.streaming.trips import TripMerger

from .test_edge_rows import frame, trip
from .test_publishing import Stopped, StoppingFileSystem


def rows(df):
    return Counter(tuple(r) for r in df.drop("ingestion_timestamp").collect())


def test_a_later_file_can_replace_a_month_survivor_across_a_restart(spark, tables_small, tmp_path):
    zones = spark.read.parquet(f"{tables_small}/taxi_zones.parquet")
    first = [trip(seconds=900), trip(pickup=dt.datetime(2024, 1, 4, 9), fare_amount=-1.0)]
    later = [trip(seconds=600), trip(pickup=dt.datetime(2024, 2, 2, 8), **{PERIOD: "2024-02"})]
    landing = tmp_path / "landing"
    frame(spark, first).select(*RAW_COLUMNS).write.parquet(str(landing / "a" / "trips_2024-01.parquet"))
    out = str(tmp_path / "out")
    for _ in range(2):
        q = stream_clean_trips(spark, str(landing / "*" / "*.parquet"), zones, f"{out}/clean", f"{out}/q", f"{out}/ck")
        q.awaitTermination()
        jan, feb = [r for r in later if r[PERIOD] == "2024-01"], [r for r in later if r[PERIOD] == "2024-02"]
        if not (landing / "b").exists():
            frame(spark, jan).select(*RAW_COLUMNS).write.parquet(str(landing / "b" / "trips_2024-01.parquet"))
            frame(spark, feb).select(*RAW_COLUMNS).write.parquet(str(landing / "b" / "trips_2024-02.parquet"))
    got = scan_partitioned_parquet(spark, f"{out}/clean", PERIOD_CLEAN_SCHEMA)
    want = cleaning.clean_rows(frame(spark, first + later), zones)
    assert rows(got) == rows(want)
    assert [r.trip_duration for r in got.where(f"{PERIOD} = '2024-01'").collect()] == [10.0]


def test_batches_read_their_own_files_and_replays_change_nothing(spark, tables_small, tmp_path):
    zones = checked_zones(spark.read.parquet(f"{tables_small}/taxi_zones.parquet"))
    roots = f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    day = lambda d, **values: trip(pickup=dt.datetime(2024, 1, d, 9), **values)
    batches = [
        [day(1, seconds=900), day(2), day(2, fare_amount=-1.0), day(3, PULocationID=None)],
        [day(1, seconds=600), day(4), day(2, fare_amount=-1.0), day(3, PULocationID=None)],
        [day(1, seconds=700, total_amount=None), day(4, seconds=20)],
    ]

    def state():
        return [rows(scan_partitioned_parquet(spark, root, schema)) for root, schema in zip(roots, (PERIOD_CLEAN_SCHEMA, PERIOD_QUARANTINE_SCHEMA), strict=True)]

    for k, batch in enumerate(batches):
        TripMerger(f"{tmp_path}/state", zones, *roots, DEFAULT_RULES)(frame(spark, batch), k)
        seen = frame(spark, [r for b in batches[: k + 1] for r in b])
        want = [rows(cleaning.clean_rows(seen, zones)), rows(cleaning.quarantine_rows(seen, zones))]
        assert state() == want
        untouched = sorted(p for p in tmp_path.rglob("*.parquet") if "pickup_date=2024-01-02" in str(p) and "clean" in str(p))
        files = sorted(map(str, tmp_path.rglob("*.parquet")))
        TripMerger(f"{tmp_path}/state", zones, *roots, DEFAULT_RULES)(frame(spark, batch), k)
        assert sorted(map(str, tmp_path.rglob("*.parquet"))) == files
    assert untouched == [p for p in untouched if p.exists()] and len(untouched) == 1


@pytest.mark.parametrize("moves", [0, 4, 8])
def test_a_batch_stopped_while_publishing_counts_once(spark, tables_small, tmp_path, monkeypatch, moves):
    zones = checked_zones(spark.read.parquet(f"{tables_small}/taxi_zones.parquet"))
    roots = f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    batches = [[trip(seconds=900), trip(fare_amount=0.0)], [trip(seconds=600), trip(fare_amount=0.0)], [trip(pickup=dt.datetime(2024, 1, 9), fare_amount=0.0)]]
    for k, batch in enumerate(batches):
        with monkeypatch.context() as m:
            if k == 1:
                m.setattr(trips, "FileSystem", lambda spark: StoppingFileSystem(spark, moves))
                with pytest.raises(Stopped):
                    TripMerger(f"{tmp_path}/state", zones, *roots, DEFAULT_RULES)(frame(spark, batch), k)
        TripMerger(f"{tmp_path}/state", zones, *roots, DEFAULT_RULES)(frame(spark, batch), k)
        seen = frame(spark, [r for b in batches[: k + 1] for r in b])
        assert rows(scan_partitioned_parquet(spark, roots[0], PERIOD_CLEAN_SCHEMA)) == rows(cleaning.clean_rows(seen, zones))
        assert rows(scan_partitioned_parquet(spark, roots[1], PERIOD_QUARANTINE_SCHEMA)) == rows(cleaning.quarantine_rows(seen, zones))


def test_running_counts_end_exact(spark, tables_small, tmp_path):
    landing = tmp_path / "landing"
    frame(spark, [trip(), trip(), trip(fare_amount=0.0)]).select(*RAW_COLUMNS).write.parquet(
        str(landing / "a" / "trips_2024-01.parquet")
    )
    out = str(tmp_path / "out")
    stream_period_counts(spark, str(landing / "*" / "*.parquet"), f"{out}/counts", f"{out}/ck").awaitTermination()
    stream_period_counts(spark, str(landing / "*" / "*.parquet"), f"{out}/counts", f"{out}/ck").awaitTermination()
    assert [tuple(r) for r in read_period_counts(spark, f"{out}/counts").collect()] == [("2024-01", 3, 1, 1)]
    more = [trip(), trip(pickup=dt.datetime(2024, 1, 4)), trip(passenger_count=None), trip(total_amount=-2.0)]
    frame(spark, more).select(*RAW_COLUMNS).write.parquet(str(landing / "b" / "trips_2024-01.parquet"))
    stream_period_counts(spark, str(landing / "*" / "*.parquet"), f"{out}/counts", f"{out}/ck").awaitTermination()
    assert [tuple(r) for r in read_period_counts(spark, f"{out}/counts").collect()] == [("2024-01", 7, 2, 2)]
