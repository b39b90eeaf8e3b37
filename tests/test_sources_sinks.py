"""Round trips through the file and database sources and sinks."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metermill.plans import cleaning
from metermill.schemas import PERIOD, PERIOD_CLEAN_SCHEMA
from metermill.sinks.parquet import stage_partitioned, write_periods
from metermill.sources import (
    ingest_files,
    list_landing,
    pending_files,
    period_manifest,
    raw_schema_check,
    scan_partitioned_parquet,
    scan_periods,
)

from .test_edge_rows import frame, trip

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def files_under(path: str) -> set[str]:
    out = set()
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                out.add(os.path.relpath(os.path.join(root, n), path))
    return out


@pytest.fixture(scope="module")
def zones(spark, tables_small):
    return spark.read.parquet(f"{tables_small}/taxi_zones.parquet")


def two_periods(spark, zones, jan_days=(3, 4)):
    rows = [trip(pickup=dt.datetime(2024, 1, d, 12)) for d in jan_days]
    rows += [trip(pickup=dt.datetime(2024, 2, 10, 12), **{PERIOD: "2024-02"})]
    return cleaning.clean_rows(frame(spark, rows), zones)


def test_rewriting_a_period_replaces_it_whole_and_leaves_others(spark, zones, tmp_path):
    root = str(tmp_path / "clean")
    write_periods(two_periods(spark, zones, (3, 4)), root, ["2024-01", "2024-02"])
    feb_before = {f for f in files_under(root) if f.startswith("source_period=2024-02")}
    write_periods(two_periods(spark, zones, (5,)), root, ["2024-01"])
    back = scan_partitioned_parquet(spark, root, PERIOD_CLEAN_SCHEMA)
    days = sorted((r[PERIOD], r.pickup_date.day) for r in back.select(PERIOD, "pickup_date").collect())
    assert days == [("2024-01", 5), ("2024-02", 10)]
    assert {f for f in files_under(root) if f.startswith("source_period=2024-02")} == feb_before
    assert not os.path.exists(os.path.join(root, "source_period=2024-01", "pickup_date=2024-01-03"))


def test_a_stopped_write_is_invisible(spark, zones, tmp_path):
    root = str(tmp_path / "clean")
    write_periods(two_periods(spark, zones), root, ["2024-01", "2024-02"])
    stage_partitioned(two_periods(spark, zones, (20, 21, 22)), root, ["2024-01"], "stopped")
    assert scan_partitioned_parquet(spark, root, PERIOD_CLEAN_SCHEMA).count() == 3


def test_period_without_rows_ends_empty_and_reads_as_zero_rows(spark, zones, tmp_path):
    root = str(tmp_path / "clean")
    write_periods(two_periods(spark, zones), root, ["2024-01", "2024-02"])
    write_periods(two_periods(spark, zones).where(F.lit(False)), root, ["2024-02"])
    assert scan_partitioned_parquet(spark, root, PERIOD_CLEAN_SCHEMA, period="2024-02").count() == 0
    assert scan_partitioned_parquet(spark, root, PERIOD_CLEAN_SCHEMA).count() == 2


def test_null_pickup_dates_go_to_the_default_partition(spark, zones, tmp_path):
    rows = [trip(pickup=None, seconds=None, fare_amount=-1.0), trip(fare_amount=-2.0)]
    quarantine = cleaning.quarantine_rows(frame(spark, rows), zones)
    root = str(tmp_path / "q")
    write_periods(quarantine, root, ["2024-01"])
    from metermill.schemas import PERIOD_QUARANTINE_SCHEMA

    back = scan_partitioned_parquet(spark, root, PERIOD_QUARANTINE_SCHEMA)
    assert sorted(str(r.pickup_date) for r in back.collect()) == ["2024-01-03", "None"]


def test_date_filter_prunes_folders(spark, zones, tmp_path):
    root = str(tmp_path / "clean")
    write_periods(two_periods(spark, zones), root, ["2024-01", "2024-02"])
    df = scan_partitioned_parquet(spark, root, PERIOD_CLEAN_SCHEMA).where(F.col("pickup_date") == dt.date(2024, 1, 4))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert df.count() == 1


def test_scan_periods_reports_absent_months_and_tags_rows_by_file(spark, tmp_path):
    root = tmp_path / "raw"
    for period, n in (("2024-01", 2), ("2024-02", 1), ("2024-04", 3)):
        folder = root / period[:4] / period[5:7]
        folder.mkdir(parents=True)
        table = pa.table({"VendorID": pa.array([1] * n, pa.int32()), "tpep_pickup_datetime": pa.array([1] * n, pa.int64())})
        pq.write_table(table, folder / f"trips_{period}.parquet")
    scan = scan_periods(spark, str(root), "2024-01", "2024-04")
    assert scan.missing == ["2024-03"]
    counts = {r[0]: r[1] for r in scan.trips.groupBy(PERIOD).count().collect()}
    assert counts == {"2024-01": 2, "2024-02": 1, "2024-04": 3}
    assert scan.trips.where(F.col("airport_fee").isNotNull()).count() == 0


def test_raw_schema_check_names_each_difference(spark, tmp_path):
    # A made-up raw file: a lower-cased id, a 32-bit count, a text distance, no airport fee, one extra column.
    table = pa.table(
        {
            "vendorid": pa.array([1], pa.int32()),
            "passenger_count": pa.array([1], pa.int32()),
            "trip_distance": pa.array(["1.0"], pa.string()),
            "extra_column": pa.array([1], pa.int64()),
        }
    )
    path = str(tmp_path / "trips_2024-01.parquet")
    pq.write_table(table, path)
    found = {(r.column, r.status) for r in raw_schema_check(spark, [path]).collect()}
    assert ("VendorID", "renamed_by_case") in found
    assert ("passenger_count", "widened") in found
    assert ("trip_distance", "mistyped") in found
    assert ("airport_fee", "missing") in found
    assert (None, "undeclared") in found


def test_pending_files_compares_plain_paths(spark):
    manifest = period_manifest(spark, "2024-01", "2024-04", "/data/raw")
    listing = spark.createDataFrame(
        [
            ("file:///data/raw/2024/01/trips_2024-01.parquet", 5, dt.datetime(2024, 2, 1)),
            ("file:/data/raw/2024/02/trips_2024-02.parquet", 0, dt.datetime(2024, 3, 1)),
            ("/data/raw/2024/02/trips_2024-02.parquet", 0, dt.datetime(2024, 3, 1)),
            ("/data/raw/2024/03/TRIPS_2024-03.PARQUET", 5, dt.datetime(2024, 4, 1)),
        ],
        "path string, length long, modification_time timestamp",
    )
    got = sorted(tuple(r) for r in pending_files(manifest, listing).select("period", "path").collect())
    assert got == [
        ("2024-03", "/data/raw/2024/03/trips_2024-03.parquet"),
        ("2024-04", "/data/raw/2024/04/trips_2024-04.parquet"),
    ]


def test_ingest_fetches_new_files_skips_landed_ones_and_records_failures(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for p in ("2024-01", "2024-02"):
        (source / f"trips_{p}.parquet").write_bytes(b"PAR1" + p.encode() + b"PAR1")
    landing = tmp_path / "landing"
    (landing / "2024" / "02").mkdir(parents=True)
    (landing / "2024" / "02" / "trips_2024-02.parquet").write_bytes(b"x")
    manifest = period_manifest(spark, "2024-01", "2024-03", str(landing), f"file://{source}/trips_{{period}}.parquet")
    pending = pending_files(manifest, list_landing(spark, str(landing)))
    status = {r.period: (r.status, r.bytes) for r in ingest_files(pending).collect()}
    assert status["2024-01"] == ("downloaded", 15)
    assert status["2024-03"][0] == "failed"
    assert "2024-02" not in status
    assert (landing / "2024" / "01" / "trips_2024-01.parquet").read_bytes() == b"PAR12024-01PAR1"
    assert not [p for p in (landing / "2024" / "01").iterdir() if p.name.endswith(".tmp")]


def test_backfill_reports_missing_periods_and_counts_in_chunks(spark, zones, tmp_path):
    rows = [trip(), trip(VendorID=2), trip(fare_amount=-1.0), trip(passenger_count=None)]
    rows += [trip(pickup=dt.datetime(2024, 2, 10, 12), **{PERIOD: "2024-02"})]
    report = cleaning.backfill_periods(
        frame(spark, rows), zones, str(tmp_path / "c"), str(tmp_path / "q"),
        periods=["2024-01", "2024-02", "2024-05"], periods_per_job=1,
    )
    assert report.missing == ["2024-05"]
    assert report.published == ["2024-01", "2024-02"]
    assert report.counts["2024-01"] == {"n_raw": 4, "n_clean": 1, "n_quarantine": 1}
    assert report.counts["2024-02"] == {"n_raw": 1, "n_clean": 1, "n_quarantine": 0}


def test_named_period_without_input_keeps_its_earlier_output(spark, zones, tmp_path):
    clean_root, quarantine_root = str(tmp_path / "c"), str(tmp_path / "q")
    first = cleaning.backfill_periods(frame(spark, [trip()]), zones, clean_root, quarantine_root)
    assert first.published == ["2024-01"]
    feb = frame(spark, [trip(pickup=dt.datetime(2024, 2, 10, 12), **{PERIOD: "2024-02"})])
    again = cleaning.backfill_periods(feb, zones, clean_root, quarantine_root, periods=["2024-01", "2024-02"])
    assert again.missing == ["2024-01"] and again.published == ["2024-02"]
    back = scan_partitioned_parquet(spark, clean_root, PERIOD_CLEAN_SCHEMA)
    assert sorted(r[PERIOD] for r in back.collect()) == ["2024-01", "2024-02"]
