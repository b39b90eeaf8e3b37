"""Only new and redelivered months are cleaned, also after a stop."""

from __future__ import annotations

import pytest

from metermill.plans import changes
from metermill.schemas import PERIOD_CLEAN_SCHEMA, RAW_TRIP_SCHEMA
from metermill.sources.parquet import scan_partitioned_parquet

from .test_edge_rows import frame, trip


def deliver(spark, folder, month, n):
    trips = frame(spark, [trip(PULocationID=k + 1) for k in range(n)]).select(*RAW_TRIP_SCHEMA.fieldNames())
    trips.coalesce(1).write.mode("overwrite").parquet(f"{folder}/raw/trips_{month}.parquet")


def test_changed_months(spark, tables_small, tmp_path, monkeypatch):
    zones = spark.read.parquet(f"{tables_small}/taxi_zones.parquet")

    def run():
        r = changes.backfill_changed_periods(spark, f"{tmp_path}/raw", zones, f"{tmp_path}/clean", f"{tmp_path}/quarantine", periods_per_job=1)
        return r.new, r.redelivered, r.unchanged

    def published():
        rows = scan_partitioned_parquet(spark, f"{tmp_path}/clean", PERIOD_CLEAN_SCHEMA).groupBy("source_period").agg({"*": "count", "ingestion_timestamp": "max"})
        return {r[0]: (r[1], r[2]) for r in rows.select("source_period", "count(1)", "max(ingestion_timestamp)").collect()}

    assert run() == ([], [], [])
    deliver(spark, tmp_path, "2024-01", 3)
    deliver(spark, tmp_path, "2024-02", 4)
    assert run() == (["2024-01", "2024-02"], [], [])
    first = published()
    deliver(spark, tmp_path, "2024-02", 2)
    deliver(spark, tmp_path, "2024-03", 5)
    backfill = changes.backfill_periods

    def stop_at_march(*args, **named):
        if "2024-03" in named["periods"]:
            raise KeyboardInterrupt
        return backfill(*args, **named)

    with monkeypatch.context() as m:
        m.setattr(changes, "backfill_periods", stop_at_march)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert run() == (["2024-03"], [], ["2024-01", "2024-02"])
    now = published()
    assert {p: n for p, (n, _) in now.items()} == {"2024-01": 3, "2024-02": 2, "2024-03": 5}
    assert now["2024-01"] == first["2024-01"]
    assert run() == ([], [], ["2024-01", "2024-02", "2024-03"])


def test_two_files_of_one_month_are_an_error(spark, tmp_path):
    deliver(spark, tmp_path, "2024-01", 1)
    deliver(spark, f"{tmp_path}/raw", "2024-01", 1)
    with pytest.raises(ValueError, match="more than one raw file"):
        changes.deliveries(spark, f"{tmp_path}/raw")
