"""The physical plans have the shape the design relies on at scale."""

from __future__ import annotations

import re
import threading

from metermill import jobs
from metermill.plans import cleaning
from metermill.sinks.parquet import stage_partitioned


#: Both outputs of a backfill are planned at once, and the length setting belongs to their one session.
_SETTING = threading.Lock()


def plan_of(df) -> str:
    spark = df.sparkSession
    with _SETTING:
        before = spark.conf.get("spark.sql.maxMetadataStringLength")
        spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
        try:
            return df._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.maxMetadataStringLength", before)


def shuffles(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]


def test_clean_plan_pushes_validity_into_the_scan(spark, tables_small):
    plan = plan_of(jobs.clean_trip_rows(spark, tables_small))
    scan = [line for line in plan.splitlines() if "trip_records.parquet" in line][0]
    for measure in ("passenger_count", "fare_amount", "total_amount", "trip_distance"):
        assert f"GreaterThan({measure}," in scan


def test_clean_plan_has_one_shuffle_reduced_map_side(spark, tables_small):
    plan = plan_of(jobs.clean_trip_rows(spark, tables_small))
    assert len(shuffles(plan)) == 1
    assert "row_number(), 1, Partial" in plan and "row_number(), 1, Final" in plan
    partial = plan.index("row_number(), 1, Partial")
    exchange = plan.index("Exchange hashpartitioning")
    assert exchange < partial, "the partial group limit must run below (before) the shuffle"


def test_deduplication_sorts_by_the_pickup_time_before_the_period(spark, tables_small):
    plan = plan_of(jobs.clean_trip_rows(spark, tables_small))
    sorted_by = re.findall(r"Sort \[(\w+)#", plan)
    assert sorted_by and set(sorted_by) == {"tpep_pickup_datetime"}


def test_zone_and_payment_lookups_are_broadcast(spark, tables_small):
    plan = plan_of(jobs.enrich_trips(spark, tables_small))
    assert len(re.findall(r"BroadcastHashJoin .*LeftOuter", plan)) == 3
    assert not shuffles(plan)
    assert "SortMergeJoin" not in plan


def test_quarantine_needs_no_shuffle(spark, tables_small):
    plan = plan_of(jobs.quarantine_invalid(spark, tables_small))
    assert not shuffles(plan)
    assert "Or(LessThanOrEqual(" in plan


def test_backfill_pushes_both_filters_into_the_scan(spark, tables_small, tmp_path, monkeypatch):
    plans = {}

    def stage(df, root, *args):
        plans[root.rsplit("/", 1)[1]] = plan_of(df)
        return stage_partitioned(df, root, *args)

    monkeypatch.setattr(cleaning, "stage_partitioned", stage)
    zones = jobs.read_zones(spark, tables_small)
    cleaning.backfill_periods(jobs.read_trips(spark, tables_small), zones, f"{tmp_path}/clean", f"{tmp_path}/quarantine", ["2024-02"])
    assert "GreaterThan(fare_amount," in plans["clean"]
    assert "LessThanOrEqual(fare_amount," in plans["quarantine"].split("PushedFilters")[1]


def test_projection_is_pruned_at_the_scan(spark, tables_small):
    plan = plan_of(jobs.flag_airport(spark, tables_small))
    scan = [line for line in plan.splitlines() if "trip_records.parquet" in line][0]
    assert "ReadSchema: struct<PULocationID:int,DOLocationID:int>" in scan
