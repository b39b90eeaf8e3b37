"""Estimated fares follow the tariff of earlier trips and err less than the usual fare of similar trips."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metermill import jobs
from metermill import operators as ops

SPLIT = dt.datetime(2024, 12, 1)


def nearest(x):
    return x if math.isinf(x) or math.isnan(x) else math.floor(x + 0.5)


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2]


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01"])
def test_errs_less_than_the_median_of_similar_trips(spark, data_root, tables):
    columns = ["source_period", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount"]
    clean = jobs.clean_trip_rows(spark, str(data_root / tables)).select(*columns, "RatecodeID", "trip_distance", "trip_duration").collect()
    similar, plain = defaultdict(list), {}
    kind = lambda r: (r.RatecodeID, nearest(r.trip_distance), nearest(r.trip_duration / 5))
    for r in clean:
        if dt.datetime(2024, 1, 1) <= r.tpep_pickup_datetime < SPLIT and not math.isnan(r.fare_amount):
            similar[kind(r)].append(r.fare_amount)
    overall = lower_median([fare for fares in similar.values() for fare in fares])
    for r in clean:
        if SPLIT <= r.tpep_pickup_datetime < dt.datetime(2025, 1, 1):
            plain[r[:4]] = (r.fare_amount, lower_median(similar.get(kind(r)) or [overall]))
    got = jobs.estimate_fares(spark, str(data_root / tables)).collect()
    assert len(got) == len(plain) and {tuple(r[:4]) for r in got} == set(plain)
    assert all(r.estimated_fare is not None and 0 <= r.estimated_fare < math.inf for r in got)
    error = sum(abs(r.estimated_fare - r.fare_amount) for r in got if not math.isnan(r.fare_amount))
    assert error <= 0.8 * sum(abs(fare - usual) for fare, usual in plain.values() if not math.isnan(fare))


def trips(spark, rows):
    """Rows (day, rate, miles, minutes, fare) as clean trips."""
    df = spark.createDataFrame(rows, "day string, RatecodeID string, trip_distance double, trip_duration double, fare_amount double")
    return df.select(
        F.lit("2024-01").alias("source_period"), F.col("day").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.lit(1).alias("PULocationID"), F.lit(2).alias("DOLocationID"), *df.columns[1:],
    )


def estimates(spark, rows):
    found = ops.estimate_fares(trips(spark, rows), "2024-01-01", "2024-02-01", "2024-03-01").collect()
    return {r.tpep_pickup_datetime.day: r.estimated_fare for r in found}


def test_learns_the_tariff_whatever_single_fares_say(spark):
    metered = [("2024-01-05", None, m / 2, float(t), 3 + 2 * (m / 2) + 0.5 * t) for m in range(1, 40) for t in range(1, 60, 2)]
    flat = [("2024-01-06", "flat", m / 2, float(t), 70.0) for m in range(20, 40) for t in range(30, 60, 3)]
    broken = [("2024-01-07", None, 5e4, 10.0, 200.0), ("2024-01-08", None, 3.2, 11.0, 9999.0), ("2024-01-09", None, 3.2, 11.0, float("nan")), ("2023-12-31", "new", 1.0, 1.0, 1.0)]
    asked = [("2024-02-01", None, 4.0, 20.0, 1.0), ("2024-02-02", "flat", 12.0, 33.0, 1.0), ("2024-02-03", None, 9e5, 5.0, 1.0)]
    asked += [("2024-02-04", "new", 3.0, 5.0, float("nan")), ("2024-02-05", None, float("nan"), 5.0, 1.0), ("2024-03-01", None, 1.0, 1.0, 1.0)]
    got = estimates(spark, metered + flat + broken + asked)
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert abs(got[1] - 21) < 0.3 and abs(got[2] - 70) < 0.02 and got[3] == got[5] == 200
    assert 0 < got[4] < 71


def test_no_history_no_estimates(spark):
    asked = ("2024-02-01", None, 4.0, 20.0, 1.0)
    assert estimates(spark, [asked, ("2024-01-05", None, 4.0, 20.0, float("nan"))]) == {}
    assert estimates(spark, [asked, ("2024-01-05", "other", 4.0, 20.0, 8.0)]) == {1: 8.0}
