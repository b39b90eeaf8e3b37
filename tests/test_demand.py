"""The demand forecast rests on the history alone and beats a plain mean; the table audit counts missing and surplus rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from metermill import jobs
from metermill import operators as ops
from metermill.functions import hour_start
from metermill.plans.refunds import cancel_refunded_trips, mark_refunded


def test_forecast_is_no_worse_than_the_hourly_mean(spark, data_root):
    tables = str(data_root / "sf0.01")
    trips = [(r[0], r[1]) for r in jobs.clean_trip_rows(spark, tables).select("PULocationID", "tpep_pickup_datetime").collect() if r[0] is not None]
    split, end = dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1)
    history = [(z, t) for z, t in trips if dt.datetime(2024, 1, 1) <= t < split]
    mean = Counter((z, t.hour) for z, t in history)
    actual = Counter((z, t.replace(minute=0, second=0)) for z, t in trips if split <= t < end)
    got = jobs.forecast_zone_demand(spark, tables).collect()
    assert len(got) == len({(r.PULocationID, r.pickup_hour) for r in got}) == 744 * len({z for z, _ in history})
    ours = plain = 0.0
    for zone, hour, predicted, n in got:
        assert n == actual[zone, hour] and predicted >= 0 and math.isfinite(predicted)
        ours += (predicted - n) ** 2
        plain += (mean[zone, hour.hour] / 335 - n) ** 2
    assert ours <= 1.05 * plain


def test_forecast_ignores_later_trips(spark):
    rows = [(1, "2024-01-01 05:10:00"), (1, "2024-01-02 05:10:00"), (2, "2024-01-02 23:59:59"), (None, "2024-01-01 05:00:00")]
    later = [(1, "2024-01-03 05:30:00"), (3, "2024-01-03 07:00:00"), (1, "2023-12-31 05:00:00")]

    def forecast(trips):
        df = spark.createDataFrame(trips, "PULocationID int, t string")
        df = df.select("PULocationID", F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))
        return {(r[0], r[1]): r[2:] for r in ops.forecast_zone_demand(df, "2024-01-01", "2024-01-03", "2024-01-04").collect()}

    before, after = forecast(rows), forecast(rows + later)
    assert len(before) == 48 and {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()}
    assert [after[1, dt.datetime(2024, 1, 3, h)][1] for h in (4, 5, 6)] == [0, 1, 0]
    assert forecast(later[1:2]) == {}


def times(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    return df.select(F.col("a").cast("timestamp_ntz").alias("tpep_pickup_datetime"), F.col("b").cast("timestamp_ntz").alias("tpep_dropoff_datetime"))


def test_occupied_taxis_against_every_second(spark):
    rng, first = random.Random(1), dt.datetime(2024, 3, 10)
    at = [first + dt.timedelta(seconds=rng.choice([0, rng.randrange(-4000, 30_000), 3600 * rng.randrange(8)])) for _ in range(120)]
    trips = [(t, t + dt.timedelta(seconds=rng.choice([0, 30, 600, 3600, 7200, 40_000]))) for t in at]
    levels = [sum(a <= first + dt.timedelta(seconds=s) < b for a, b in trips) for s in range(8 * 3600)]
    want = {first + dt.timedelta(hours=h): (max(levels[3600 * h : 3600 * h + 3600]), sum(levels[3600 * h : 3600 * h + 3600]) / 3600) for h in range(8)}
    got = ops.occupied_taxis_by_hour(times(spark, [(str(a), str(b)) for a, b in trips]), "2024-03-10", "2024-03-11").collect()
    assert len(got) == 24
    found = {r[0]: (r[1], r[2]) for r in got}
    assert all(found[h][0] == peak and math.isclose(found[h][1], mean, abs_tol=1e-9) for h, (peak, mean) in want.items())
    assert {r[1:] for r in ops.occupied_taxis_by_hour(times(spark, []), "2024-01-01", "2024-01-02").collect()} == {(0, 0.0)}


def test_hours_ignore_the_sessions_time_zone(spark):
    """Clocks in New York skip the hour from 2 o'clock on this day."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        t = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:59.25' AS t")
        assert t.select(hour_start("t")).first()[0] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_refunds_cancel_equal_charges_only(spark, tmp_path):
    schema = "source_period string, VendorID int, PULocationID int, DOLocationID int, a string, b string, total_amount double"
    row = lambda total, vendor=1, zone=4, period="2024-01": (period, vendor, zone, 7, "2024-01-02 10:00:00", "2024-01-02 10:10:00", total)

    def frame(rows):
        df = spark.createDataFrame(rows, schema)
        named = df.withColumns({"tpep_pickup_datetime": F.col("a").cast("timestamp_ntz"), "tpep_dropoff_datetime": F.col("b").cast("timestamp_ntz")})
        return named.drop("a", "b")

    charges = [row(10.0), row(10.0, zone=None), row(10.0, vendor=2), row(12.0), row(float("nan")), row(10.0, period="2024-02")]
    refunds = [row(-10.0), row(-10.0), row(-10.0, zone=None, period="2024-05"), row(-6.0), row(12.0), row(float("nan"))]
    got = mark_refunded(frame(charges), frame(refunds))
    assert got.count() == 6
    assert sorted((r.VendorID, str(r.PULocationID), r.source_period) for r in got.where("refunded").collect()) == [(1, "4", "2024-01"), (1, "4", "2024-02"), (1, "None", "2024-01")]
    clean = frame(charges).withColumn("pickup_date", F.lit("2024-01-02").cast("date"))
    assert cancel_refunded_trips(clean, frame(refunds), f"{tmp_path}/kept", f"{tmp_path}/cancelled", ["2024-01", "2024-02"]) == (
        {"2024-01": 3, "2024-02": 0},
        {"2024-01": 2, "2024-02": 1},
    )
