"""Hand-made trips at the boundaries of every rule, through the whole cleaning plan."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from metermill import operators as ops
from metermill.plans import cleaning
from metermill.schemas import PERIOD, PERIOD_TRIP_SCHEMA
from metermill.sources.parquet import ROW_ID

EPOCH = dt.datetime(1970, 1, 1)


def us(t: dt.datetime) -> int:
    return int((t - EPOCH).total_seconds()) * 1_000_000 + t.microsecond


BASE_PICKUP = dt.datetime(2024, 1, 3, 12, 0, 0)  # a Wednesday


def trip(pickup=BASE_PICKUP, seconds=600, **over):
    """A valid base trip: 1 passenger, 2 miles, fare 10, total 14, zone 4 to 7, card, standard rate."""
    row = {
        PERIOD: "2024-01",
        "VendorID": 1,
        "tpep_pickup_datetime": us(pickup) if pickup is not None else None,
        "tpep_dropoff_datetime": us(pickup + dt.timedelta(seconds=seconds)) if pickup is not None and seconds is not None else None,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 4,
        "DOLocationID": 7,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 14.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
    }
    row.update(over)
    return row


def frame(spark, rows):
    data = [tuple(r[f.name] for f in PERIOD_TRIP_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, PERIOD_TRIP_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark, tables_small):
    return spark.read.parquet(f"{tables_small}/taxi_zones.parquet")


def minute(i: int) -> dt.datetime:
    return BASE_PICKUP + dt.timedelta(minutes=7 * i)


def clean_of(spark, zones, rows):
    return cleaning.clean_rows(frame(spark, rows), zones).collect()


def quarantine_of(spark, zones, rows):
    return cleaning.quarantine_rows(frame(spark, rows), zones).collect()


def test_base_trip_is_clean(spark, zones):
    [row] = clean_of(spark, zones, [trip()])
    assert row.trip_duration == 10.0
    assert row.average_speed == 12.0
    assert row.trip_type == "InterZone"
    assert not any([row.is_airport_trip, row.is_night_trip, row.is_weekend_trip, row.is_zero_distance_trip])
    assert row.store_and_fwd_flag_bool is False
    assert row.payment_type == "Credit card" and row.RatecodeID == "Standard rate"
    assert row.data_version == "v1.0"
    assert row.pickup_date == dt.date(2024, 1, 3)
    assert row.tpep_pickup_datetime == BASE_PICKUP


@pytest.mark.parametrize("seconds", [-120, 0, 29, None])
def test_short_or_unknown_durations_reach_neither_output(spark, zones, seconds):
    rows = [trip(seconds=seconds)]
    assert clean_of(spark, zones, rows) == []
    assert quarantine_of(spark, zones, rows) == []


@pytest.mark.parametrize("seconds,minutes,speed", [(30, 1.0, 120.0), (89, 1.0, 120.0), (90, 2.0, 60.0), (150, 3.0, 40.0)])
def test_duration_rounds_half_up_and_speed_divides_whole_minutes(spark, zones, seconds, minutes, speed):
    [row] = clean_of(spark, zones, [trip(seconds=seconds)])
    assert row.trip_duration == minutes
    assert row.average_speed == speed


def test_fractions_of_a_second_are_truncated_before_the_duration(spark, zones):
    start = BASE_PICKUP + dt.timedelta(microseconds=900_000)
    r = trip()
    r["tpep_pickup_datetime"] = us(start)
    r["tpep_dropoff_datetime"] = us(BASE_PICKUP + dt.timedelta(seconds=30, microseconds=100_000))
    [row] = clean_of(spark, zones, [r])
    assert row.trip_duration == 1.0
    assert row.tpep_pickup_datetime == BASE_PICKUP


def test_night_hours_boundaries(spark, zones):
    times = [(6, 59, 59, True), (7, 0, 0, False), (19, 59, 59, False), (20, 0, 0, True)]
    rows = [trip(pickup=dt.datetime(2024, 1, 3, h, m, s)) for h, m, s, _ in times]
    got = {r.tpep_pickup_datetime.time(): r.is_night_trip for r in clean_of(spark, zones, rows)}
    assert got == {dt.time(h, m, s): flag for h, m, s, flag in times}


def test_weekend_is_friday_and_saturday(spark, zones):
    rows = [trip(pickup=dt.datetime(2024, 1, d, 12)) for d in (5, 6, 7)]
    got = {r.pickup_date.day: r.is_weekend_trip for r in clean_of(spark, zones, rows)}
    assert got == {5: True, 6: True, 7: False}


def test_zone_140_counts_as_airport(spark, zones):
    rows = [trip(pickup=minute(0), DOLocationID=140), trip(pickup=minute(1), PULocationID=140)]
    assert all(r.is_airport_trip for r in clean_of(spark, zones, rows))


def test_null_zones_give_null_names_and_interzone(spark, zones):
    [row] = clean_of(spark, zones, [trip(PULocationID=None, DOLocationID=None)])
    assert row.Pickup_Zone is None and row.Dropoff_Zone is None
    assert row.trip_type == "InterZone" and row.is_airport_trip is False


@pytest.mark.parametrize("pu,do,kind", [(56, 57, "IntraZone"), (264, 265, "IntraZone"), (999, 999, "InterZone")])
def test_names_not_ids_decide_trip_type(spark, zones, pu, do, kind):
    [row] = clean_of(spark, zones, [trip(PULocationID=pu, DOLocationID=do)])
    assert row.trip_type == kind


def test_flag_spellings(spark, zones):
    rows = [trip(pickup=minute(i), store_and_fwd_flag=f) for i, f in enumerate(["Y", "y", None, " N", ""])]
    got = sorted((r.tpep_pickup_datetime, r.store_and_fwd_flag_bool) for r in clean_of(spark, zones, rows))
    assert [b for _, b in got] == [True, None, None, None, None]


def test_code_labels(spark, zones):
    rows = [
        trip(pickup=minute(0), payment_type=0, RatecodeID=99),
        trip(pickup=minute(1), payment_type=7, RatecodeID=7),
        trip(pickup=minute(2), payment_type=None, RatecodeID=None),
    ]
    got = sorted((r.tpep_pickup_datetime, r.payment_type, r.RatecodeID) for r in clean_of(spark, zones, rows))
    assert [(p, rc) for _, p, rc in got] == [("Flex Fare trip", "Null/Unknown"), (None, None), (None, None)]


def test_zero_distance_is_quarantined_and_flagged(spark, zones):
    rows = [trip(trip_distance=0.0), trip(pickup=minute(1), trip_distance=-0.0)]
    assert clean_of(spark, zones, rows) == []
    got = quarantine_of(spark, zones, rows)
    assert len(got) == 2 and all(r.is_zero_distance_trip for r in got)


def test_null_measure_alone_reaches_neither_output(spark, zones):
    rows = [trip(passenger_count=None)]
    assert clean_of(spark, zones, rows) == [] and quarantine_of(spark, zones, rows) == []


def test_null_measure_with_a_negative_one_is_quarantined(spark, zones):
    assert len(quarantine_of(spark, zones, [trip(passenger_count=None, fare_amount=-5.0)])) == 1


def test_nan_fare_is_valid(spark, zones):
    [row] = clean_of(spark, zones, [trip(fare_amount=float("nan"))])
    assert math.isnan(row.fare_amount)


def test_twin_in_same_second_keeps_the_lower_vendor(spark, zones):
    rows = [trip(VendorID=2), trip(VendorID=1)]
    [row] = clean_of(spark, zones, rows)
    assert row.VendorID == 1


def test_survivor_is_first_by_dropoff_then_vendor_then_total(spark, zones):
    rows = [trip(seconds=700, VendorID=1), trip(seconds=600, VendorID=2, total_amount=20.0), trip(seconds=600, VendorID=2, total_amount=15.0)]
    [row] = clean_of(spark, zones, rows)
    assert (row.trip_duration, row.VendorID, row.total_amount) == (10.0, 2, 15.0)


def test_invalid_twin_never_displaces_a_valid_one(spark, zones):
    rows = [trip(fare_amount=0.0, VendorID=1), trip(VendorID=2)]
    assert [r.VendorID for r in clean_of(spark, zones, rows)] == [2]
    assert [r.VendorID for r in quarantine_of(spark, zones, rows)] == [1]


def test_identical_invalid_rows_are_all_quarantined(spark, zones):
    rows = [trip(total_amount=-14.0), trip(total_amount=-14.0)]
    assert len(quarantine_of(spark, zones, rows)) == 2


def test_same_trip_in_two_periods_is_kept_in_each(spark, zones):
    rows = [trip(), trip(**{PERIOD: "2024-02"})]
    assert sorted(r[PERIOD] for r in clean_of(spark, zones, rows)) == ["2024-01", "2024-02"]


def test_track_rejections_gives_every_row_one_disposition(spark, zones):
    rows = [
        trip(pickup=minute(0)),
        trip(pickup=minute(0), VendorID=2),
        trip(pickup=minute(1), fare_amount=-1.0),
        trip(pickup=minute(2), passenger_count=None),
        trip(pickup=minute(3), seconds=10),
        trip(pickup=minute(0)),
    ]
    df = frame(spark, rows).withColumn(ROW_ID[0], F.lit(0).cast("long")).withColumn(
        ROW_ID[1], F.monotonically_increasing_id()
    )
    decoded = ops.with_trip_duration(ops.decode_trips(df))
    out = ops.track_rejections(decoded, ROW_ID, output=[PERIOD, "VendorID"]).collect()
    got = sorted((r.disposition, r.VendorID, tuple(r.reject_reasons)) for r in out)
    assert got == [
        ("bad_duration", 1, ("trip_duration_not_positive",)),
        ("clean", 1, ()),
        ("duplicate", 1, ("duplicate",)),
        ("duplicate", 2, ("duplicate",)),
        ("null_measure", 1, ("passenger_count_null",)),
        ("quarantine", 1, ("fare_amount_not_positive",)),
    ]


def test_results_do_not_depend_on_the_session_time_zone(spark, zones):
    rows = [trip(pickup=dt.datetime(2024, 3, 10, 2, 30), seconds=1200), trip(pickup=dt.datetime(2024, 11, 3, 1, 30), seconds=1800)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = cleaning.clean_rows(frame(spark, rows), zones).drop("ingestion_timestamp").collect()
            results.append(sorted(tuple(r) for r in got))
        assert results[0] == results[1] == results[2]
        assert sorted(r[13] for r in results[0]) == [20.0, 30.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_zone_key_is_refused(spark, zones):
    doubled = zones.unionByName(zones.where(F.col("LocationID") == 4))
    with pytest.raises(ops.DuplicateDimensionKey):
        cleaning.clean_rows(frame(spark, [trip()]), doubled).collect()
