"""Each job of the library run over a folder of tables, as ``(spark, tables_dir)`` callables.

``tables_dir`` holds ``trip_records.parquet`` (raw trips of all monthly files,
stacked, with ``source_period`` naming each row's file), ``taxi_zones.parquet``
(the zone lookup) and ``landed_files.parquet`` (a listing of the landing area).
Each callable returns a DataFrame; jobs that publish outputs write them under
a fresh run folder in the session's shared folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as MF
from .. import operators as ops
from ..operators.joins import materialize
from ..plans import cleaning
from ..schemas import (
    PERIOD,
    PERIOD_CLEAN_SCHEMA,
    PERIOD_QUARANTINE_SCHEMA,
    RAW_COLUMNS,
    TRIP_KEY,
    ZONE_SCHEMA,
)
from ..session import run_folder
from ..settings import DEFAULT_RULES
from ..sources import landing
from ..sources.parquet import ROW_ID, raw_schema_check as check_schema, scan_partitioned_parquet, scan_typed_parquet, with_row_identity

# The run time stamped by the lineage job over tables, so its output is reproducible.
LINEAGE_RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def trips_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/trip_records.parquet"


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips under the declared schema, with their period first."""
    return scan_typed_parquet(spark, trips_path(tables_dir), tagged=True)


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ZONE_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/taxi_zones.parquet")


def read_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/landed_files.parquet")


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_times(read_trips(spark, tables_dir))


# ---- row-level decoders and flags -------------------------------------------------------


def flag_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir)
    return t.select(
        "PULocationID",
        "DOLocationID",
        MF.is_airport_trip("PULocationID", "DOLocationID", DEFAULT_RULES.airport_ids).alias("is_airport_trip"),
    )


def flag_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _decoded(spark, tables_dir)
    return t.select(
        "tpep_pickup_datetime", MF.is_night("tpep_pickup_datetime", DEFAULT_RULES.night_hours).alias("is_night_trip")
    )


def flag_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _decoded(spark, tables_dir)
    return t.select(
        "tpep_pickup_datetime",
        MF.is_weekend("tpep_pickup_datetime", DEFAULT_RULES.weekend_days).alias("is_weekend_trip"),
    )


def derive_pickup_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _decoded(spark, tables_dir)
    return t.select("tpep_pickup_datetime", MF.pickup_date("tpep_pickup_datetime").alias("pickup_date"))


def flag_zero_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir)
    return t.select("trip_distance", MF.is_zero_distance("trip_distance").alias("is_zero_distance_trip"))


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _decoded(spark, tables_dir)
    return t.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        MF.trip_duration("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"),
    )


def average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ops.filter_positive_duration(_decoded(spark, tables_dir))
    return t.select(
        "trip_distance",
        "trip_duration",
        MF.average_speed("trip_distance", "trip_duration").alias("average_speed"),
    )


def decode_epoch_micros(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir)
    return t.select(
        F.col("tpep_pickup_datetime").alias("pickup_us"),
        MF.decode_epoch("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_us"),
        MF.decode_epoch("tpep_dropoff_datetime").alias("tpep_dropoff_datetime"),
    )


def decode_yes_no(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir)
    return t.select("store_and_fwd_flag", MF.decode_yes_no("store_and_fwd_flag").alias("store_and_fwd_flag_bool"))


def decode_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir)
    return t.select(
        F.col("RatecodeID").alias("rate_code"),
        MF.label_code("RatecodeID", DEFAULT_RULES.rate_labels).alias("RatecodeID"),
    )


# ---- lookups ---------------------------------------------------------------------------


def lookup_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir).select(F.col("payment_type").alias("payment_code"), "payment_type")
    return ops.lookup_payment_type(t).select("payment_code", "payment_type")


def lookup_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir).select("PULocationID")
    z = read_zones(spark, tables_dir)
    return ops.lookup_dimension(t, z, "PULocationID", "LocationID", {"Zone": "Pickup_Zone"})


def lookup_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir).select("DOLocationID")
    z = read_zones(spark, tables_dir)
    return ops.lookup_dimension(t, z, "DOLocationID", "LocationID", {"Zone": "Dropoff_Zone"})


def classify_trip_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir).select("PULocationID", "DOLocationID")
    named = ops.lookup_zone_names(t, read_zones(spark, tables_dir))
    return named.select(
        "PULocationID",
        "DOLocationID",
        "Pickup_Zone",
        "Dropoff_Zone",
        MF.classify_trip_type("Pickup_Zone", "Dropoff_Zone").alias("trip_type"),
    )


# ---- enrichment and the cleaning steps -------------------------------------------------


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.enrich_trips(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def reshape_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reshape_columns(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_valid(enrich_trips(spark, tables_dir))


def drop_null_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.drop_null_required(read_trips(spark, tables_dir), DEFAULT_RULES.required)


def filter_positive_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filter_positive_duration(enrich_trips(spark, tables_dir))


def quarantine_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.quarantine_invalid(enrich_trips(spark, tables_dir))


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.unique_trips(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def stamp_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_trips(spark, tables_dir).select(PERIOD, "tpep_pickup_datetime")
    return ops.stamp_lineage(t, DEFAULT_RULES.data_version, LINEAGE_RUN_TIME)


def clean_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of every period, computed without publishing anything."""
    return cleaning.clean_rows(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def clean_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period, pickup time, zones and pickup date of every clean trip.

    Each distinct key of valid rows has one clean trip, so no row is ranked and only keys are shuffled.
    """
    keys = _decoded_with_duration(spark, tables_dir).where(ops.candidate_condition()).select(*TRIP_KEY).distinct()
    return keys.withColumn("pickup_date", MF.pickup_date("tpep_pickup_datetime"))


def project_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31 published columns of the 2024-01 clean rows."""
    trips = read_trips(spark, tables_dir).where(F.col(PERIOD) == F.lit("2024-01"))
    return ops.project_clean(cleaning.clean_rows(trips, read_zones(spark, tables_dir)), keep_period=False)


def track_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    scan = with_row_identity(read_trips(spark, tables_dir))
    decoded = ops.with_trip_duration(ops.decode_trips(scan))
    decoded = decoded.select(PERIOD, *[c for c in decoded.columns if c != PERIOD])
    out = ops.track_rejections(
        decoded,
        row_id=ROW_ID,
        output=[PERIOD, "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"],
    )
    return out


# ---- audits ---------------------------------------------------------------------------


def _decoded_with_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_trip_duration(ops.decode_times(read_trips(spark, tables_dir)))


def raw_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_schema(spark, [trips_path(tables_dir)])


# ---- reports over clean rows ----------------------------------------------------------


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_trip_summary(clean_trip_rows(spark, tables_dir))


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.zone_pair_trip_counts(clean_trip_rows(spark, tables_dir))


def hourly_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand profile of clean pickups per period, zone and hour of day."""
    return ops.hourly_zone_demand(clean_trip_rows(spark, tables_dir))


def monthly_revenue_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of clean trips per period and payment label."""
    return ops.monthly_revenue_by_payment_type(clean_trip_rows(spark, tables_dir))


def route_outlier_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips out of line with others on their route; the clean rows are stored once, as they are read twice."""
    columns = [PERIOD, "tpep_pickup_datetime", "PULocationID", "DOLocationID", *ops.OUTLIER_MEASURES]
    return ops.route_outlier_trips(materialize(clean_trip_rows(spark, tables_dir).select(*columns)))


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickups per zone in December 2024, forecast from the eleven months before."""
    clean = materialize(clean_trip_keys(spark, tables_dir).select("PULocationID", "tpep_pickup_datetime"))
    return ops.forecast_zone_demand(clean, "2024-01-01", "2024-12-01", "2025-01-01")


def estimate_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the trips of December 2024 should have cost by those of the eleven months before, beside what they did."""
    columns = [PERIOD, "tpep_pickup_datetime", "PULocationID", "DOLocationID", "RatecodeID", "trip_distance", "trip_duration", "fare_amount"]
    return ops.estimate_fares(materialize(clean_trip_rows(spark, tables_dir).select(*columns)), "2024-01-01", "2024-12-01", "2025-01-01")


def occupied_taxis_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxis with passengers in every hour of 2024, at the peak and on average."""
    return ops.occupied_taxis_by_hour(clean_trip_rows(spark, tables_dir), "2024-01-01", "2025-01-01")


def profile_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of every column of each monthly delivery, before cleaning."""
    return ops.profile_raw_trips(read_trips(spark, tables_dir))


def approx_zone_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_zone_speed_quantiles(clean_trip_rows(spark, tables_dir))


def approx_daily_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_daily_distinct_routes(clean_trip_keys(spark, tables_dir))


# ---- landing area ---------------------------------------------------------------------


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods from 2023-11 to 2025-02 under ``/data/raw`` whose file the listing lacks."""
    manifest = landing.period_manifest(spark, "2023-11", "2025-02", "/data/raw")
    return landing.pending_files(manifest, read_listing(spark, tables_dir)).select("period", "path")


def scan_typed_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir)


# ---- publishing -----------------------------------------------------------------------


def _backfill(spark: SparkSession, tables_dir: str, name: str):
    out = run_folder(spark, name)
    clean_root, quarantine_root = f"{out}/clean", f"{out}/quarantine"
    report = cleaning.backfill_periods(read_trips(spark, tables_dir), read_zones(spark, tables_dir), clean_root, quarantine_root)
    return clean_root, quarantine_root, report


def backfill_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every period, then read the clean root back."""
    clean_root, _, _ = _backfill(spark, tables_dir, "backfill")
    return scan_partitioned_parquet(spark, clean_root, PERIOD_CLEAN_SCHEMA)


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly job run for each period's file; the published clean rows read back."""
    out = run_folder(spark, "clean")
    clean_root, quarantine_root = f"{out}/clean", f"{out}/quarantine"
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)

    def monthly(period: str) -> None:
        cleaning.clean_trips(trips.where(F.col(PERIOD) == F.lit(period)), zones, period, clean_root, quarantine_root)

    # Monthly jobs are independent; submitting several at once keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(monthly, cleaning.present_periods(trips)))
    return scan_partitioned_parquet(spark, clean_root, PERIOD_CLEAN_SCHEMA)


def write_clean_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean_root, _, _ = _backfill(spark, tables_dir, "write-clean")
    return scan_partitioned_parquet(spark, clean_root, PERIOD_CLEAN_SCHEMA)


def write_quarantine_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantine_root, _ = _backfill(spark, tables_dir, "write-quarantine")
    return scan_partitioned_parquet(spark, quarantine_root, PERIOD_QUARANTINE_SCHEMA)


def scan_partitioned_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the 2024-01 clean rows, then read that period's folder back."""
    out = run_folder(spark, "scan-partitioned")
    trips = read_trips(spark, tables_dir).where(F.col(PERIOD) == F.lit("2024-01"))
    cleaning.clean_trips(trips, read_zones(spark, tables_dir), "2024-01", f"{out}/clean", f"{out}/quarantine")
    return scan_partitioned_parquet(spark, f"{out}/clean", PERIOD_CLEAN_SCHEMA, period="2024-01")
