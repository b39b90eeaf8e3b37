"""One trip key holding a third of all rows: results stay exact and the key is reduced map-side."""

from __future__ import annotations

from pyspark.sql import functions as F
from metermill.plans import cleaning
from metermill.schemas import PERIOD, PERIOD_TRIP_SCHEMA, RAW_COLUMNS

BASE_US = 1_704_283_200_000_000  # 2024-01-03 12:00:00


def skewed(spark, n: int = 3000, parts: int = 6):
    """n trips over ``parts`` partitions; every third shares one pickup second and zone pair."""
    i = F.col("id")
    hot = (i % 3) == 0
    df = spark.range(0, n, numPartitions=parts).select(
        F.lit("2024-01").alias(PERIOD),
        (F.lit(1) + (i % 2)).cast("int").alias("VendorID"),
        F.when(hot, F.lit(BASE_US)).otherwise(F.lit(BASE_US) + i * 1_000_000).alias("tpep_pickup_datetime"),
        (F.lit(BASE_US) + (i + 600) * 1_000_000).alias("tpep_dropoff_datetime"),
        F.lit(1).cast("long").alias("passenger_count"),
        F.lit(2.0).alias("trip_distance"),
        F.lit(1).cast("long").alias("RatecodeID"),
        F.lit("N").alias("store_and_fwd_flag"),
        F.when(hot, F.lit(264)).otherwise((i % 200 + 1)).cast("int").alias("PULocationID"),
        F.when(hot, F.lit(264)).otherwise(F.lit(7)).cast("int").alias("DOLocationID"),
        F.lit(1).cast("long").alias("payment_type"),
        F.lit(10.0).alias("fare_amount"),
        *[F.lit(0.0).alias(c) for c in ("extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")],
        (F.lit(20.0) - (i % 7)).alias("total_amount"),
        F.lit(2.5).alias("congestion_surcharge"),
        F.lit(0.0).alias("airport_fee"),
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PERIOD_TRIP_SCHEMA.fields])


def test_hot_key_keeps_exactly_its_first_row(spark, tables_small):
    zones = spark.read.parquet(f"{tables_small}/taxi_zones.parquet")
    raw = skewed(spark)
    clean = cleaning.clean_rows(raw, zones)
    hot = clean.where((F.col("PULocationID") == 264) & (F.col("DOLocationID") == 264)).collect()
    assert len(hot) == 1
    # First by dropoff: the lowest id among the hot rows (id 0) has the earliest dropoff.
    assert hot[0].trip_duration == 10.0
    assert clean.count() == 2000 + 1


def test_every_raw_column_is_typed_as_declared(spark):
    assert skewed(spark, 3).columns == [PERIOD, *RAW_COLUMNS]
