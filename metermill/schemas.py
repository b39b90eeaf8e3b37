"""Schemas, column layouts and code tables of the trip-record job.

Raw trip files are read under one declared 19-column schema; every stage after
that is described here by its column order so that each output has a fixed
layout whatever order the operators added columns in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The declared read schema of a raw monthly trip file; every field nullable.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType(), True),
        T.StructField("tpep_pickup_datetime", T.LongType(), True),
        T.StructField("tpep_dropoff_datetime", T.LongType(), True),
        T.StructField("passenger_count", T.LongType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("RatecodeID", T.LongType(), True),
        T.StructField("store_and_fwd_flag", T.StringType(), True),
        T.StructField("PULocationID", T.IntegerType(), True),
        T.StructField("DOLocationID", T.IntegerType(), True),
        T.StructField("payment_type", T.LongType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("extra", T.DoubleType(), True),
        T.StructField("mta_tax", T.DoubleType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("tolls_amount", T.DoubleType(), True),
        T.StructField("improvement_surcharge", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("congestion_surcharge", T.DoubleType(), True),
        T.StructField("airport_fee", T.DoubleType(), True),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

PERIOD = "source_period"

# Raw trips tagged with the period of the file they came from.
PERIOD_TRIP_SCHEMA = T.StructType([T.StructField(PERIOD, T.StringType(), True)] + RAW_TRIP_SCHEMA.fields)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
    ]
)

# The four measures whose positivity decides validity.
MEASURES = ("passenger_count", "fare_amount", "total_amount", "trip_distance")

# Meter payment codes and their labels.
PAYMENT_TYPE_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate codes and their labels; 99 is a real code whose label is the text "Null/Unknown".
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/Unknown",
}

# Enriched trips: every raw row after decoding, labelling, zone lookup and flags.
ENRICHED_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "store_and_fwd_flag_bool",
    "payment_type",
    "Pickup_Zone",
    "Dropoff_Zone",
    "trip_type",
    "is_airport_trip",
    "is_night_trip",
    "is_weekend_trip",
    "pickup_date",
    "is_zero_distance_trip",
]

# Quarantined rows keep the enriched layout.
QUARANTINE_COLUMNS = list(ENRICHED_COLUMNS)

# The published clean layout, in order. Airport_fee is spelled with a capital A here.
CLEAN_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_date",
    "PULocationID",
    "Pickup_Zone",
    "DOLocationID",
    "Dropoff_Zone",
    "trip_type",
    "passenger_count",
    "trip_distance",
    "is_zero_distance_trip",
    "trip_duration",
    "average_speed",
    "is_airport_trip",
    "is_night_trip",
    "is_weekend_trip",
    "store_and_fwd_flag_bool",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "RatecodeID",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "data_version",
    "ingestion_timestamp",
]

# One trip per pickup second and zone pair within a period.
TRIP_KEY = (PERIOD, "tpep_pickup_datetime", "PULocationID", "DOLocationID")

_CLEAN_TYPES = {
    "VendorID": T.IntegerType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "pickup_date": T.DateType(),
    "PULocationID": T.IntegerType(),
    "Pickup_Zone": T.StringType(),
    "DOLocationID": T.IntegerType(),
    "Dropoff_Zone": T.StringType(),
    "trip_type": T.StringType(),
    "passenger_count": T.LongType(),
    "trip_distance": T.DoubleType(),
    "is_zero_distance_trip": T.BooleanType(),
    "trip_duration": T.DoubleType(),
    "average_speed": T.DoubleType(),
    "is_airport_trip": T.BooleanType(),
    "is_night_trip": T.BooleanType(),
    "is_weekend_trip": T.BooleanType(),
    "store_and_fwd_flag_bool": T.BooleanType(),
    "fare_amount": T.DoubleType(),
    "tip_amount": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "payment_type": T.StringType(),
    "RatecodeID": T.StringType(),
    "extra": T.DoubleType(),
    "mta_tax": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "improvement_surcharge": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "Airport_fee": T.DoubleType(),
    "data_version": T.StringType(),
    "ingestion_timestamp": T.TimestampType(),
    "store_and_fwd_flag": T.StringType(),
    "airport_fee": T.DoubleType(),
}

CLEAN_SCHEMA = T.StructType([T.StructField(c, _CLEAN_TYPES[c], True) for c in CLEAN_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([T.StructField(c, _CLEAN_TYPES[c], True) for c in QUARANTINE_COLUMNS])

# Written datasets carry the period folder as a column in front.
PERIOD_CLEAN_SCHEMA = T.StructType([T.StructField(PERIOD, T.StringType(), True)] + CLEAN_SCHEMA.fields)
PERIOD_QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(PERIOD, T.StringType(), True)] + QUARANTINE_SCHEMA.fields
)
