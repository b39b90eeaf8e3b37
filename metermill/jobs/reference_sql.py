"""Reference SQL for the table jobs, written for DuckDB over views named
``trip_records``, ``taxi_zones`` and ``landed_files``.

Each constant states independently, in plain SQL, what one job returns; the
tests run both and compare the rows. Jobs whose output is approximate or
carries the run's own time have no constant here.
"""

from __future__ import annotations

# Raw epoch microseconds floor-divided to whole seconds, as wall-clock timestamps.
_DECODED = """
decoded AS (
  SELECT source_period, VendorID,
    make_timestamp(tpep_pickup_datetime - (((tpep_pickup_datetime % 1000000) + 1000000) % 1000000)) AS tpep_pickup_datetime,
    make_timestamp(tpep_dropoff_datetime - (((tpep_dropoff_datetime % 1000000) + 1000000) % 1000000)) AS tpep_dropoff_datetime,
    passenger_count, trip_distance,
    CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
      WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
      WHEN 99 THEN 'Null/Unknown' END AS RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
    CASE WHEN store_and_fwd_flag = 'Y' THEN true WHEN store_and_fwd_flag = 'N' THEN false END AS store_and_fwd_flag_bool,
    CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
      WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
      END AS payment_type
  FROM trip_records
)"""

_ENRICHED = (
    _DECODED
    + """,
enriched AS (
  SELECT d.source_period, d.VendorID, d.tpep_pickup_datetime, d.tpep_dropoff_datetime, d.passenger_count,
    d.trip_distance, d.RatecodeID, d.store_and_fwd_flag, d.PULocationID, d.DOLocationID, d.fare_amount,
    d.extra, d.mta_tax, d.tip_amount, d.tolls_amount, d.improvement_surcharge, d.total_amount,
    d.congestion_surcharge, d.airport_fee, d.store_and_fwd_flag_bool, d.payment_type,
    pz.Zone AS Pickup_Zone, dz.Zone AS Dropoff_Zone,
    CASE WHEN pz.Zone = dz.Zone THEN 'IntraZone' ELSE 'InterZone' END AS trip_type,
    coalesce(d.PULocationID IN (1, 132, 138, 140), false)
      OR coalesce(d.DOLocationID IN (1, 132, 138, 140), false) AS is_airport_trip,
    coalesce(hour(d.tpep_pickup_datetime) IN (20, 21, 22, 23, 0, 1, 2, 3, 4, 5, 6), false) AS is_night_trip,
    coalesce(isodow(d.tpep_pickup_datetime) IN (5, 6), false) AS is_weekend_trip,
    CAST(d.tpep_pickup_datetime AS DATE) AS pickup_date,
    coalesce(d.trip_distance = 0, false) AS is_zero_distance_trip
  FROM decoded d
  LEFT JOIN taxi_zones pz ON d.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON d.DOLocationID = dz.LocationID
)"""
)

_TIMED = (
    _ENRICHED
    + """,
timed AS (
  SELECT *, round((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0) AS trip_duration
  FROM enriched
)"""
)

_VALID = "passenger_count > 0 AND fare_amount > 0 AND total_amount > 0 AND trip_distance > 0"

_INVALID = (
    "coalesce(passenger_count <= 0, false) OR coalesce(fare_amount <= 0, false) "
    "OR coalesce(total_amount <= 0, false) OR coalesce(trip_distance <= 0, false)"
)

_UNIQUE = (
    _TIMED
    + f""",
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_period, tpep_pickup_datetime, PULocationID, DOLocationID
    ORDER BY tpep_dropoff_datetime ASC NULLS LAST, VendorID ASC NULLS LAST, total_amount ASC NULLS LAST,
      passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST,
      store_and_fwd_flag ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST,
      mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
      improvement_surcharge ASC NULLS LAST, congestion_surcharge ASC NULLS LAST, airport_fee ASC NULLS LAST,
      payment_type ASC NULLS LAST) AS rn
  FROM timed
  WHERE {_VALID} AND trip_duration > 0
),
uniq AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"""
)

# Shortest-decimal rounding to 2 places, half away from zero, as the speed is defined.
_SPEED = (
    "CASE WHEN isnan(trip_distance / (trip_duration / 60.0)) THEN trip_distance / (trip_duration / 60.0) "
    "ELSE round(CAST(CAST(trip_distance / (trip_duration / 60.0) AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE END"
)

_ENRICHED_COLUMNS = (
    "source_period, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, "
    "store_and_fwd_flag_bool, payment_type, Pickup_Zone, Dropoff_Zone, trip_type, is_airport_trip, "
    "is_night_trip, is_weekend_trip, pickup_date, is_zero_distance_trip"
)

ENRICHED_TRIPS_SQL = f"WITH {_ENRICHED} SELECT {_ENRICHED_COLUMNS} FROM enriched"

AIRPORT_FLAG_SQL = f"WITH {_ENRICHED} SELECT PULocationID, DOLocationID, is_airport_trip FROM enriched"

NIGHT_FLAG_SQL = f"WITH {_ENRICHED} SELECT tpep_pickup_datetime, is_night_trip FROM enriched"

WEEKEND_FLAG_SQL = f"WITH {_ENRICHED} SELECT tpep_pickup_datetime, is_weekend_trip FROM enriched"

PICKUP_DATE_SQL = f"WITH {_ENRICHED} SELECT tpep_pickup_datetime, pickup_date FROM enriched"

ZERO_DISTANCE_FLAG_SQL = f"WITH {_ENRICHED} SELECT trip_distance, is_zero_distance_trip FROM enriched"

TRIP_DURATION_SQL = f"WITH {_TIMED} SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration FROM timed"

AVERAGE_SPEED_SQL = (
    f"WITH {_TIMED} SELECT trip_distance, trip_duration, {_SPEED} AS average_speed FROM timed WHERE trip_duration > 0"
)

PAYMENT_LABEL_SQL = f"WITH {_DECODED} SELECT t.payment_type AS payment_code, d.payment_type FROM trip_records t POSITIONAL JOIN decoded d"

PICKUP_ZONE_SQL = (
    "SELECT t.PULocationID, z.Zone AS Pickup_Zone FROM trip_records t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID"
)

DROPOFF_ZONE_SQL = (
    "SELECT t.DOLocationID, z.Zone AS Dropoff_Zone FROM trip_records t LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID"
)

DECODED_TIMES_SQL = f"""WITH {_DECODED}
SELECT t.tpep_pickup_datetime AS pickup_us, d.tpep_pickup_datetime, t.tpep_dropoff_datetime AS dropoff_us, d.tpep_dropoff_datetime
FROM trip_records t POSITIONAL JOIN decoded d"""

YES_NO_SQL = f"WITH {_DECODED} SELECT store_and_fwd_flag, store_and_fwd_flag_bool FROM decoded"

RATE_LABEL_SQL = f"WITH {_DECODED} SELECT t.RatecodeID AS rate_code, d.RatecodeID FROM trip_records t POSITIONAL JOIN decoded d"

TRIP_TYPE_SQL = f"WITH {_ENRICHED} SELECT PULocationID, DOLocationID, Pickup_Zone, Dropoff_Zone, trip_type FROM enriched"

VALID_TRIPS_SQL = f"WITH {_ENRICHED} SELECT {_ENRICHED_COLUMNS} FROM enriched WHERE {_VALID}"


POSITIVE_DURATION_SQL = f"WITH {_TIMED} SELECT {_ENRICHED_COLUMNS}, trip_duration FROM timed WHERE trip_duration > 0"

QUARANTINE_SQL = f"WITH {_ENRICHED} SELECT {_ENRICHED_COLUMNS} FROM enriched WHERE {_INVALID}"

UNIQUE_TRIPS_SQL = f"WITH {_UNIQUE} SELECT {_ENRICHED_COLUMNS}, trip_duration FROM uniq"

_OUTCOME = f"""
dispositions AS (
  SELECT t.*, CASE
      WHEN {_INVALID} THEN 'quarantine'
      WHEN passenger_count IS NULL OR fare_amount IS NULL OR total_amount IS NULL OR trip_distance IS NULL THEN 'null_measure'
      WHEN trip_duration IS NULL OR trip_duration <= 0 THEN 'bad_duration'
      ELSE 'candidate' END AS outcome
  FROM timed t
)"""

_DISPOSITION = (
    _OUTCOME
    + """,
per_period AS (
  SELECT source_period,
    count(*) AS n_raw,
    count(*) FILTER (WHERE outcome = 'quarantine') AS n_quarantine,
    count(*) FILTER (WHERE outcome = 'null_measure') AS n_null_measure,
    count(*) FILTER (WHERE outcome = 'bad_duration') AS n_bad_duration,
    count(*) FILTER (WHERE outcome = 'candidate') AS n_candidates
  FROM dispositions GROUP BY source_period
),
clean_keys AS (
  SELECT source_period, count(*) AS n_clean FROM (
    SELECT DISTINCT source_period, tpep_pickup_datetime, PULocationID, DOLocationID
    FROM dispositions WHERE outcome = 'candidate') GROUP BY source_period
),
totals AS (
  SELECT p.*, coalesce(c.n_clean, 0) AS n_clean FROM per_period p LEFT JOIN clean_keys c USING (source_period)
)"""
)

AUDIT_COUNTS_SQL = f"""WITH {_TIMED}, {_DISPOSITION}
SELECT source_period, n_raw, n_clean, n_quarantine FROM totals"""

DISPOSITION_COUNTS_SQL = f"""WITH {_TIMED}, {_DISPOSITION}
SELECT * FROM (
  SELECT source_period, 'clean' AS disposition, n_clean AS n_rows FROM totals
  UNION ALL SELECT source_period, 'quarantine', n_quarantine FROM totals
  UNION ALL SELECT source_period, 'null_measure', n_null_measure FROM totals
  UNION ALL SELECT source_period, 'bad_duration', n_bad_duration FROM totals
  UNION ALL SELECT source_period, 'duplicate', n_candidates - n_clean FROM totals
) WHERE n_rows > 0"""

_REASONS = """list_filter([
    CASE WHEN coalesce(passenger_count <= 0, false) THEN 'passenger_count_not_positive' END,
    CASE WHEN coalesce(fare_amount <= 0, false) THEN 'fare_amount_not_positive' END,
    CASE WHEN coalesce(total_amount <= 0, false) THEN 'total_amount_not_positive' END,
    CASE WHEN coalesce(trip_distance <= 0, false) THEN 'trip_distance_not_positive' END,
    CASE WHEN passenger_count IS NULL THEN 'passenger_count_null' END,
    CASE WHEN fare_amount IS NULL THEN 'fare_amount_null' END,
    CASE WHEN total_amount IS NULL THEN 'total_amount_null' END,
    CASE WHEN trip_distance IS NULL THEN 'trip_distance_null' END,
    CASE WHEN trip_duration IS NULL THEN 'trip_duration_null' END,
    CASE WHEN coalesce(trip_duration <= 0, false) THEN 'trip_duration_not_positive' END
  ], lambda x: x IS NOT NULL)"""

TRACK_REJECTIONS_SQL = f"""WITH {_TIMED}, {_OUTCOME},
labelled AS (
  SELECT d.source_period, d.VendorID, d.tpep_pickup_datetime, d.tpep_dropoff_datetime, d.PULocationID,
    d.DOLocationID, d.total_amount, d.outcome,
    row_number() OVER (
      PARTITION BY d.source_period, d.tpep_pickup_datetime, d.PULocationID, d.DOLocationID, d.outcome = 'candidate'
      ORDER BY d.tpep_dropoff_datetime ASC NULLS LAST, d.VendorID ASC NULLS LAST, d.total_amount ASC NULLS LAST,
        d.passenger_count ASC NULLS LAST, d.trip_distance ASC NULLS LAST, d.RatecodeID ASC NULLS LAST,
        d.store_and_fwd_flag ASC NULLS LAST, d.fare_amount ASC NULLS LAST, d.extra ASC NULLS LAST,
        d.mta_tax ASC NULLS LAST, d.tip_amount ASC NULLS LAST, d.tolls_amount ASC NULLS LAST,
        d.improvement_surcharge ASC NULLS LAST, d.congestion_surcharge ASC NULLS LAST, d.airport_fee ASC NULLS LAST,
        d.payment_type ASC NULLS LAST) AS rn,
    {_REASONS} AS reasons
  FROM dispositions d
)
SELECT source_period, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount,
  CASE WHEN outcome <> 'candidate' THEN outcome WHEN rn = 1 THEN 'clean' ELSE 'duplicate' END AS disposition,
  CASE WHEN outcome <> 'candidate' THEN reasons WHEN rn = 1 THEN []::VARCHAR[] ELSE ['duplicate'] END AS reject_reasons
FROM labelled"""

MEASURE_REJECTION_COUNTS_SQL = """
SELECT source_period, measure,
  count(*) FILTER (WHERE v <= 0 AND NOT isnan(v)) AS n_not_positive,
  count(*) FILTER (WHERE v IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(v)) AS n_nan
FROM (
  SELECT source_period, 'passenger_count' AS measure, CAST(passenger_count AS DOUBLE) AS v FROM trip_records
  UNION ALL SELECT source_period, 'fare_amount', fare_amount FROM trip_records
  UNION ALL SELECT source_period, 'total_amount', total_amount FROM trip_records
  UNION ALL SELECT source_period, 'trip_distance', trip_distance FROM trip_records
) GROUP BY source_period, measure"""

DUPLICATE_TRIP_GROUPS_SQL = f"""WITH {_TIMED},
cand AS (SELECT * FROM timed WHERE {_VALID} AND trip_duration > 0)
SELECT source_period, tpep_pickup_datetime, PULocationID, DOLocationID,
  count(*) AS n_rows, count(DISTINCT VendorID) AS n_vendors,
  count(DISTINCT ({_ENRICHED_COLUMNS}, trip_duration)) AS n_distinct
FROM cand GROUP BY source_period, tpep_pickup_datetime, PULocationID, DOLocationID
HAVING count(*) >= 2"""

OUT_OF_PERIOD_SQL = f"""WITH {_DECODED}
SELECT source_period, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_rows,
  min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM decoded
WHERE tpep_pickup_datetime IS NULL OR strftime(tpep_pickup_datetime, '%Y-%m') <> source_period
GROUP BY 1, 2"""

_RAW19 = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee"
)

CROSS_FILE_DUPLICATES_SQL = f"""
SELECT {_RAW19}, count(DISTINCT source_period) AS n_periods, count(*) AS n_rows,
  min(source_period) AS first_period, max(source_period) AS last_period
FROM trip_records GROUP BY ALL HAVING count(DISTINCT source_period) >= 2"""

ZONE_KEY_CHECK_SQL = """
SELECT LocationID, 'duplicate_zone_id' AS problem, count(*) AS n_rows
FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY LocationID HAVING count(*) > 1
UNION ALL
SELECT PULocationID, 'unknown_pickup_zone', count(*) FROM trip_records
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY PULocationID
UNION ALL
SELECT DOLocationID, 'unknown_dropoff_zone', count(*) FROM trip_records
WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY DOLocationID"""

_CLEAN_NO_STAMP = (
    _UNIQUE
    + f""",
clean AS (SELECT *, {_SPEED} AS average_speed FROM uniq)"""
)

DAILY_TRIP_SUMMARY_SQL = f"""WITH {_CLEAN_NO_STAMP}
SELECT pickup_date, count(*) AS n_trips, count(*) FILTER (WHERE is_airport_trip) AS n_airport,
  count(*) FILTER (WHERE is_night_trip) AS n_night, count(*) FILTER (WHERE is_weekend_trip) AS n_weekend,
  sum(total_amount) AS total_amount_sum, avg(trip_duration) AS avg_duration, avg(average_speed) AS avg_speed
FROM clean GROUP BY pickup_date"""

ZONE_PAIR_TRIP_COUNTS_SQL = f"""WITH {_CLEAN_NO_STAMP}
SELECT Pickup_Zone, Dropoff_Zone,
  CASE WHEN Pickup_Zone = Dropoff_Zone THEN 'IntraZone' ELSE 'InterZone' END AS trip_type,
  count(*) AS n_trips, sum(total_amount) AS total_amount_sum, avg(trip_distance) AS avg_distance
FROM clean GROUP BY Pickup_Zone, Dropoff_Zone"""

PENDING_FILES_SQL = """
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS period,
    '/data/raw/' || strftime(m, '%Y') || '/' || strftime(m, '%m') || '/trips_' || strftime(m, '%Y-%m') || '.parquet' AS path
  FROM generate_series(DATE '2023-11-01', DATE '2025-02-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT period, path FROM months
WHERE path NOT IN (SELECT regexp_replace(path, '^file:(//)?', '') FROM landed_files)"""

LINEAGE_STAMP_SQL = """
SELECT source_period, tpep_pickup_datetime, 'v1.0' AS data_version,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_timestamp
FROM trip_records"""

TYPED_SCAN_SQL = f"SELECT source_period, {_RAW19} FROM trip_records"

REQUIRED_PRESENT_SQL = f"SELECT source_period, {_RAW19} FROM trip_records WHERE passenger_count IS NOT NULL"

REJECTION_REASON_COUNTS_SQL = f"""WITH {_TIMED}, {_DISPOSITION},
reasons AS (
  SELECT source_period, unnest({_REASONS}) AS reason FROM dispositions
)
SELECT * FROM (
  SELECT source_period, reason, count(*) AS n_rows FROM reasons GROUP BY ALL
  UNION ALL
  SELECT source_period, 'duplicate', n_candidates - n_clean FROM totals
) WHERE n_rows > 0"""

HOURLY_ZONE_DEMAND_SQL = f"""WITH {_CLEAN_NO_STAMP}
SELECT source_period, PULocationID, hour(tpep_pickup_datetime) AS pickup_hour, count(*) AS n_trips,
  sum(total_amount) AS total_amount_sum, avg(trip_duration) AS avg_duration
FROM clean GROUP BY ALL"""

ROUTE_OUTLIERS_SQL = f"""WITH {_CLEAN_NO_STAMP},
measured AS (
  SELECT source_period, tpep_pickup_datetime, PULocationID, DOLocationID, unnest([
    {{'measure': 'trip_distance', 'value': trip_distance::DOUBLE}},
    {{'measure': 'trip_duration', 'value': trip_duration::DOUBLE}},
    {{'measure': 'total_amount', 'value': total_amount::DOUBLE}}], recursive := true)
  FROM clean
),
in_order AS (
  SELECT *, row_number() OVER (PARTITION BY PULocationID, DOLocationID, measure ORDER BY value) AS k,
    count(*) OVER (PARTITION BY PULocationID, DOLocationID, measure) AS n
  FROM measured WHERE NOT isnan(value)
),
quartiles AS (
  SELECT *, max(value) FILTER (WHERE k = (n + 3) // 4) OVER route AS q1, max(value) FILTER (WHERE k = (3 * n + 3) // 4) OVER route AS q3
  FROM in_order WINDOW route AS (PARTITION BY PULocationID, DOLocationID, measure)
)
SELECT source_period, tpep_pickup_datetime, PULocationID, DOLocationID, measure, value, q1, q3
FROM quartiles WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)"""
