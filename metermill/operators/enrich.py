"""Decode and enrich raw trips.

``decode_trips`` does everything that depends on a row alone (times, codes,
calendar and trip flags) and needs no join. ``attach_zones`` adds the zone
names and the trip type that depends on them. ``enrich_trips`` is the two in a
row, in the published enriched layout. The clean job attaches zones only after
deduplication, because names are functions of the zone ids in the trip key and
joining later keeps them out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .. import functions as MF
from ..schemas import ENRICHED_COLUMNS, PERIOD
from ..settings import DEFAULT_RULES, TripRules
from .lookup import lookup_payment_type, lookup_zone_names


def decode_times(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Replace both epoch columns by ``timestamp_ntz`` values truncated to whole seconds."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.withColumns(
        {
            c: MF.decode_epoch(c, rules.epoch_unit, types.get(c))
            for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")
        }
    )


def decode_codes(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Decode times and replace the rate and payment codes by their labels."""
    df = decode_times(raw, rules).withColumn("RatecodeID", MF.label_code("RatecodeID", rules.rate_labels))
    return lookup_payment_type(df, rules.payment_labels)


def derive_flags(df: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """The decoded yes/no flag and the calendar and trip flags: functions of one row's columns."""
    return df.withColumns(
        {
            "store_and_fwd_flag_bool": MF.decode_yes_no("store_and_fwd_flag"),
            "is_airport_trip": MF.is_airport_trip("PULocationID", "DOLocationID", rules.airport_ids),
            "is_night_trip": MF.is_night("tpep_pickup_datetime", rules.night_hours),
            "is_weekend_trip": MF.is_weekend("tpep_pickup_datetime", rules.weekend_days),
            "pickup_date": MF.pickup_date("tpep_pickup_datetime"),
            "is_zero_distance_trip": MF.is_zero_distance("trip_distance"),
        }
    )


# Columns derive_flags adds; none of them needs more than the row itself.
DERIVED_FLAGS = (
    "store_and_fwd_flag_bool",
    "is_airport_trip",
    "is_night_trip",
    "is_weekend_trip",
    "pickup_date",
    "is_zero_distance_trip",
)


def decode_trips(raw: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Decode times and codes and derive the row-local flags; no zone names yet."""
    return derive_flags(decode_codes(raw, rules), rules)


def attach_zones(df: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES, checked: bool = False) -> DataFrame:
    """Add pickup and dropoff zone names and the trip type that compares them."""
    out = lookup_zone_names(df, zones, checked=checked, max_broadcast_rows=rules.max_broadcast_rows)
    return out.withColumn("trip_type", MF.classify_trip_type("Pickup_Zone", "Dropoff_Zone"))


def enriched_layout(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the enriched columns in order, with the period first when present."""
    lead = [PERIOD] if PERIOD in df.columns else []
    return df.select(*lead, *ENRICHED_COLUMNS, *extra)


def enrich_trips(raw: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES, checked: bool = False) -> DataFrame:
    """Every raw trip decoded, labelled, named and flagged, without filtering, in the enriched layout."""
    return enriched_layout(attach_zones(decode_trips(raw, rules), zones, rules, checked=checked))


def reshape_columns(raw: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """The enriched layout exactly: codes and times replaced under their own names,
    zone names added twice, the dimension's key and borough absent, nothing else kept."""
    return enrich_trips(raw, zones, rules)
