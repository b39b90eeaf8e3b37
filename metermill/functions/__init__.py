"""Column builders: pure expressions that stay in Spark's generated code."""

from .codes import decode_yes_no, is_any_in, label_code
from .time import (
    decode_epoch,
    epoch_seconds,
    is_night,
    is_weekend,
    hour_start,
    pickup_date,
    seconds_between,
    trip_duration,
    year_month,
)
from .trip import (
    all_positive,
    any_not_positive,
    any_null,
    average_speed,
    classify_trip_type,
    is_airport_trip,
    is_zero_distance,
    not_positive_predicate,
    positive_predicate,
)

__all__ = [
    "all_positive",
    "any_not_positive",
    "any_null",
    "average_speed",
    "classify_trip_type",
    "decode_epoch",
    "decode_yes_no",
    "epoch_seconds",
    "is_airport_trip",
    "is_any_in",
    "is_night",
    "is_weekend",
    "is_zero_distance",
    "label_code",
    "not_positive_predicate",
    "positive_predicate",
    "hour_start",
    "pickup_date",
    "seconds_between",
    "trip_duration",
    "year_month",
]
