"""Column builders for trip-level measures and flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import is_any_in


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_trip_type(pickup_zone: Column | str, dropoff_zone: Column | str) -> Column:
    """``IntraZone`` when both zone names are non-NULL and equal as text, else ``InterZone``.

    Names decide, not ids: zones that share a name count as one.
    """
    return F.when(_col(pickup_zone) == _col(dropoff_zone), F.lit("IntraZone")).otherwise(F.lit("InterZone"))


def is_airport_trip(pickup_id: Column | str, dropoff_id: Column | str, airport_ids: Iterable[int]) -> Column:
    """Either end of the trip is an airport zone; never NULL."""
    return is_any_in([pickup_id, dropoff_id], airport_ids)


def is_zero_distance(distance: Column | str) -> Column:
    """Distance equals 0 (negative zero included); NULL and NaN give false."""
    return _col(distance).eqNullSafe(F.lit(0.0))


def average_speed(distance: Column | str, duration_minutes: Column | str) -> Column:
    """Miles per hour from the rounded duration, rounded half-up to 2 decimals.

    Division by a zero duration gives NULL instead of an error.
    """
    hours = _col(duration_minutes) / F.lit(60.0)
    return F.round(F.try_divide(_col(distance), hours), 2)


def all_positive(columns: Iterable[str]) -> Column:
    """Every column > 0. NULL fails; NaN passes, since NaN sorts above every number."""
    cond = None
    for c in columns:
        ok = F.coalesce(F.col(c) > F.lit(0), F.lit(False))
        cond = ok if cond is None else (cond & ok)
    return cond if cond is not None else F.lit(True)


def any_not_positive(columns: Iterable[str]) -> Column:
    """Some column <= 0. NULL and NaN never qualify."""
    cond = None
    for c in columns:
        bad = F.coalesce(F.col(c) <= F.lit(0), F.lit(False))
        cond = bad if cond is None else (cond | bad)
    return cond if cond is not None else F.lit(False)


def positive_predicate(columns: Iterable[str]) -> Column:
    """``a > 0 AND b > 0 ...`` for a filter: a NULL comparison drops the row, as a failed rule.

    Plain comparisons reach the Parquet scan as pushed filters; wrapping them
    in ``coalesce`` (as the never-NULL flags must be) would hide them.
    """
    cond = None
    for c in columns:
        ok = F.col(c) > F.lit(0)
        cond = ok if cond is None else (cond & ok)
    return cond if cond is not None else F.lit(True)


def not_positive_predicate(columns: Iterable[str]) -> Column:
    """``a <= 0 OR b <= 0 ...`` for a filter; NULL and NaN never qualify. Pushed to the scan as one OR."""
    cond = None
    for c in columns:
        bad = F.col(c) <= F.lit(0)
        cond = bad if cond is None else (cond | bad)
    return cond if cond is not None else F.lit(False)


def any_null(columns: Iterable[str]) -> Column:
    cond = None
    for c in columns:
        n = F.col(c).isNull()
        cond = n if cond is None else (cond | n)
    return cond if cond is not None else F.lit(False)
