"""Column builders for trip times.

Raw times are epoch numbers. They decode to ``timestamp_ntz`` wall-clock values
truncated to whole seconds, so hour, weekday and date are the same in every
session time zone and no daylight-saving hour is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS_PER_SECOND = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}


def _epoch_ntz() -> Column:
    # A SQL literal: a Python datetime literal would first be read in the session time zone.
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(epoch: Column | str, unit: str = "us") -> Column:
    """Whole seconds of an epoch number, rounded down (toward the past).

    ``x - pmod(x, n)`` is an exact multiple of ``n``; dividing it and rounding
    recovers the integer quotient exactly for any epoch a long can hold.
    """
    if unit not in _UNITS_PER_SECOND:
        raise ValueError(f"unknown epoch unit {unit!r}; use one of {sorted(_UNITS_PER_SECOND)}")
    c = _col(epoch).cast("long")
    if unit == "s":
        return c
    per = F.lit(_UNITS_PER_SECOND[unit]).cast("long")
    return F.round((c - F.pmod(c, per)) / per).cast("long")


def decode_epoch(epoch: Column | str, unit: str = "us", data_type: T.DataType | None = None) -> Column:
    """Decode an epoch number to a ``timestamp_ntz`` truncated to whole seconds.

    A column that is already a timestamp is only truncated, so a file written
    with real timestamp columns is not rescaled a second time.
    """
    if isinstance(data_type, T.TimestampNTZType):
        c = _col(epoch)
        return F.timestamp_add("SECOND", (c - _epoch_ntz()).cast("long"), _epoch_ntz())
    if isinstance(data_type, T.TimestampType):
        # An instant: keep its UTC wall-clock time.
        return F.timestamp_add("SECOND", F.unix_seconds(_col(epoch)), _epoch_ntz())
    return F.timestamp_add("SECOND", epoch_seconds(epoch, unit), _epoch_ntz())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` for ``timestamp_ntz`` values; NULL if either is NULL."""
    return (_col(end) - _col(start)).cast("long")


def trip_duration(pickup: Column | str, dropoff: Column | str) -> Column:
    """Elapsed minutes rounded half away from zero, as a double (29 s -> 0, 30 s -> 1, 90 s -> 2)."""
    return F.round(seconds_between(pickup, dropoff) / F.lit(60.0), 0)


def pickup_date(pickup: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz`` value."""
    return F.to_date(_col(pickup))


def is_night(pickup: Column | str, night_hours: Iterable[int]) -> Column:
    """True when the hour of the pickup is one of ``night_hours``; never NULL."""
    return F.coalesce(F.hour(_col(pickup)).isin(list(night_hours)), F.lit(False))


def is_weekend(pickup: Column | str, weekend_days: Iterable[int]) -> Column:
    """True when the pickup weekday (1 = Sunday ... 7 = Saturday) is a weekend day; never NULL."""
    return F.coalesce(F.dayofweek(_col(pickup)).isin(list(weekend_days)), F.lit(False))


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp, NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_start(ts: str | Column) -> Column:
    """The start of the clock hour of a wall-clock time, in whatever time zone the session is.

    ``date_trunc`` passes through the session's zone, and so loses the hour that a clock change skips.
    """
    t = _col(ts)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.date_part(F.lit("SECOND"), t))
