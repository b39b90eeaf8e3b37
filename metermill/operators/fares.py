"""What a trip should have cost, judged by earlier trips at the same rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PERIOD
from .joins import join_checked

#: Longer distances and times are taken for faults of the meter, from which no fare is computed.
MAX_MILES, MAX_MINUTES = 100, 180
#: A rate needs this many earlier trips, and this many kinds of them, for a tariff of its own.
MIN_TRIPS, MIN_CELLS = 30, 4
#: Both tables that trips are joined with have at most about a hundred rows per rate.
MAX_RATE_ROWS = 100_000

_PLAUSIBLE = f"trip_distance <= {MAX_MILES} AND trip_duration <= {MAX_MINUTES}"


def _tariffs(history: DataFrame) -> DataFrame:
    """Per rate: what a trip costs at the start (``base``), per mile and per minute.

    A least-squares fit over the median fares of similar trips, so that single
    wrong fares have no weight. Rates with too few trips have no row.
    """
    miles, minutes = F.col("trip_distance"), F.col("trip_duration")
    cells = history.where(_PLAUSIBLE).groupBy("rate", miles.cast("int"), (minutes / 5).cast("int")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fare_amount", 0.5).alias("y"),
        F.avg(miles).alias("a"),
        F.avg(minutes).alias("b"),
    )
    mean = lambda value: F.sum(F.col("n") * value) / F.sum("n")
    a, b, y = (F.col(c) for c in "aby")
    spread = lambda u, v: mean(u * v) - mean(u) * mean(v)
    names = {"aa": (a, a), "bb": (b, b), "ab": (a, b), "ay": (a, y), "by": (b, y)}
    sums = cells.groupBy("rate").agg(
        F.sum("n").alias("trips"),
        F.count(F.lit(1)).alias("cells"),
        *[mean(F.col(c)).alias(c) for c in "aby"],
        *[spread(*pair).alias(name) for name, pair in names.items()],
    )
    aa, bb, ab, ay, by = (F.col(c) for c in names)
    det = aa * bb - ab * ab
    # Distance and time that always rise together don't tell what each of them costs.
    fitted = sums.where((F.col("trips") >= MIN_TRIPS) & (F.col("cells") >= MIN_CELLS) & (det > 1e-6 * aa * bb))
    fitted = fitted.withColumns({"per_mile": (ay * bb - by * ab) / det, "per_minute": (by * aa - ay * ab) / det})
    return fitted.select("rate", (y - F.col("per_mile") * a - F.col("per_minute") * b).alias("base"), "per_mile", "per_minute")


def _mile_band() -> Column:
    return F.least(F.round("trip_distance"), F.lit(MAX_MILES + 1.0)).cast("int").alias("mile_band")


def estimate_fares(clean: DataFrame, first_day: str, first_estimated_day: str, end_day: str) -> DataFrame:
    """Estimate the fare of every clean trip picked up from ``first_estimated_day`` to before ``end_day``.

    Each rate's tariff (a base fare, a price per mile and one per minute) is learnt
    from the trips picked up since ``first_day`` and before ``first_estimated_day``.
    Where the recorded distance or time can't be right, or the rate has too few
    trips, the median fare of its trips over the same miles serves instead, and
    else the median of all earlier trips. Amounts of the trip itself are not used.
    Earlier fares that are NULL, NaN or infinite are left out; without any other
    there are no estimates. Trips without a rate count as a rate of their own.
    ``clean`` is read several times. Days are ``yyyy-MM-dd``.
    """
    start, split, end = (F.lit(day).cast("timestamp_ntz") for day in (first_day, first_estimated_day, end_day))
    pickup, fare = F.col("tpep_pickup_datetime"), F.col("fare_amount")
    trips = clean.withColumn("rate", F.coalesce("RatecodeID", F.lit("")))
    # NaN sorts above infinity.
    history = trips.where((pickup >= start) & (pickup < split) & (fare < F.lit(float("inf"))) & (fare > F.lit(float("-inf"))))
    wanted = trips.where((pickup >= split) & (pickup < end)).withColumn("mile_band", _mile_band())

    median = F.percentile_approx("fare_amount", 0.5)
    overall = history.agg(median).first()[0]
    if overall is None:
        wanted = wanted.where(F.lit(False))
    bands = history.groupBy("rate", _mile_band()).agg(median.alias("usual"))
    priced, _ = join_checked(wanted, _tariffs(history), ["rate"], "left", MAX_RATE_ROWS)
    priced, _ = join_checked(priced, bands, ["rate", "mile_band"], "left", MAX_RATE_ROWS)
    metered = F.expr(f"CASE WHEN {_PLAUSIBLE} THEN base + per_mile * trip_distance + per_minute * trip_duration END")
    estimate = F.greatest(F.lit(0.0), F.coalesce(metered, "usual", F.lit(overall).cast("double")))
    return priced.select(PERIOD, "tpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount", F.round(estimate, 2).alias("estimated_fare"))
