"""Reports over clean trips: daily volume, zone-pair revenue and speed, route diversity.

All are hash aggregations with map-side combine; the approximate ones use
mergeable sketches (quantile summaries, HyperLogLog++) so a hot zone or day is
summarised inside each map task and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import functions as MF
from ..schemas import PERIOD


def daily_trip_summary(clean: DataFrame) -> DataFrame:
    """Per pickup date: trips, airport/night/weekend trips, money and mean duration and speed."""
    return clean.groupBy("pickup_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.count_if(F.col("is_airport_trip")).cast("long").alias("n_airport"),
        F.count_if(F.col("is_night_trip")).cast("long").alias("n_night"),
        F.count_if(F.col("is_weekend_trip")).cast("long").alias("n_weekend"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("trip_duration").alias("avg_duration"),
        F.avg("average_speed").alias("avg_speed"),
    )


def zone_pair_trip_counts(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per (pickup, dropoff) zone-name pair; shared names merge."""
    return clean.groupBy("Pickup_Zone", "Dropoff_Zone").agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("trip_distance").alias("avg_distance"),
    ).select(
        "Pickup_Zone",
        "Dropoff_Zone",
        MF.classify_trip_type("Pickup_Zone", "Dropoff_Zone").alias("trip_type"),
        "n_trips",
        "total_amount_sum",
        "avg_distance",
    )


def approx_zone_speed_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone: exact trip count and approximate median and 90th-percentile speed.

    NULL and NaN speeds are left out of the quantiles; the rank error is at most ``n / accuracy``.
    """
    speed = F.when(~F.isnan("average_speed"), F.col("average_speed"))
    q = F.percentile_approx(speed, [0.5, 0.9], accuracy)
    out = clean.groupBy("PULocationID").agg(F.count(F.lit(1)).cast("long").alias("n_trips"), q.alias("__q"))
    return out.select(
        "PULocationID",
        "n_trips",
        F.col("__q")[0].cast("double").alias("p50_speed"),
        F.col("__q")[1].cast("double").alias("p90_speed"),
    )


def approx_daily_distinct_routes(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: exact trip count and a HyperLogLog++ estimate of distinct zone pairs.

    A NULL zone id counts as its own value, so the pair is encoded with explicit NULL markers.
    """
    pair = F.struct(
        F.col("PULocationID").isNull().alias("pn"),
        F.coalesce(F.col("PULocationID"), F.lit(0)).alias("p"),
        F.col("DOLocationID").isNull().alias("dn"),
        F.coalesce(F.col("DOLocationID"), F.lit(0)).alias("d"),
    )
    return clean.groupBy("pickup_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.approx_count_distinct(pair, rsd).cast("long").alias("approx_routes"),
    )


def hourly_zone_demand(clean: DataFrame) -> DataFrame:
    """Per period, pickup zone and hour of day: trips, revenue and mean duration of clean trips."""
    return clean.groupBy(
        "source_period", "PULocationID", F.hour("tpep_pickup_datetime").alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("trip_duration").alias("avg_duration"),
    )


def monthly_revenue_by_payment_type(clean: DataFrame) -> DataFrame:
    """Trips, fares, tips and totals per period and payment label; NULL and NaN amounts add nothing."""
    amounts = ("fare_amount", "tip_amount", "total_amount")
    return clean.groupBy("source_period", "payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        *(F.coalesce(F.sum(F.nanvl(F.col(c), F.lit(None).cast("double"))), F.lit(0.0)).alias(f"{c}_sum") for c in amounts),
    )


def profile_raw_trips(trips: DataFrame, period: str = "source_period") -> DataFrame:
    """Per period and column: rows, NULLs, NaNs, distinct values (estimated), least, greatest and mean value.

    One pass: every measure is an aggregation with map-side combine, the distinct
    counts as sketches with a standard error under 1%.
    """
    measures = []
    for name, kind in trips.drop(period).dtypes:
        value = F.col(name)
        nan = F.isnan(value) if kind in ("double", "float") else F.lit(False)
        number = F.lit(None).cast("double") if kind == "string" else F.when(~nan, value.cast("double"))
        # Adding 0 makes -0 and 0 one value.
        same = F.xxhash64(value + F.lit(0.0)) if kind in ("double", "float") else F.xxhash64(value)
        measures.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(value.isNull()).alias("n_null"),
                F.count_if(nan).alias("n_nan"),
                F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), same), F.lit(14))), F.lit(0)).cast("long").alias("n_distinct"),
                F.min(number).alias("min_value"),
                F.max(number).alias("max_value"),
                F.avg(number).alias("mean_value"),
            )
        )
    return trips.groupBy(period).agg(F.array(*measures).alias("__m")).select(period, F.inline("__m"))


OUTLIER_MEASURES = ("trip_distance", "trip_duration", "total_amount")


def route_outlier_trips(clean: DataFrame, period: str = PERIOD, reach: float = 3.0) -> DataFrame:
    """Clean trips whose distance, duration or total lies far outside the middle half of their route's.

    A route is a (pickup, dropoff) zone pair, NULL zones being zones of their own.
    With ``q1`` and ``q3`` the route's values at a quarter and three quarters of
    their order, a value is out of line when it is over ``reach * (q3 - q1)``
    below ``q1`` or above ``q3``. NaN values are left out. One row per trip and
    such measure. The quartiles are made from counts of distinct values, which
    map tasks combine, so a busy route isn't sorted in one task.
    """
    route = ["PULocationID", "DOLocationID"]
    values = {m: F.when(~F.isnan(m), F.col(m)) for m in OUTLIER_MEASURES}
    trips = clean.select(period, "tpep_pickup_datetime", *route, *[v.cast("double").alias(m) for m, v in values.items()])
    quartiles = trips.groupBy(*[F.col(c).alias(f"__{c}") for c in route]).agg(
        *[
            F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {m})").alias(f"__{q}_{m}")
            for m in OUTLIER_MEASURES
            for q, share in (("q1", 0.25), ("q3", 0.75))
        ]
    )
    same_route = [trips[c].eqNullSafe(quartiles[f"__{c}"]) for c in route]
    measured = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"__q1_{m}").alias("q1"), F.col(f"__q3_{m}").alias("q3"))
            for m in OUTLIER_MEASURES
        ]
    )

    def out_of_line(x: Column) -> Column:
        margin = F.lit(reach) * (x.q3 - x.q1)
        return (x.value < x.q1 - margin) | (x.value > x.q3 + margin)

    return trips.join(quartiles, same_route).select(period, "tpep_pickup_datetime", *route, F.inline(F.filter(measured, out_of_line)))
