"""Demand by the hour: forecast pickups per zone beside the actual ones, and taxis under way at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hour_start

_PICKUP, _DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def forecast_zone_demand(clean: DataFrame, first_day: str, first_forecast_day: str, end_day: str) -> DataFrame:
    """Forecast the pickups of every zone for each hour from ``first_forecast_day`` to before ``end_day``.

    The forecast is the zone's mean for that hour of day since ``first_day``, times
    how busy that weekday is over all zones. It uses only trips picked up before
    ``first_forecast_day``; zones without any, and trips without a zone, are left
    out. Days are ``yyyy-MM-dd``. Only counts per zone and hour are joined.
    """
    start, split, end = (F.lit(day).cast("timestamp_ntz") for day in (first_day, first_forecast_day, end_day))
    trips = clean.where(F.col("PULocationID").isNotNull()).select("PULocationID", hour_start(_PICKUP).alias("pickup_hour"))
    hourly = trips.groupBy("PULocationID", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    history = hourly.where((F.col("pickup_hour") >= start) & (F.col("pickup_hour") < split))

    all_days = clean.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.date_sub(F.lit(first_forecast_day).cast("date"), 1))).alias("day")
    )
    n_days = F.datediff(F.lit(first_forecast_day).cast("date"), F.lit(first_day).cast("date"))
    weekdays = all_days.groupBy(F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    busy = history.groupBy(F.weekday("pickup_hour").alias("weekday")).agg(F.sum("n").alias("trips"))
    # Seven rows at most, so one task may add them up and every task may have them.
    all_trips = F.sum("trips").over(Window.partitionBy(F.lit(0)))
    factors = weekdays.join(busy, "weekday").select("weekday", (F.col("trips") / F.col("days") / (all_trips / n_days)).alias("factor"))

    means = history.groupBy("PULocationID", F.hour("pickup_hour").alias("hour")).agg((F.sum("n") / n_days).alias("mean"))
    hours = F.explode(F.sequence(split, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
    grid = (
        history.select("PULocationID").distinct().select("PULocationID", hours.alias("pickup_hour"))
        .withColumns({"hour": F.hour("pickup_hour"), "weekday": F.weekday("pickup_hour")})
    )
    return (
        grid.join(means, ["PULocationID", "hour"], "left")
        .join(F.broadcast(factors), "weekday", "left")
        .join(hourly, ["PULocationID", "pickup_hour"], "left")
        .select(
            "PULocationID",
            "pickup_hour",
            F.coalesce(F.col("mean") * F.coalesce("factor", F.lit(0.0)), F.lit(0.0)).alias("predicted_trips"),
            F.coalesce("n", F.lit(0)).cast("long").alias("actual_trips"),
        )
    )


def occupied_taxis_by_hour(clean: DataFrame, first_day: str, end_day: str) -> DataFrame:
    """How many trips are under way at once, at the peak and on average, in each hour from ``first_day`` to before ``end_day``.

    A trip is under way from its pickup up to, but not including, its dropoff. Trips
    that reach into the range count for their part in it. Pickups and dropoffs are
    counted per second first; each hour then starts from the total of the hours
    before it, so that no task runs through more than one hour.
    """
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (first_day, end_day))
    within = clean.where((F.col(_PICKUP) < end) & (F.col(_DROPOFF) > start) & (F.col(_PICKUP) < F.col(_DROPOFF)))
    one = F.lit(1).cast("long")
    change = lambda at, n: F.struct(at.alias("at"), n.alias("change"))
    changes = within.select(F.inline(F.array(change(F.greatest(_PICKUP, start), one), change(F.col(_DROPOFF), -one)))).where(F.col("at") < end)
    seconds = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour_start", hour_start("at"))
    left = F.lit(3600) - 60 * F.minute("at") - F.second("at")
    running = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    hours = seconds.withColumns({"level": running, "left": left}).groupBy("hour_start").agg(
        F.sum("change").alias("change"), F.max("level").alias("highest"), F.sum(F.col("change") * F.col("left")).alias("taxi_seconds"), F.max("left").alias("longest")
    )
    hour = F.expr("INTERVAL 1 HOUR")
    every_hour = clean.sparkSession.range(1).select(F.explode(F.sequence(start, end - hour, hour)).alias("hour_start"))
    # One row an hour, so one task may add them up.
    before = F.coalesce(F.sum("change").over(Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # What was under way before the hour still is at its start, unless something changes in its first second.
    highest = F.when(F.col("longest") == 3600, F.col("highest")).otherwise(F.greatest(F.lit(0), F.coalesce("highest", F.lit(0))))
    return every_hour.join(hours, "hour_start", "left").withColumn("before", before).select(
        "hour_start",
        (F.col("before") + highest).cast("long").alias("peak_taxis"),
        (F.col("before") + F.coalesce("taxi_seconds", F.lit(0)) / 3600).alias("mean_taxis"),
    )
