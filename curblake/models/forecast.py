"""A week-ahead forecast of hourly pickups per borough."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.numbers import sum_or_zero
from curblake.functions.times import (
    HOUR,
    HOURS_PER_WEEK,
    hour_boundaries_between,
    add_seconds,
    timestamp_ntz_literal,
)
from curblake.operators.trips import PICKUP
from curblake.operators.zones import with_zone

# Approximate trip count at which a borough's history for an hour outweighs the citywide prior.
_PRIOR_TRIPS = 20


def forecast_week(
    trips: DataFrame, zones: DataFrame, start_date: date, lookback_weeks: int
) -> DataFrame:
    """Return forecast and actual pickups per borough for the 168 hours from ``start_date``.

    The forecast is the borough's hour-of-week mean over the previous ``lookback_weeks``. Means
    based on few trips are shrunk towards the borough's share of citywide demand for that hour.
    """
    start, cutoff, end = (
        timestamp_ntz_literal(str(start_date + timedelta(weeks=n)))
        for n in (-lookback_weeks, 0, 1)
    )
    pickup = F.col(PICKUP)
    is_historical = pickup < cutoff
    hour_of_week = F.pmod(
        hour_boundaries_between(cutoff, pickup), F.lit(HOURS_PER_WEEK)
    )
    zone_counts = (
        trips.filter((pickup >= start) & (pickup < end))
        .groupBy("pulocationid", hour_of_week.alias("hour"))
        .agg(
            F.count_if(is_historical).alias("past"),
            F.count_if(~is_historical).alias("actual"),
        )
    )
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    hour_spine = zones.select("borough").distinct().withColumn("hour", all_hours)
    borough_counts = (
        with_zone(zone_counts, zones, "pulocationid", borough="borough")
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("borough", "hour")
        .agg(
            sum_or_zero("past").alias("past"),
            sum_or_zero("actual").alias("actual_trips"),
        )
        .withColumn("of_borough", F.sum("past").over(Window.partitionBy("borough")))
    )
    hour_window = Window.partitionBy("hour")
    borough_share = F.try_divide("of_borough", F.sum("of_borough").over(hour_window))
    expected = F.coalesce(borough_share * F.sum("past").over(hour_window), F.lit(0.0))
    correction = (F.col("past") + _PRIOR_TRIPS) / (F.col("expected") + _PRIOR_TRIPS)
    return borough_counts.withColumn("expected", expected).select(
        "borough",
        add_seconds(cutoff, F.col("hour") * HOUR).alias("hour_start"),
        "actual_trips",
        (F.col("expected") * correction / lookback_weeks).alias("forecast_trips"),
    )
