"""Drill-down reports on demand by location and time, computed from the trip facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.columns import single_row_dataframe
from curblake.functions.numbers import money_sum, money_sum_or_zero, sum_or_zero
from curblake.functions.times import HOURS_PER_WEEK, to_calendar_date, hour_of_week
from curblake.operators.gold import wait_seconds
from curblake.operators.ordered import exact_percentiles
from curblake.operators.zones import with_zone

WAIT_PERCENTILES = (50, 90, 99)


def build_flow_matrix(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and mean distance between known zones, ranked within each origin."""
    origin = "pickup_location_id"
    destination = "dropoff_location_id"
    flows = facts.groupBy(origin, destination).agg(
        F.count("*").alias("total_trips"),
        money_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    origin_window = Window.partitionBy(origin)
    rank_window = origin_window.orderBy(F.desc("total_trips"), destination)
    return with_zone(with_zone(flows, zones, origin), zones, destination).withColumns(
        {
            "share_of_origin": F.col("total_trips")
            / F.sum("total_trips").over(origin_window),
            "destination_rank": F.row_number().over(rank_window),
        }
    )


def build_weekly_profile(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per borough for all 168 hours of the week, with Monday as day 1."""
    hour = F.col("hour_of_week")
    by_zone = (
        facts.filter(F.col("start_time").isNotNull())
        .groupBy("pickup_location_id", hour_of_week("start_time").alias("hour_of_week"))
        .count()
    )
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    hour_spine = (
        zones.select("borough").distinct().withColumn("hour_of_week", all_hours)
    )
    borough_total = F.sum("total_trips").over(Window.partitionBy("borough"))
    return (
        with_zone(by_zone, zones, "pickup_location_id", borough="borough")
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("borough", hour)
        .agg(sum_or_zero("count").alias("total_trips"))
        .select(
            "borough",
            (F.floor(hour / 24) + 1).cast("int").alias("day_of_week"),
            (hour % 24).cast("long").alias("start_hour"),
            "total_trips",
            F.try_divide("total_trips", borough_total).alias("share_of_borough"),
        )
    )


def compute_revenue_rollup(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue to the ``zone``, ``borough``, ``month`` and ``total`` grains.

    Facts with an unknown month or zone are grouped under null, so totals reconcile across grains.
    """
    month = F.trunc(to_calendar_date("start_time"), "month").alias("start_month")
    by_zone = facts.groupBy(month, "pickup_location_id").agg(
        F.count("*").alias("total_trips"),
        money_sum_or_zero("total_amount").alias("revenue"),
    )
    enriched = with_zone(
        by_zone,
        zones,
        "pickup_location_id",
        "left",
        borough="borough",
        zone_name="zone_name",
    )
    rollup_cols = ["start_month", "borough", "zone_name"]
    totals = [
        sum_or_zero("total_trips").alias("total_trips"),
        money_sum_or_zero("revenue").alias("revenue"),
    ]
    grain = (
        F.when(F.grouping("start_month") == 1, "total")
        .when(F.grouping("borough") == 1, "month")
        .when(F.grouping("zone_name") == 1, "borough")
        .otherwise("zone")
    )
    # A rollup of empty input returns no rows, but the report must always have a grand total.
    empty_total = single_row_dataframe(facts.sparkSession, grain="total")
    return (
        enriched.rollup(*rollup_cols)
        .agg(grain.alias("grain"), *totals)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", *rollup_cols)
        .agg(*totals)
    )


def compute_wait_percentiles(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact wait time percentiles by pickup borough and hour of day."""
    waits = facts.withColumn("wait", wait_seconds()).filter(F.col("wait").isNotNull())
    enriched = with_zone(waits, zones, "pickup_location_id", borough="borough")
    percentile_cols = {
        f"p{percent}_wait_seconds": percent for percent in WAIT_PERCENTILES
    }
    percentiles = exact_percentiles(
        enriched, ["borough", "start_hour"], "wait", percentile_cols
    )
    return percentiles.withColumnRenamed("row_count", "trip_count")
