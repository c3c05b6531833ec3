"""Operations dashboard metrics, computed from the gold tables and the zone dimension.

Facts are pre-aggregated by location id before joining the dimension, so a high-volume zone
contributes one row and does not skew the join.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.numbers import money_sum, money_sum_or_zero, sum_or_zero
from curblake.functions.times import MINUTE
from curblake.operators.gold import wait_seconds
from curblake.operators.zones import with_zone

TOP_ZONES = 10
TREND_DAYS = 7


def get_top_zones(
    facts: DataFrame, zones: DataFrame, role: str, count: int = TOP_ZONES
) -> DataFrame:
    """Return the top ``pickup`` or ``dropoff`` zones by trip count, breaking ties by name.

    Ids that share a name count as one zone. Trips with a null or unknown id are excluded.
    """
    id_col = f"{role}_location_id"
    zone_col = f"{role}_zone"
    return (
        with_zone(
            facts.groupBy(id_col).count(), zones, id_col, **{zone_col: "zone_name"}
        )
        .groupBy(zone_col)
        .agg(F.sum("count").alias("total_trips"))
        .orderBy(F.desc("total_trips"), F.asc_nulls_last(zone_col))
        .limit(count)
    )


def count_trips_by_hour(facts: DataFrame) -> DataFrame:
    """Count trips by start hour; trips that never started sort last."""
    counts = facts.groupBy("start_hour").agg(F.count("*").alias("total_trips"))
    return counts.orderBy(F.asc_nulls_last("start_hour"))


def compute_borough_revenue(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return revenue by pickup borough, highest first."""
    by_zone = facts.groupBy("pickup_location_id").agg(
        money_sum("total_amount").alias("revenue")
    )
    return (
        with_zone(by_zone, zones, "pickup_location_id", borough="borough")
        .groupBy("borough")
        .agg(money_sum("revenue").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("borough"))
    )


def compute_mean_wait_and_distance(facts: DataFrame) -> DataFrame:
    """Return the mean wait in minutes and the mean distance, ignoring nulls per metric."""
    return facts.agg(
        (F.avg(wait_seconds()) / MINUTE).alias("avg_wait_minutes"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def compute_grand_totals(daily: DataFrame) -> DataFrame:
    """Sum revenue and trips across all days."""
    return daily.agg(
        money_sum_or_zero("total_revenue").alias("total_revenue"),
        sum_or_zero("total_trips").alias("total_trips"),
    )


def compute_revenue_trend(daily: DataFrame) -> DataFrame:
    """Add a seven-day moving average and running total of revenue, ordered by date.

    Null dates are dropped and missing days count as 0 in the mean. The windows see one row per day.
    """
    date_window = Window.orderBy(F.unix_date("event_date"))
    rolling_window = date_window.rangeBetween(1 - TREND_DAYS, Window.currentRow)
    return (
        daily.filter(F.col("event_date").isNotNull())
        .withColumn(
            "revenue_7d_mean", F.sum("total_revenue").over(rolling_window) / TREND_DAYS
        )
        .withColumn("running_revenue", F.sum("total_revenue").over(date_window))
        .orderBy("event_date")
    )


def build_dashboard_panels(
    daily: DataFrame, facts: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return all dashboard metrics in long format: ``panel``, ``label`` and ``metric_value``."""

    def unpivot_metrics(metrics: DataFrame) -> DataFrame:
        return metrics.unpivot([], metrics.columns, "label", "metric_value")

    panels = [
        ("daily_revenue", daily.select("event_date", "total_revenue")),
        ("top_pickup_zones", get_top_zones(facts, zones, "pickup")),
        ("top_dropoff_zones", get_top_zones(facts, zones, "dropoff")),
        ("peak_hours", count_trips_by_hour(facts)),
        ("revenue_by_borough", compute_borough_revenue(facts, zones)),
        ("kpi", unpivot_metrics(compute_grand_totals(daily))),
        ("kpi", unpivot_metrics(compute_mean_wait_and_distance(facts))),
    ]
    panel_dfs = (
        metrics.toDF("label", "metric_value").select(
            F.lit(panel).alias("panel"),
            F.col("label").cast("string"),
            F.col("metric_value").cast("double"),
        )
        for panel, metrics in panels
    )
    return reduce(DataFrame.unionByName, panel_dfs)
