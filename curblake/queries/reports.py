"""Dashboard and drill-down report queries."""

from pyspark.sql import DataFrame, SparkSession

from curblake.operators import dashboard, demand
from curblake.operators.gold import prepare_gold_inputs
from curblake.plans.gold import gold_views, read_dashboard
from curblake.plans.lake import Lake
from curblake.plans.views import build_views
from curblake.queries.common import bronze, load_daily_metrics, load_trip_facts, zones
from curblake.sources.scratch import temporary_scratch


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both gold tables and compute all dashboard metrics from that snapshot."""
    lake = Lake.in_scratch(spark)
    with temporary_scratch(spark) as scratch:
        build_views(
            gold_views(lake),
            scratch.materialize(prepare_gold_inputs(bronze(spark, data_dir))),
        )
    return read_dashboard(lake, zones(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zone names by pickup count."""
    return dashboard.get_top_zones(
        load_trip_facts(spark, data_dir), zones(spark, data_dir), "pickup"
    )


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zone names by dropoff count."""
    return dashboard.get_top_zones(
        load_trip_facts(spark, data_dir), zones(spark, data_dir), "dropoff"
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start hour of day."""
    return dashboard.count_trips_by_hour(load_trip_facts(spark, data_dir))


def revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by pickup borough."""
    return dashboard.compute_borough_revenue(
        load_trip_facts(spark, data_dir), zones(spark, data_dir)
    )


def operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wait time from request to start and the mean trip distance."""
    return dashboard.compute_mean_wait_and_distance(load_trip_facts(spark, data_dir))


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and total trip count."""
    return dashboard.compute_grand_totals(load_daily_metrics(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue in date order, with a seven-day moving average and running total."""
    return dashboard.compute_revenue_trend(load_daily_metrics(spark, data_dir))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by origin-destination pair and rank destinations per origin."""
    return demand.build_flow_matrix(
        load_trip_facts(spark, data_dir), zones(spark, data_dir)
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per borough for all 168 hours of the week, including hours with no trips."""
    return demand.build_weekly_profile(
        load_trip_facts(spark, data_dir), zones(spark, data_dir)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by month, borough and zone, with subtotals at every level."""
    return demand.compute_revenue_rollup(
        load_trip_facts(spark, data_dir), zones(spark, data_dir)
    )


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 rider wait times by pickup borough and hour of day."""
    return demand.compute_wait_percentiles(
        load_trip_facts(spark, data_dir), zones(spark, data_dir)
    )
