"""Queries for vehicles, GPS tracks and drivers."""

from pyspark.sql import DataFrame, SparkSession

from curblake import schemas
from curblake.event_types import ASSIGNED, COMPLETED, MILESTONES, PING
from curblake.operators import fleet, tracks
from curblake.operators.gold import fact_trips
from curblake.queries.common import events, load_source_year_trips
from curblake.sources.inputs import read_input
from curblake.sources.scratch import materialize


def trip_track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each trip's GPS track and compare its length with the metered distance."""
    return tracks.compute_track_lengths(events(spark, data_dir, (PING, COMPLETED)))


def ping_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source trip's ping coverage and longest gap, expecting one ping per minute."""
    return tracks.compute_ping_coverage(
        load_source_year_trips(spark, data_dir), events(spark, data_dir, [PING])
    )


def ping_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells that many distinct trips pass through."""
    return tracks.find_hotspots(events(spark, data_dir, [PING]))


def driver_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each trip to its last assigned driver and aggregate earnings by driver and date."""
    milestones = materialize(
        events(spark, data_dir, MILESTONES).select(schemas.EVENTS.names)
    )
    driver_pool = read_input(spark, data_dir, "driver_pool")
    return fleet.compute_daily_earnings(milestones, fact_trips(milestones), driver_pool)


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's assignments into shifts based on inactivity gaps."""
    return fleet.sessionize_shifts(events(spark, data_dir, [ASSIGNED]))


def daily_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day for fleet sizing."""
    return fleet.compute_peak_concurrency(load_source_year_trips(spark, data_dir))
