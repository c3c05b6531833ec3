"""Queries on source trip records before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from curblake.operators.expansion import generate_milestone_events, generate_trip_ticks
from curblake.operators.reconciliation import trip_totals, combine_revenue_parts
from curblake.operators.trips import (
    PICKUP,
    assign_drivers,
    profile_sources,
    find_duplicate_trips,
    sample_per_source,
)
from curblake.queries.common import load_source_year_trips, zones
from curblake.sources.inputs import read_input
from curblake.sources.manifest import read_manifest, write_manifest
from curblake.sources.scratch import scratch_path


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trip count and revenue control totals to a manifest and read them back."""
    manifest_path = scratch_path(spark, "manifest")
    write_manifest(trip_totals(load_source_year_trips(spark, data_dir)), manifest_path)
    return read_manifest(spark, manifest_path).select(
        "total_trips", combine_revenue_parts().alias("total_revenue")
    )


def source_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in each monthly trip file before it is loaded."""
    return profile_sources(
        read_input(spark, data_dir, "trip_records"), zones(spark, data_dir)
    )


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips duplicated under a different ID, each with its original trip ID."""
    return find_duplicate_trips(read_input(spark, data_dir, "trip_records"))


def monthly_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to 70,000 trips from each monthly file."""
    sample = sample_per_source(load_source_year_trips(spark, data_dir))
    return sample.select("trip_id", "source_file", "draw_rank", PICKUP, "total_amount")


def driver_pool_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a driver from the pool, uniformly and deterministically."""
    trips, driver_pool = (
        read_input(spark, data_dir, name) for name in ("trip_records", "driver_pool")
    )
    return assign_drivers(trips, driver_pool).select(
        "trip_id", "pool_slot", "driver_id", "fleet"
    )


def trip_milestone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five milestone events of each trip, with deterministic IDs and JSON payloads."""
    return generate_milestone_events(load_source_year_trips(spark, data_dir))


def trip_minute_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every trip into one tick per minute."""
    return generate_trip_ticks(load_source_year_trips(spark, data_dir))
