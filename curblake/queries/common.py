"""Data loaders and setup helpers shared by the queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from curblake.event_types import FACT_TYPES, PAID
from curblake.operators.dedup import to_silver
from curblake.operators.gold import daily_metrics, fact_trips
from curblake.operators.landing import get_valid_deliveries, parse_lines
from curblake.operators.trips import filter_by_pickup_year
from curblake.plans.lake import Lake
from curblake.plans.silver import build_silver
from curblake.sources.inputs import read_input


def load_source_year_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip records with a pickup time in the source year."""
    return filter_by_pickup_year(read_input(spark, data_dir, "trip_records"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone dimension."""
    return read_input(spark, data_dir, "zone_lookup")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bronze deliveries, including retries."""
    return read_input(spark, data_dir, "bronze_events")


def waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pending queue lines and return the valid deliveries."""
    return get_valid_deliveries(parse_lines(read_input(spark, data_dir, "queue_lines")))


def events(
    spark: SparkSession,
    data_dir: str,
    event_types: Collection[str] | None = None,
    payload_types: Collection[str] | None = None,
) -> DataFrame:
    """Load deduplicated bronze events. See ``to_silver`` for the options."""
    return to_silver(bronze(spark, data_dir), event_types, payload_types)


def load_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold daily metrics from bronze."""
    return daily_metrics(events(spark, data_dir, payload_types=[PAID]))


def load_trip_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold trip facts from bronze."""
    return fact_trips(events(spark, data_dir, FACT_TYPES))


def lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and build its silver table from bronze."""
    lake = Lake.in_scratch(spark)
    build_silver(lake.silver, bronze(spark, data_dir))
    return lake
