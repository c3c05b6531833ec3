"""Graph queries on the zone-to-zone trip network."""

from pyspark.sql import DataFrame, SparkSession

from curblake.operators import networks
from curblake.queries.common import load_source_year_trips, zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their long-run visit probability in a random walk over observed trips."""
    return networks.rank_zones(
        load_source_year_trips(spark, data_dir), zones(spark, data_dir)
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shortest-path travel times between zones from observed trips."""
    return networks.compute_travel_times(
        load_source_year_trips(spark, data_dir), zones(spark, data_dir)
    )


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into dispatch areas by linking each to its most common destination."""
    return networks.find_catchments(
        load_source_year_trips(spark, data_dir), zones(spark, data_dir)
    )
