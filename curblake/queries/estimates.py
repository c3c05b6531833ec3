"""Approximate queries that trade accuracy for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from curblake.operators import sketches
from curblake.operators.membership import BLOOM_FILTER
from curblake.plans.lake import Lake
from curblake.queries.common import bronze, events, waiting


def approx_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events and trips per ingest date, without deduplicating bronze."""
    return sketches.estimate_daily_volumes(bronze(spark, data_dir))


def approx_weekly_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily driver sketches and use them to estimate daily and seven-day active drivers."""
    sketch_table = Lake.in_scratch(spark).table(
        "sketches/drivers", sketches.DRIVER_SKETCHES
    )
    sketch_table.overwrite(sketches.sketch_daily_drivers(bronze(spark, data_dir)))
    return sketches.estimate_active_drivers(sketch_table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival delays per event type to help choose a watermark delay."""
    return sketches.estimate_delay_quantiles(events(spark, data_dir))


def approx_runaway_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter trip IDs in bronze, such as those from stuck terminals."""
    return sketches.find_heavy_hitter_trips(bronze(spark, data_dir))


def approx_retry_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of bronze event IDs and flag queued lines that may be duplicates."""
    bloom_table = Lake.in_scratch(spark).table("sketches/event_ids", BLOOM_FILTER)
    bloom_table.overwrite(sketches.build_event_id_bloom_filter(bronze(spark, data_dir)))
    lines = waiting(spark, data_dir).select("line_id", "event_id")
    return sketches.flag_possible_duplicates(lines, bloom_table.read())
