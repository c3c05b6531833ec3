"""Queries for event queue ingestion, export and delivery simulation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.operators.disturbance import (
    inject_duplicates,
    simulate_arrival_delays,
    with_delivery_positions,
)
from curblake.operators.landing import parse_lines, get_rejected_lines
from curblake.plans.bronze import append_new_lines, land_lines
from curblake.plans.lake import Lake
from curblake.queries.common import bronze, events
from curblake.sources.inputs import read_input
from curblake.sources.queue import export_queue, read_exported_queue
from curblake.sources.scratch import scratch_path


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid queue lines as is to bronze, partitioned by ingest date, and read them back."""
    lake = Lake.in_scratch(spark)
    land_lines(lake, read_input(spark, data_dir, "queue_lines"))
    return lake.bronze.read().select(
        "line_id",
        *schemas.EVENTS.names,
        "ingest_timestamp",
        "ingest_date",
        "source_file"
    )


def queue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid queue lines with their rejection reasons."""
    quarantine = Lake.in_scratch(spark).quarantine
    append_new_lines(
        quarantine,
        get_rejected_lines(parse_lines(read_input(spark, data_dir, "queue_lines"))),
    )
    return quarantine.read().drop("ingest_date")


def event_queue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated events as JSON Lines, each trip within one file, and read them back."""
    export_dir = scratch_path(spark, "queue")
    export_queue(events(spark, data_dir), export_dir, trip_ids=bronze(spark, data_dir))
    return read_exported_queue(spark, export_dir).select(
        "event_id",
        "trip_id",
        "event_type",
        "event_timestamp",
        F.col("payload").isNotNull().alias("has_payload"),
        "payload",
        F.col("source_file").alias("file_name"),
    )


def arrival_tier_stamping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a deterministic arrival time in one of three delay tiers."""
    return simulate_arrival_delays(
        events(spark, data_dir).select("event_id", "event_timestamp")
    )


def replay_and_scramble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate a deterministic 1% of events and permute delivery order within each ingest date."""
    time_cols = ["event_timestamp", "ingest_timestamp", "ingest_date"]
    deliveries = inject_duplicates(events(spark, data_dir)).select(
        "event_id", "copy_number", "event_type", *time_cols
    )
    return with_delivery_positions(deliveries)
