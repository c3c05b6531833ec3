"""Queries for data that has not been ingested into the lake yet."""

from pyspark.sql import DataFrame, SparkSession

from curblake.event_types import MILESTONES
from curblake.operators import backlog
from curblake.operators.dedup import to_silver
from curblake.queries.common import bronze, load_source_year_trips, waiting
from curblake.sources.inputs import read_input


def queue_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each queue file is landed, partly landed, waiting or skipped."""
    lines = read_input(spark, data_dir, "queue_lines")
    return backlog.build_queue_inventory(bronze(spark, data_dir), lines)


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify rejected lines that must be resent because their event has no valid delivery."""
    lines = read_input(spark, data_dir, "queue_lines")
    return backlog.triage_rejects(lines, bronze(spark, data_dir))


def missing_milestone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use trip records to reconstruct milestones missing from both bronze and the queue."""
    deliveries = bronze(spark, data_dir).unionByName(waiting(spark, data_dir))
    milestones = to_silver(deliveries, MILESTONES)
    return backlog.missing_milestones(
        load_source_year_trips(spark, data_dir), milestones
    )
