"""Queries for late, duplicate and out-of-order event arrivals."""

from pyspark.sql import DataFrame, SparkSession

from curblake.event_types import PAID
from curblake.operators import arrivals
from curblake.queries.common import bronze, events


def lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages of instant, late, very late and unexpected arrivals."""
    return arrivals.compute_delay_histogram(events(spark, data_dir))


def retried_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once and whether their retries span files or conflict."""
    return arrivals.build_retry_report(bronze(spark, data_dir))


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative completeness of each event date by ingestion lag in days."""
    return arrivals.compute_completeness_by_lag(events(spark, data_dir))


def daily_metrics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily metrics as of end of day and later cutoffs with their final values."""
    return arrivals.compute_metrics_as_of(events(spark, data_dir, payload_types=[PAID]))


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events, trips and revenue a stream would drop at each watermark delay."""
    return arrivals.compute_watermark_losses(
        events(spark, data_dir, payload_types=[PAID])
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that arrived out of event-time order for each trip."""
    return arrivals.summarize_out_of_order_events(events(spark, data_dir))
