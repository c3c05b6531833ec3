"""Ingestion metrics for late, duplicate and out-of-order events."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curblake.event_types import COMPLETED
from curblake.functions.numbers import money_sum_or_zero, rounded_ratio
from curblake.functions.times import (
    HOUR,
    to_calendar_date,
    hour_boundaries_between,
    seconds_between,
)
from curblake.operators.dedup import prefilter_retries
from curblake.operators.ordered import OrderedChunks
from curblake.operators.payloads import with_amounts
from curblake.sources.scratch import get_app_scratch_dir


class DelayBucket(NamedTuple):
    """A range of ingestion delays from ``least_hours`` to ``most_hours``, inclusive."""

    name: str
    label: str
    least_hours: int
    most_hours: int


# Known network delay ranges and their report labels.
DELAY_BUCKETS = (
    DelayBucket("instant", "0. Instant (< 1 hr)", 0, 0),
    DelayBucket("late", "1. Late (1-6 hrs)", 1, 6),
    DelayBucket("very_late", "2. Very Late (12-48 hrs)", 12, 48),
)
UNEXPECTED_LABEL = "3. Unexpected Delay"

RESTATEMENT_DAYS = (0, 1, 2, 7)
ALLOWANCE_HOURS = (1, 6, 24, 49, 168)


def delay_hours() -> Column:
    """Return the ingestion delay as the number of clock-hour boundaries crossed."""
    return hour_boundaries_between("event_timestamp", "ingest_timestamp")


def delay_label(hours: Column) -> Column:
    """Return the bucket label, or ``UNEXPECTED_LABEL`` for a negative, null or unmatched delay."""
    labels = [
        F.when(hours.between(b.least_hours, b.most_hours), b.label)
        for b in DELAY_BUCKETS
    ]
    return F.coalesce(*labels, F.lit(UNEXPECTED_LABEL))


def compute_delay_histogram(silver: DataFrame) -> DataFrame:
    """Compute the count and percentage of events in each delay bucket."""
    count = F.col("event_count")
    global_window = Window.partitionBy()
    return (
        silver.select(delay_hours().alias("hours"))
        .groupBy(delay_label(F.col("hours")).alias("delay_bucket"))
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "percentage",
            rounded_ratio(count * 100, F.sum(count).over(global_window), 2),
        )
        .orderBy("delay_bucket")
    )


def build_retry_report(bronze: DataFrame) -> DataFrame:
    """Report events delivered more than once, with distinct arrival, file and version counts.

    Only id hashes are shuffled to find candidate duplicates, followed by just the matching rows.
    Exact duplicates are pre-aggregated so that a heavily retried event does not cause task skew.
    """
    file_cols = ["ingest_date", "source_file"]
    version_cols = ["trip_id", "event_type", "event_timestamp", "payload"]
    candidates = prefilter_retries(
        bronze, get_app_scratch_dir(bronze.sparkSession)
    ).suspects
    return (
        candidates.groupBy("event_id", "ingest_timestamp", *file_cols, *version_cols)
        .count()
        .groupBy("event_id")
        .agg(
            F.sum("count").alias("delivery_count"),
            F.count_distinct("ingest_timestamp").alias("arrival_count"),
            F.min("ingest_timestamp").alias("first_arrival"),
            F.max("ingest_timestamp").alias("last_arrival"),
            F.count_distinct(F.struct(*file_cols)).alias("file_count"),
            F.count_distinct(F.struct(*version_cols)).alias("version_count"),
        )
        .filter(F.col("delivery_count") > 1)
    )


def compute_completeness_by_lag(silver: DataFrame) -> DataFrame:
    """Compute the cumulative share of each event date's events ingested by each day of lag."""
    date_window = Window.partitionBy("event_date")
    return (
        _drop_null_timestamps(silver)
        .groupBy("event_date", _lag_days().alias("lag_days"))
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "arrived_so_far", F.sum("event_count").over(date_window.orderBy("lag_days"))
        )
        .withColumn(
            "share_complete",
            F.col("arrived_so_far") / F.sum("event_count").over(date_window),
        )
    )


def compute_metrics_as_of(
    silver: DataFrame, days_after: Sequence[int] = RESTATEMENT_DAYS
) -> DataFrame:
    """Compute daily trips and revenue as of each ``days_after`` offset, alongside final totals."""
    metrics_by_lag = (
        with_amounts(_drop_null_timestamps(silver))
        .groupBy("event_date", _lag_days().alias("lag_days"))
        .agg(
            F.count_if(F.col("event_type") == COMPLETED).alias("trips"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
    )
    has_arrived = F.col("lag_days") <= F.col("days_after")
    return (
        metrics_by_lag.withColumn("days_after", F.explode(F.lit(list(days_after))))
        .groupBy("event_date", "days_after")
        .agg(
            F.sum(F.when(has_arrived, F.col("trips")).otherwise(0)).alias(
                "known_trips"
            ),
            money_sum_or_zero(F.when(has_arrived, F.col("revenue"))).alias(
                "known_revenue"
            ),
            F.sum("trips").alias("final_trips"),
            money_sum_or_zero("revenue").alias("final_revenue"),
        )
    )


def compute_watermark_losses(
    silver: DataFrame, watermark_hours: Sequence[int] = ALLOWANCE_HOURS
) -> DataFrame:
    """Compute the events, trips and revenue a stream would drop at each watermark delay."""
    events = with_amounts(_drop_null_timestamps(silver)).withColumn(
        "is_completion", F.col("event_type") == COMPLETED
    )

    def aggregate_losses(hours: int) -> Column:
        is_dropped = F.col("setback_seconds") > hours * HOUR
        return F.struct(
            F.lit(hours).alias("allowance_hours"),
            F.count("*").alias("total_events"),
            F.count_if(is_dropped).alias("lost_events"),
            F.count_if(is_dropped & F.col("is_completion")).alias("lost_trips"),
            money_sum_or_zero(F.when(is_dropped, F.col("total_amount"))).alias(
                "lost_revenue"
            ),
        )

    return (
        _with_out_of_order_lag(events, [], ["is_completion", "total_amount"])
        .agg(F.array(*map(aggregate_losses, watermark_hours)).alias("losses"))
        .select(F.inline("losses"))
    )


def summarize_out_of_order_events(silver: DataFrame) -> DataFrame:
    """Count the out-of-order events within each trip and report their maximum lag."""
    return (
        _with_out_of_order_lag(_drop_null_timestamps(silver), ["trip_id"], [])
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("setback_seconds") > 0).alias("overtaken_count"),
            F.max("setback_seconds").alias("max_setback_seconds"),
        )
    )


def _drop_null_timestamps(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("event_timestamp").isNotNull())


def _lag_days() -> Column:
    return F.datediff(to_calendar_date("ingest_timestamp"), "event_date")


def _with_out_of_order_lag(
    events: DataFrame, group_cols: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Add ``setback_seconds``, each event's lag behind the maximum event time ingested so far.

    Ties in ingest time are ordered by event time, so events that arrive together are never out of
    order relative to each other.
    """
    passthrough_cols = [*group_cols, *extra_cols]
    time_cols = ["ingest_timestamp", "event_timestamp"]
    projected = events.select(
        *passthrough_cols, *time_cols, F.hash("event_id").alias("spread")
    )
    with_running_max = OrderedChunks(
        projected, group_cols, [*time_cols, "spread"]
    ).running_max("event_timestamp", "high_mark")
    return with_running_max.withColumn(
        "setback_seconds", seconds_between("event_timestamp", "high_mark")
    )
