"""Gap-based sessionization: a new session starts when inactivity exceeds a given gap.

Events in a tumbling window (*slot*) as long as the gap always share a session, so they are
pre-aggregated to one *span* per slot. The rows sorted per key then scale with the time range, not
the event count: a terminal that floods the lake for a year produces a few hundred spans a day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.times import floor_time, add_seconds


def build_slot_spans(
    events: DataFrame, group_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Compute ``first_time``, ``last_time`` and ``event_count`` per group and ``slot``."""
    return events.groupBy(
        *group_cols, floor_time("event_timestamp", gap_seconds).alias("slot")
    ).agg(
        F.min("event_timestamp").alias("first_time"),
        F.max("event_timestamp").alias("last_time"),
        F.count("*").alias("event_count"),
    )


def merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's spans into a single span that covers them all."""
    return spans.groupBy(*group_cols).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("event_count").alias("event_count"),
    )


def assign_session_numbers(
    spans: DataFrame, group_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_number``, starting at 1 in time order. The spans must not overlap."""
    window = Window.partitionBy(*group_cols).orderBy("first_time")
    session_expiry = add_seconds(F.lag("last_time").over(window), gap_seconds)
    gap_count = F.count_if("_after_pause").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("_after_pause", F.col("first_time") > session_expiry)
        .withColumn("session_number", (gap_count + 1).cast("int"))
        .drop("_after_pause")
    )


def merge_sessions(
    spans: DataFrame, group_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return one span per session. Reapply to daily results to merge sessions across days."""
    numbered_df = assign_session_numbers(spans, group_cols, gap_seconds)
    return merge_spans(numbered_df, [*group_cols, "session_number"]).drop(
        "session_number"
    )
