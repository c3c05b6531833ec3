"""Alerts on trips that need attention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.event_types import COMPLETED, PAID
from curblake.functions.times import MINUTE, floor_time, add_seconds

PAYMENT_GRACE_SECONDS = 10 * MINUTE


def unpaid_completions(silver: DataFrame) -> DataFrame:
    """Return completions with no payment for the same trip in the next ten minutes of event time.

    A faulty terminal can send any number of payments, so they are pre-aggregated into ten-minute
    buckets instead of being joined directly. If any payment falls within the grace period, so does
    either the latest payment in the completion's bucket or the earliest in the next bucket.
    """
    event_time = F.col("event_timestamp")
    grace_seconds = PAYMENT_GRACE_SECONDS
    bucketed = silver.filter(event_time.isNotNull()).withColumn(
        "slot", floor_time(event_time, grace_seconds)
    )

    def build_candidate(paid_at_col: str, bucket: Column) -> Column:
        return F.struct(F.col(paid_at_col).alias("paid_at"), bucket.alias("paid_slot"))

    candidates = [
        build_candidate("latest", F.col("slot")),
        build_candidate("earliest", add_seconds("slot", -grace_seconds)),
    ]
    payments = (
        bucketed.filter(F.col("event_type") == PAID)
        .groupBy(F.col("trip_id").alias("paid_trip"), "slot")
        .agg(F.min(event_time).alias("earliest"), F.max(event_time).alias("latest"))
        .select("paid_trip", F.inline(F.array(*candidates)))
    )
    join_conditions = [
        F.col("paid_trip") == F.col("trip_id"),
        F.col("paid_slot") == F.col("slot"),
        F.col("paid_at").between(event_time, add_seconds(event_time, grace_seconds)),
    ]
    return (
        bucketed.filter(F.col("event_type") == COMPLETED)
        .join(payments, join_conditions, "left_anti")
        .select("event_id", "trip_id", event_time.alias("completed_at"))
    )
