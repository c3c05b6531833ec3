"""Reports on driver activity and required fleet size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.event_types import ASSIGNED
from curblake.functions.columns import prevent_filter_pushdown
from curblake.functions.numbers import money_sum_or_zero, sum_or_zero
from curblake.functions.times import HOUR, to_calendar_date
from curblake.operators.dedup import deduplicate_by_key
from curblake.operators.ordered import OrderedChunks
from curblake.operators.payloads import with_payload
from curblake.operators.sessions import (
    merge_spans,
    assign_session_numbers,
    build_slot_spans,
)
from curblake.operators.trips import DROPOFF, PICKUP
from curblake.sources.scratch import materialize

SHIFT_GAP_SECONDS = 2 * HOUR


def assignments(events: DataFrame) -> DataFrame:
    """Return assignment events that have a timestamp and a driver, with ``driver_id`` parsed."""
    assigned = events.filter(
        (F.col("event_type") == ASSIGNED) & F.col("event_timestamp").isNotNull()
    )
    parsed = prevent_filter_pushdown(
        with_payload(assigned, {"driver_id": None}), "driver_id"
    )
    return parsed.filter(F.col("driver_id").isNotNull())


def compute_daily_earnings(
    silver: DataFrame, facts: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Total trips, miles and revenue per driver and day, crediting the last assigned driver."""
    latest_first = [F.desc("event_timestamp"), F.desc("event_id")]
    latest_assignments = deduplicate_by_key(
        assignments(silver), "trip_id", latest_first
    )
    metrics = {
        "total_trips": F.count("*"),
        "total_miles": sum_or_zero("trip_distance"),
        "revenue": money_sum_or_zero("total_amount"),
    }
    return (
        facts.filter(F.col("start_time").isNotNull())
        .join(latest_assignments.select("trip_id", "driver_id"), "trip_id")
        .groupBy("driver_id", to_calendar_date("start_time").alias("work_date"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(drivers, "driver_id", "left")
        .select("driver_id", "work_date", "fleet", *metrics)
    )


def sessionize_shifts(
    silver: DataFrame, gap_seconds: int = SHIFT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each driver's assignments into shifts, splitting on gaps over ``gap_seconds``."""
    slot_keys = ["driver_id", "slot"]
    trip_spans = materialize(
        build_slot_spans(assignments(silver), ["driver_id", "trip_id"], gap_seconds)
    )
    sessions = assign_session_numbers(
        merge_spans(trip_spans, slot_keys), ["driver_id"], gap_seconds
    )
    shift_by_slot = sessions.select(
        *slot_keys, F.col("session_number").alias("shift_number")
    )
    return (
        trip_spans.join(shift_by_slot, slot_keys)
        .groupBy("driver_id", "shift_number")
        .agg(
            F.min("first_time").alias("first_assignment"),
            F.max("last_time").alias("last_assignment"),
            F.sum("event_count").alias("assignment_count"),
            F.count_distinct("trip_id").alias("trip_count"),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per pickup date and when it was first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Concurrency is a running sum of
    pickups minus dropoffs, which avoids a self-join.
    """
    endpoints = [
        F.struct(F.col(timestamp_col).alias("instant"), F.lit(delta).alias("change"))
        for timestamp_col, delta in ((PICKUP, 1), (DROPOFF, -1))
    ]
    deltas = (
        trips.filter(F.col(DROPOFF) > F.col(PICKUP))
        .select(F.inline(F.array(*endpoints)))
        .groupBy("instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("pickups"),
            F.sum("change").alias("change"),
        )
    )
    peak_sort_key = F.struct(-F.col("under_way"), "instant")
    return (
        OrderedChunks(deltas, [], ["instant"])
        .running_sum("change", "under_way")
        .filter(F.col("pickups") > 0)
        .groupBy(to_calendar_date("instant").alias("pickup_date"))
        .agg(
            F.sum("pickups").alias("pickups"),
            F.max("under_way").alias("peak_trips"),
            F.min_by("instant", peak_sort_key).alias("peak_time"),
        )
    )
