"""Expand completed trips into events. This is the inverse of building the trip fact table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import ASSIGNED, COMPLETED, PAID, PING, REQUESTED, STARTED
from curblake.functions.numbers import ceil_div, finite_or_null
from curblake.functions.times import MINUTE, add_seconds, rounded_seconds_between
from curblake.operators.trips import DROPOFF, PICKUP
from curblake.session import shuffle_partitions


class Milestone(NamedTuple):
    """An event that occurs ``offset_seconds`` after the trip's ``anchor`` timestamp column."""

    event_type: str
    anchor: str
    offset_seconds: int
    fields: tuple[str, ...]


# The assumed timing and the payload fields of each trip milestone.
MILESTONES = (
    Milestone(REQUESTED, PICKUP, -30, ("pickup_location_id",)),
    Milestone(ASSIGNED, PICKUP, -15, ("driver_id", "pickup_location_id")),
    Milestone(STARTED, PICKUP, 0, ("pickup_location_id",)),
    Milestone(COMPLETED, DROPOFF, 0, ("trip_distance", "dropoff_location_id")),
    Milestone(PAID, DROPOFF, 10, ("total_amount",)),
)

_TICKS_PER_BLOCK = 4_096


def generate_event_id(event_type: Column, sequence_number: Column) -> Column:
    """Build a deterministic event id, so re-expanding a trip yields retries, not new events."""
    return F.concat_ws(":", "trip_id", event_type, sequence_number.cast("string"))


def generate_milestone_events(
    trips: DataFrame, milestones: tuple[Milestone, ...] = MILESTONES
) -> DataFrame:
    """Generate one event per trip and milestone, with its fields as columns and a JSON payload.

    Assignment events include a driver only if ``trips`` has a ``driver_id`` column.
    """
    fields = {
        "pickup_location_id": F.col("pulocationid"),
        "dropoff_location_id": F.col("dolocationid"),
        "trip_distance": finite_or_null("trip_distance"),
        "total_amount": finite_or_null("total_amount"),
    }
    if "driver_id" in trips.columns:
        fields["driver_id"] = F.col("driver_id")
    event_structs = [
        F.struct(
            F.lit(milestone.event_type).alias("event_type"),
            add_seconds(milestone.anchor, milestone.offset_seconds).alias(
                "event_timestamp"
            ),
            *(
                F.when(F.lit(name in milestone.fields), fields[name]).alias(name)
                for name in fields
            ),
        )
        for milestone in milestones
    ]
    return trips.select("trip_id", F.inline(F.array(*event_structs))).select(
        generate_event_id(F.col("event_type"), F.lit(0)).alias("event_id"),
        "*",
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("payload"),
    )


def tick_count(step_seconds: int = MINUTE) -> Column:
    """Return the number of ticks before dropoff; at most 0 if the duration is not positive."""
    return ceil_div(rounded_seconds_between(PICKUP, DROPOFF), step_seconds)


def generate_trip_ticks(trips: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Generate a tick every ``step_seconds`` from pickup (inclusive) to dropoff (exclusive).

    A bad dropoff timestamp can make a trip span years. Ticks are therefore generated in blocks that
    are repartitioned across tasks, so no single array or task has to hold a whole trip.
    """
    last = F.col("last_tick")
    start = F.col("block_start")
    blocks = (
        trips.select(
            "trip_id", PICKUP, (tick_count(step_seconds) - 1).alias("last_tick")
        )
        .filter(last >= 0)
        .withColumn(
            "block_start",
            F.explode(F.sequence(F.lit(0), last, F.lit(_TICKS_PER_BLOCK))),
        )
        .repartition(shuffle_partitions(trips.sparkSession), "trip_id", "block_start")
    )
    indexes = F.sequence(start, F.least(start + (_TICKS_PER_BLOCK - 1), last))
    return blocks.withColumn("tick_index", F.explode(indexes)).select(
        "trip_id",
        "tick_index",
        generate_event_id(F.lit(PING), F.col("tick_index")).alias("event_id"),
        add_seconds(PICKUP, F.col("tick_index") * step_seconds).alias("tick_timestamp"),
    )


def build_event_log(trips: DataFrame) -> DataFrame:
    """Build the full event log: five milestones per trip and one ping per minute.

    Trip records have no route data, so ping payloads are empty objects.
    """
    pings = generate_trip_ticks(trips).withColumns(
        {
            "event_type": F.lit(PING),
            "event_timestamp": F.col("tick_timestamp"),
            "payload": F.lit("{}"),
        }
    )
    columns = schemas.EVENTS.names
    return (
        generate_milestone_events(trips)
        .select(columns)
        .unionByName(pings.select(columns))
    )
