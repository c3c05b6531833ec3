"""Data quality audits for trip data in the lake."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.event_types import MILESTONES, PING
from curblake.functions.numbers import money_sum_or_zero
from curblake.functions.times import to_calendar_date
from curblake.operators.gold import latest_event_time
from curblake.operators.zones import with_zone


def is_in_wrong_partition(timestamp_col: str = "event_timestamp") -> Column:
    """Return whether a silver row's ``event_date`` partition differs from its timestamp's date."""
    return ~F.col("event_date").eqNullSafe(to_calendar_date(timestamp_col))


def audit_lifecycles(silver: DataFrame) -> DataFrame:
    """Check that each trip has all five milestones exactly once, timestamped and in order."""
    event_type = F.col("event_type")
    trips = silver.groupBy("trip_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(event_type == PING).alias("ping_count"),
        *(F.count_if(event_type == name).alias(f"{name}_count") for name in MILESTONES),
        *(latest_event_time(name).alias(f"{name}_time") for name in MILESTONES),
    )
    counts = {name: F.col(f"{name}_count") for name in MILESTONES}
    times = [F.col(f"{name}_time") for name in MILESTONES]
    missing = [F.when(counts[name] == 0, name) for name in MILESTONES]
    reached = [F.when(counts[name] > 0, name) for name in reversed(MILESTONES)]
    status = (
        F.when(F.least(*counts.values()) == 0, "incomplete")
        .when(F.greatest(*counts.values()) > 1, "repeated")
        .when(reduce(or_, (time.isNull() for time in times)), "undated")
        .when(
            reduce(or_, (later < earlier for earlier, later in pairwise(times))),
            "out_of_order",
        )
        .otherwise("ok")
    )
    return trips.select(
        "trip_id",
        "event_count",
        "ping_count",
        F.concat_ws(",", *missing).alias("missing_milestones"),
        F.coalesce(*reached).alias("furthest_milestone"),
        status.alias("status"),
    )


def audit_unmatched_locations(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Total the trips and revenue excluded from zone reports, by role and null or unknown id."""
    role_structs = [
        F.struct(
            F.lit(role).alias("zone_role"),
            F.col(f"{role}_location_id").alias("location_id"),
        )
        for role in ("pickup", "dropoff")
    ]
    by_location = (
        facts.select(F.inline(F.array(*role_structs)), "total_amount")
        .groupBy("zone_role", "location_id")
        .agg(
            F.count("*").alias("total_trips"),
            money_sum_or_zero("total_amount").alias("revenue"),
        )
    )
    return with_zone(by_location, zones, "location_id", "left_anti")
