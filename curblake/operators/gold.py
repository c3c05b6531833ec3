"""Transformations from silver to the gold tables.

Results depend only on the set of events and their event times, so they are unaffected by late,
duplicate or out-of-order delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import COMPLETED, FACT_TYPES, REQUESTED, STARTED
from curblake.functions.numbers import money_sum_or_zero
from curblake.functions.times import MINUTE, seconds_between
from curblake.operators.dedup import nullify_columns_for_other_types, to_silver
from curblake.operators.payloads import GOLD_FIELDS, with_amounts, with_payload
from curblake.operators.zones import with_zone


def prepare_gold_inputs(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return silver rows with only the columns the two gold tables need, plus ``extra_cols``.

    Pings and assignments make up most rows, and gold needs only their date. Their trip ids and
    payloads are nulled before the shuffle.
    """
    pruned = nullify_columns_for_other_types(
        deliveries, FACT_TYPES, ["trip_id", "payload"]
    )
    columns = ["trip_id", "event_type", "event_timestamp", "payload", "event_date"]
    return to_silver(pruned).select(*columns, *extra_cols)


def daily_metrics(silver: DataFrame, strict: bool = False) -> DataFrame:
    """Aggregate completed trips and revenue for each date with at least one event.

    A trip counts on its completion date and its fare on its payment date, which may be the next
    day. With ``strict``, a malformed amount fails the job instead of being skipped.
    """
    return (
        with_amounts(silver, strict)
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("event_type") == COMPLETED).alias("total_trips"),
            money_sum_or_zero("total_amount").alias("total_revenue"),
        )
    )


def latest_event_time(event_type: str) -> Column:
    """Return an aggregate expression for a trip's latest timestamp of ``event_type``."""
    return F.max(F.when(F.col("event_type") == event_type, F.col("event_timestamp")))


def fact_trips(silver: DataFrame, strict: bool = False) -> DataFrame:
    """Build one row per trip with a request, start, completion or payment, even if unfinished.

    Each column independently takes the maximum across the trip's events, so payments of 20 and
    then 10 give 20. With ``strict``, a malformed value fails the job.
    """
    milestones = silver.filter(F.col("event_type").isin(*FACT_TYPES))
    return (
        with_payload(milestones, GOLD_FIELDS, strict)
        .groupBy("trip_id")
        .agg(
            latest_event_time(REQUESTED).alias("request_time"),
            latest_event_time(STARTED).alias("start_time"),
            *(F.max(field).alias(field) for field in GOLD_FIELDS),
        )
        .withColumn("start_hour", F.hour("start_time").cast("long"))
        .select(schemas.FACT_TRIPS.names)
    )


def wait_seconds() -> Column:
    """Return the rider's wait in seconds, from request to trip start."""
    return seconds_between("request_time", "start_time")


def trip_star(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich facts with pickup and dropoff zone and borough names, keeping unmatched trips."""
    enriched = facts.withColumn("wait_minutes", wait_seconds() / MINUTE)
    for role in ("pickup", "dropoff"):
        zone_cols = {f"{role}_zone": "zone_name", f"{role}_borough": "borough"}
        enriched = with_zone(
            enriched, zones, f"{role}_location_id", "left", **zone_cols
        )
    return enriched.select(schemas.TRIP_STAR.names)
