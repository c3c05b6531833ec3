"""Parse JSON event payloads into typed columns.

A value is *readable* if the payload is a single valid JSON object with a top-level key that exactly
matches the field name and holds a value of the field's type. Quoted numbers are accepted.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import COMPLETED, PAID, STARTED
from curblake.functions.columns import check_status
from curblake.functions.documents import as_integer, as_number, as_string, members

# Payload fields required by the gold layer, mapped to their source event types.
GOLD_FIELDS = {
    "pickup_location_id": STARTED,
    "dropoff_location_id": COMPLETED,
    "trip_distance": COMPLETED,
    "total_amount": PAID,
}

_PARSERS_BY_TYPE = {
    schemas.LONG: as_integer,
    schemas.DOUBLE: as_number,
    schemas.STRING: as_string,
}
_FIELD_STATUSES = ("readable", "missing", "bad_value", "broken")
_MALFORMED_STATUSES = ("bad_value", "broken")


def with_payload(
    events: DataFrame, fields: Mapping[str, str | None], strict: bool = False
) -> DataFrame:
    """Add a column for each payload field, null where it is missing or cannot be parsed.

    ``fields`` maps each field to its source event type, or to None for all types. With ``strict``,
    a malformed payload or an invalid value fails the job; a missing value never does.
    """
    parsed_cols = {}
    for field, event_type in fields.items():
        value = _parse_field(field)
        if strict:
            error_message = F.concat(
                F.lit(f"Malformed {field} in event "), F.col("event_id")
            )
            is_malformed = _field_status(field).isin(*_MALFORMED_STATUSES)
            value = F.when(is_malformed, F.raise_error(error_message)).otherwise(value)
        parsed_cols[field] = (
            F.when(F.col("event_type") == event_type, value) if event_type else value
        )
    return _with_raw_fields(events, fields).withColumns(parsed_cols).drop("_members")


def with_amounts(events: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``total_amount``, which is null for non-payment events."""
    return with_payload(events, {"total_amount": PAID}, strict)


def parse_payloads(events: DataFrame) -> DataFrame:
    """Parse all known payload fields for every event, regardless of event type."""
    fields = schemas.PAYLOAD.names
    return with_payload(events, dict.fromkeys(fields)).select(
        "event_id", "event_type", *fields
    )


def validate_payloads(events: DataFrame) -> DataFrame:
    """Return one row per gold field with counts of readable, missing, bad and broken values.

    The status is FAIL if and only if a strict build would fail on that field.
    """
    relevant_events = events.filter(F.col("event_type").isin(*GOLD_FIELDS.values()))
    status_df = _with_raw_fields(relevant_events, GOLD_FIELDS).select(
        *(
            F.when(F.col("event_type") == event_type, _field_status(field)).alias(field)
            for field, event_type in GOLD_FIELDS.items()
        )
    )
    field_metrics = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.lit(event_type).alias("event_type"),
            F.count(field).alias("event_count"),
            *(
                F.count_if(F.col(field) == name).alias(f"{name}_count")
                for name in _FIELD_STATUSES
            ),
            check_status(
                F.count_if(F.col(field).isin(*_MALFORMED_STATUSES)) == 0
            ).alias("status"),
        )
        for field, event_type in GOLD_FIELDS.items()
    ]
    return status_df.agg(F.array(*field_metrics).alias("tallies")).select(
        F.inline("tallies")
    )


def _with_raw_fields(events: DataFrame, fields: Mapping[str, str | None]) -> DataFrame:
    raw_fields = _members(*fields)
    if all(fields.values()):
        raw_fields = F.when(F.col("event_type").isin(*fields.values()), raw_fields)
    return events.withColumn("_members", raw_fields)


# Cache these expressions: they take hundreds of JVM calls to build and are needed in every
# streaming micro-batch.
@cache
def _members(*fields: str) -> Column:
    return members(F.col("payload"), fields)


@cache
def _parse_field(field: str) -> Column:
    return _PARSERS_BY_TYPE[schemas.PAYLOAD[field].dataType](F.col("_members")[field])


@cache
def _field_status(field: str) -> Column:
    return (
        F.when(F.col("payload").isNotNull() & F.col("_members").isNull(), "broken")
        .when(F.col("_members")[field].isNull(), "missing")
        .when(_parse_field(field).isNull(), "bad_value")
        .otherwise("readable")
    )
