"""Parse raw queue lines into bronze deliveries, recording a reason for each rejected line."""

from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.columns import prevent_filter_pushdown
from curblake.functions.documents import (
    as_string,
    is_simple_object,
    may_be_non_string,
    parse_object,
    parse_members,
)
from curblake.functions.times import to_calendar_date, parse_iso_time

_IDENTIFIER_FIELDS = ("event_id", "trip_id", "event_type")

# The declared top-level fields other than the payload, all parsed as strings.
ENVELOPE_FIELDS = (*_IDENTIFIER_FIELDS, "timestamp")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into event columns and a rejection ``reason`` (null if valid).

    The reason is the first that applies of ``not_json_object``, ``missing_field`` (an identifier is
    not a non-empty string) and ``bad_timestamp``. Unknown event types and unexpected payloads are
    accepted, and whitespace and case are preserved. The payload remains a JSON string.
    """
    for columns in _parsing_steps():
        lines = lines.withColumns(columns)
    return prevent_filter_pushdown(lines.drop("_envelope", "_exact"), "reason")


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter(F.col("reason").isNull())


def get_valid_deliveries(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to bronze rows, keeping duplicates as bronze records every delivery."""
    ingest_cols = {
        "ingest_timestamp": F.col("received_at"),
        "ingest_date": to_calendar_date("received_at"),
    }
    return valid_lines(parsed).withColumns(ingest_cols).select(schemas.BRONZE.names)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, so they can be fixed and resent."""
    invalid = parsed.filter(F.col("reason").isNotNull())
    return invalid.withColumn("ingest_date", to_calendar_date("received_at")).select(
        schemas.QUARANTINE.names
    )


def parse_events_strict(lines: DataFrame) -> DataFrame:
    """Parse lines into events, skipping blank lines and failing the job on any invalid line."""
    reason = F.col("reason")
    error_msg = F.concat_ws(": ", "source_file", reason, "raw_line")
    validated_id = F.when(reason.isNull(), F.col("event_id")).otherwise(
        F.raise_error(error_msg)
    )
    parsed = parse_lines(lines.filter(F.trim("raw_line") != ""))
    return parsed.withColumn("event_id", validated_id).select(
        *schemas.EVENTS.names, "source_file"
    )


def summarize_queue(lines: DataFrame) -> DataFrame:
    """Summarize the valid lines pending in the queue by event date and type."""
    return (
        valid_lines(parse_lines(lines))
        .groupBy(to_calendar_date("event_timestamp").alias("event_date"), "event_type")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count_if(F.col("payload").startswith("{")).alias("with_payload"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


@cache
def _parsing_steps() -> tuple[dict[str, Column], ...]:
    """Return each step's columns, cached as they are slow to build and used every micro-batch."""
    line = F.col("raw_line")
    envelope = F.col("_envelope")
    exact = F.col("_exact")
    fast_path = {
        "_envelope": parse_object(line, ENVELOPE_FIELDS),
        "payload": _extract_trailing_payload(line),
    }

    # Few lines need the slower parse that distinguishes strings from other JSON types.
    ambiguity_checks = [
        may_be_non_string(envelope[name]) for name in _IDENTIFIER_FIELDS
    ]
    needs_slow_path = reduce(or_, ambiguity_checks, F.col("payload").isNull())
    slow_path = {
        "_exact": F.when(
            needs_slow_path, parse_members(line, [*_IDENTIFIER_FIELDS, "payload"])
        )
    }

    event_cols = {
        name: F.when(exact.isNull(), envelope[name]).otherwise(as_string(exact[name]))
        for name in _IDENTIFIER_FIELDS
    }
    event_cols["event_timestamp"] = parse_iso_time(envelope["timestamp"])
    event_cols["payload"] = F.coalesce("payload", exact["payload"])

    has_identifiers = reduce(and_, (F.col(name) != "" for name in _IDENTIFIER_FIELDS))
    reason = (
        F.when(envelope.isNull(), "not_json_object")
        .when(~F.coalesce(has_identifiers, F.lit(False)), "missing_field")
        .when(F.col("event_timestamp").isNull(), "bad_timestamp")
    )
    return fast_path, slow_path, event_cols, {"reason": reason}


def _extract_trailing_payload(line: Column) -> Column:
    """Return a valid line's raw payload if it is a simple object and the last field, else null."""
    suffix = F.ltrim(F.substring_index(line, '"payload":', -1))
    payload = suffix.substr(F.lit(1), F.length(suffix) - 1)
    return F.when(
        is_simple_object(payload) & line.endswith("}}") & ~line.contains("\\"), payload
    )
