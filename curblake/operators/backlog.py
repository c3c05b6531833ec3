"""Ingestion backlog reports: queue inventory, reject triage and milestone backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import MILESTONES
from curblake.operators.expansion import generate_milestone_events
from curblake.operators.landing import parse_lines, valid_lines
from curblake.sources.scratch import materialize

# Extracts the event id from a line even if it is not valid JSON.
_EVENT_ID_PATTERN = r'"event_id"\s*:\s*"([^"\\]+)"'


def build_queue_inventory(bronze: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the landed and pending row counts and the ingestion ``state`` of each queue file.

    A file is ``landed``, ``partly_landed`` or ``waiting``; or ``skipped`` if none of its lines have
    landed although bronze contains rows that arrived after its last line.
    """
    landed = bronze.select("source_file", F.col("ingest_timestamp").alias("landed_at"))
    pending = lines.select("source_file", "received_at")
    arrival_time = F.coalesce("landed_at", "received_at")
    file_stats = materialize(
        landed.unionByName(pending, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.count("landed_at").alias("landed_rows"),
            F.count("received_at").alias("waiting_lines"),
            F.min(arrival_time).alias("first_arrival"),
            F.max(arrival_time).alias("last_arrival"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    state = (
        F.when(F.col("waiting_lines") == 0, "landed")
        .when(F.col("landed_rows") > 0, "partly_landed")
        .when(
            F.col("last_arrival") < file_stats.agg(F.max("last_landed")).scalar(),
            "skipped",
        )
        .otherwise("waiting")
    )
    return file_stats.withColumn("state", state).drop("last_landed")


def triage_rejects(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the extracted ``event_id`` and recommended ``action`` for each invalid line.

    The action is ``discard`` if the line is blank or its event has a valid delivery, ``resend`` if
    the event has none, and ``inspect`` if no event id can be extracted.
    """
    line = F.col("raw_line")
    event_id = F.col("event_id")
    is_rejected = F.isnotnull("reason")
    extracted_id = F.nullif(F.regexp_extract(line, _EVENT_ID_PATTERN, 1), F.lit(""))
    parsed = materialize(
        parse_lines(lines).select(
            "line_id",
            "source_file",
            "reason",
            F.when(is_rejected, extracted_id).otherwise(event_id).alias("event_id"),
            line.rlike(r"\A\s*\z").alias("is_blank"),
        )
    )
    rejects = parsed.filter(is_rejected)
    rejected_ids = materialize(rejects.select(event_id).distinct())
    delivered_ids = bronze.select(event_id).unionByName(
        valid_lines(parsed).select(event_id)
    )
    matched_ids = delivered_ids.distinct().join(rejected_ids, "event_id", "left_semi")
    matched_ids = matched_ids.withColumn("is_delivered", F.lit(True))
    action = (
        F.when(F.col("is_blank") | F.col("is_delivered"), "discard")
        .when(event_id.isNotNull(), "resend")
        .otherwise("inspect")
    )
    return rejects.join(materialize(matched_ids), "event_id", "left").select(
        "line_id", "source_file", "reason", event_id, action.alias("action")
    )


def missing_milestones(trips: DataFrame, silver: DataFrame) -> DataFrame:
    """Generate backfill events from trip records for milestones missing from ``silver``.

    Event ids are deterministic, so resent events are deduplicated as retries. Milestones with no
    timestamp in the trip record are excluded.
    """
    join_keys = ["trip_id", "event_type"]
    existing = (
        silver.filter(F.col("event_type").isin(*MILESTONES))
        .select(join_keys)
        .distinct()
    )
    generated = generate_milestone_events(trips).dropna(subset="event_timestamp")
    return generated.join(existing, join_keys, "left_anti").select(schemas.EVENTS.names)
