"""Streaming sessionization of pings into periods of continuous contact with a trip's terminal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curblake.event_types import PING
from curblake.functions.times import to_calendar_date
from curblake.operators.sessions import merge_sessions, build_slot_spans
from curblake.plans.lake import Lake
from curblake.plans.upsert import upsert
from curblake.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from curblake.sources.scratch import temporary_scratch
from curblake.sources.table import Table
from curblake.streaming.memory import filter_unseen_rows
from curblake.streaming.runner import batch_writer, start

# Pings are sent once a minute, so a session tolerates one missed ping but not two in a row.
SESSION_GAP_SECONDS = 150

_PINGS_SCHEMA = schema(
    trip_id=STRING, event_id=STRING, event_timestamp=TIMESTAMP, event_date=DATE
)
_SESSIONS_SCHEMA = schema(
    trip_id=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    event_count=LONG,
    event_date=DATE,
)
_KEY = ["trip_id", "event_date"]


def track_ping_sessions(
    lake: Lake, deliveries: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each trip's ping sessions; an arbitrarily late ping can merge two of them.

    Stored sessions are split at midnight, so a batch recomputes only the (trip, date) pairs with
    new pings, even for a terminal that has been stuck in one session for months.
    """
    seen_table = lake.table("live/pings", _PINGS_SCHEMA, "event_date")

    def update_sessions(batch_df: DataFrame) -> None:
        pings = batch_df.filter(F.col("event_type") == PING).dropna(
            subset="event_timestamp"
        )
        with temporary_scratch(lake.spark) as scratch:
            new_pings = filter_unseen_rows(
                seen_table,
                pings.withColumn("event_date", to_calendar_date("event_timestamp")),
                scratch,
            )
            if not (days := seen_table.days_of(new_pings)):
                return
            affected_keys = scratch.materialize(new_pings.select(_KEY).distinct())
            spans = build_slot_spans(
                seen_table.read(days).unionByName(new_pings), _KEY, SESSION_GAP_SECONDS
            )
            spans = spans.join(affected_keys, _KEY, "left_semi")
            updated_sessions = scratch.materialize(
                merge_sessions(spans, _KEY, SESSION_GAP_SECONDS)
            )
            upsert(_daily_sessions_table(lake), affected_keys, updated_sessions, days)
            seen_table.append(seen_table.arrange(new_pings))

    return start(
        batch_writer(deliveries, update_sessions, lake),
        lake.checkpoint("ping_sessions"),
        every,
    )


def read_ping_sessions(lake: Lake) -> DataFrame:
    """Read the current sessions, including open ones, merged across midnight."""
    return merge_sessions(
        _daily_sessions_table(lake).read(), ["trip_id"], SESSION_GAP_SECONDS
    ).select(
        "trip_id",
        F.col("first_time").alias("first_ping"),
        F.col("last_time").alias("last_ping"),
        F.col("event_count").alias("ping_count"),
    )


def _daily_sessions_table(lake: Lake) -> Table:
    return lake.table("live/ping_sessions", _SESSIONS_SCHEMA, "event_date")
