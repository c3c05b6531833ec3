"""Live demand: ride requests per zone in one-hour windows that slide every 15 minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curblake.event_types import REQUESTED
from curblake.functions.columns import prevent_filter_pushdown
from curblake.functions.times import to_calendar_date
from curblake.operators.payloads import with_payload
from curblake.operators.zones import with_zone
from curblake.plans.lake import Lake
from curblake.plans.upsert import upsert
from curblake.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from curblake.sources.scratch import temporary_scratch
from curblake.sources.table import Table
from curblake.streaming.memory import filter_unseen_rows
from curblake.streaming.runner import batch_writer, start

WINDOW = "1 hour"
SLIDE = "15 minutes"

_REQUESTS_SCHEMA = schema(
    event_id=STRING, locationid=LONG, event_timestamp=TIMESTAMP, event_date=DATE
)
_DEMAND_SCHEMA = schema(
    window_start=TIMESTAMP,
    locationid=LONG,
    zone_name=STRING,
    request_count=LONG,
    window_date=DATE,
)
_KEY = ["window_start", "locationid"]


def track_zone_demand(
    lake: Lake, deliveries: DataFrame, zones: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count distinct requests per zone and sliding window; late data updates windows of any age."""
    seen_table = lake.table("live/requests", _REQUESTS_SCHEMA, "event_date")
    demand_table = _demand_table(lake)

    def update_demand(batch_df: DataFrame) -> None:
        with temporary_scratch(lake.spark) as scratch:
            new_requests = filter_unseen_rows(
                seen_table, _extract_requests(batch_df, zones), scratch
            )
            affected_keys = scratch.materialize(
                _with_window_start(new_requests).select(_KEY).distinct()
            )
            if not (days := demand_table.days_of(_with_window_date(affected_keys))):
                return
            # Windows can span midnight, so also read the next day's partition.
            requests = seen_table.read(
                {*days, *(day + timedelta(days=1) for day in days)}
            ).unionByName(new_requests)
            counts = (
                _with_window_start(requests)
                .groupBy(_KEY)
                .agg(F.count_distinct("event_id").alias("request_count"))
                .join(affected_keys, _KEY, "left_semi")
            )
            enriched_counts = with_zone(
                counts, zones, "locationid", zone_name="zone_name"
            )
            upsert(
                demand_table,
                affected_keys,
                scratch.materialize(_with_window_date(enriched_counts)),
                days,
            )
            seen_table.append(seen_table.arrange(new_requests))

    return start(
        batch_writer(deliveries, update_demand, lake),
        lake.checkpoint("zone_demand"),
        every,
    )


def read_zone_demand(lake: Lake) -> DataFrame:
    """Read the latest published request counts per zone and window."""
    return _demand_table(lake).read().drop("window_date")


def _demand_table(lake: Lake) -> Table:
    return lake.table("live/zone_demand", _DEMAND_SCHEMA, "window_date", _KEY)


def _extract_requests(deliveries: DataFrame, zones: DataFrame) -> DataFrame:
    requests = deliveries.filter(F.col("event_type") == REQUESTED).dropna(
        subset="event_timestamp"
    )
    parsed_requests = with_payload(requests, {"pickup_location_id": None}).select(
        "event_id",
        F.col("pickup_location_id").alias("locationid"),
        "event_timestamp",
        to_calendar_date("event_timestamp").alias("event_date"),
    )
    return with_zone(
        prevent_filter_pushdown(parsed_requests, "locationid"), zones, "locationid"
    )


def _with_window_start(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "window_start", F.window("event_timestamp", WINDOW, SLIDE)["start"]
    )


def _with_window_date(windows: DataFrame) -> DataFrame:
    return windows.withColumn("window_date", to_calendar_date("window_start"))
