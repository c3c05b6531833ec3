"""Streaming queries that process an input table and return the sink's contents.

Each query processes all available files and then stops. The results do not depend on file order or
micro-batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curblake.operators.reconciliation import trip_totals
from curblake.plans.bronze import load_bronze
from curblake.plans.checks import LAYER_TOTALS, reconcile_lake
from curblake.plans.gold import build_gold, daily_view, fact_view, read_facts
from curblake.plans.lake import Lake
from curblake.plans.silver import build_silver
from curblake.plans.views import MaterializedView
from curblake.queries.common import bronze, load_source_year_trips, zones
from curblake.session import run_concurrently
from curblake.sources.inputs import stream_input
from curblake.sources.manifest import write_manifest
from curblake.streaming.contact import read_ping_sessions, track_ping_sessions
from curblake.streaming.demand import read_zone_demand, track_zone_demand
from curblake.streaming.lateness import monitor_lateness, read_lateness
from curblake.streaming.layers import (
    stream_into_bronze,
    stream_into_silver,
    stream_through_layers,
)
from curblake.streaming.provisional import (
    read_provisional_metrics,
    track_provisional_metrics,
)
from curblake.streaming.unpaid import read_unpaid_alerts, unpaid_view

_DELIVERY = ["event_id", "trip_id", "event_type", "event_timestamp", "ingest_timestamp"]


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream queue lines into bronze with exactly-once semantics."""
    lake = Lake.in_scratch(spark)
    stream_into_bronze(lake, stream_input(spark, data_dir, "queue_lines"))
    return lake.bronze.read().select(
        "line_id", *_DELIVERY, "ingest_date", "source_file"
    )


def stream_silver_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver incrementally as bronze files arrive, with no limit on lateness."""
    return (
        _build_lake_from_stream(spark, data_dir)
        .silver.read()
        .select(*_DELIVERY, "source_file", "event_date")
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily trip counts and revenue, updating past days as late events arrive."""
    return _build_lake_from_stream(spark, data_dir, daily_view).daily_metrics.read()


def stream_provisional_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily trip counts and revenue from on-time deliveries, finalized after two days."""
    lake = Lake.in_scratch(spark)
    track_provisional_metrics(lake, _deliveries(spark, data_dir))
    return read_provisional_metrics(lake)


def stream_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one fact row per trip from milestone events that may arrive out of order."""
    return read_facts(_build_lake_from_stream(spark, data_dir, fact_view))


def stream_unpaid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track completed trips with no payment within ten minutes."""
    return read_unpaid_alerts(_build_lake_from_stream(spark, data_dir, unpaid_view))


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride requests per zone in one-hour windows that slide every 15 minutes."""
    lake = Lake.in_scratch(spark)
    track_zone_demand(lake, _deliveries(spark, data_dir), zones(spark, data_dir))
    return read_zone_demand(lake)


def stream_ping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trip's GPS pings by inactivity gap."""
    lake = Lake.in_scratch(spark)
    track_ping_sessions(lake, _deliveries(spark, data_dir))
    return read_ping_sessions(lake)


def stream_lateness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor delivery counts and lateness per ingest hour."""
    lake = Lake.in_scratch(spark)
    monitor_lateness(lake, _deliveries(spark, data_dir))
    return read_lateness(lake)


def stream_lakehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, stream the queue through every layer, then reconcile each with the source."""
    lake = Lake.in_scratch(spark)
    bronze_df = bronze(spark, data_dir)
    run_concurrently(
        spark,
        lambda: write_manifest(
            trip_totals(load_source_year_trips(spark, data_dir)), lake.manifest
        ),
        lambda: load_bronze(lake, bronze_df),
        lambda: build_silver(lake.silver, bronze_df),
    )
    build_gold(lake)
    stream_through_layers(lake, stream_input(spark, data_dir, "queue_lines"))
    return reconcile_lake(lake, LAYER_TOTALS)


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "bronze_events")


def _build_lake_from_stream(
    spark: SparkSession, data_dir: str, *views: Callable[[Lake], MaterializedView]
) -> Lake:
    lake = Lake.in_scratch(spark)
    stream_into_silver(
        lake,
        _deliveries(spark, data_dir),
        [view_factory(lake) for view_factory in views],
    )
    return lake
