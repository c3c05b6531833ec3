"""Tests for streaming jobs with out-of-order micro-batches, mid-batch failures and restarts."""

import os
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curblake.plans.gold import gold_views, read_gold
from curblake.plans.lake import Lake
from curblake.queries import common, silver_sql, streams_sql
from curblake.queries.ingest_sql import QUEUE_QUARANTINE
from curblake.session import with_settings
from curblake.sources.inputs import stream_input
from curblake.streaming.contact import read_ping_sessions, track_ping_sessions
from curblake.streaming.demand import read_zone_demand, track_zone_demand
from curblake.streaming.lateness import monitor_lateness, read_lateness
from curblake.streaming.layers import stream_into_bronze, stream_into_silver
from curblake.streaming.provisional import (
    read_provisional_metrics,
    track_provisional_metrics,
)
from curblake.streaming.timely import start_deduplication_stream, read_route
from curblake.streaming.unpaid import read_unpaid_alerts, unpaid_view
from tests.support import (
    assert_same_table,
    at,
    make_bronze_df,
    make_delivery,
    query_duckdb,
    query_duckdb_rows,
    collect_rows,
)


class MicroBatchSource:
    """A streaming file source that produces one micro-batch per added file."""

    def __init__(self, spark, data_dir, name="bronze_events"):
        self.folder = data_dir / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = partial(
            stream_input, spark, str(data_dir), name, files_per_batch=1
        )

    def add(self, table: pa.Table) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(table, self.folder / f"{file_index}.parquet")
        os.utime(self.folder / f"{file_index}.parquet", (0, 1_700_000_000 + file_index))

    def add_in_parts(self, table: pa.Table, num_batches: int = 3) -> None:
        batch_size = -(-len(table) // num_batches)
        for start in range(0, len(table), batch_size):
            self.add(table.slice(start, batch_size))


@pytest.fixture
def run_with_stop(spark, lake, tmp_path, awkward_dir, stop_before_publishing):
    """Stream edge-case data, fail the second batch just before ``target_table`` changes, then resume."""

    def run(job, target_table, name="bronze_events"):
        source = MicroBatchSource(spark, tmp_path, name)
        input_table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        source.add(input_table.slice(0, len(input_table) // 3))
        job(Lake(spark, lake.root), source.stream())
        source.add_in_parts(input_table.slice(len(input_table) // 3), 2)
        stop_before_publishing(target_table)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(Lake(spark, lake.root), source.stream())
        resumed_query = job(Lake(spark, lake.root), source.stream())
        assert [batch.batchId for batch in resumed_query.recentProgress] == [1, 2]

    return run


@pytest.fixture
def assert_equals_sql(awkward_dir):
    def compare(actual_df, sql):
        expected = query_duckdb(awkward_dir, sql)
        assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)

    return compare


def test_bronze_ingests_each_line_exactly_once(lake, run_with_stop, assert_equals_sql):
    run_with_stop(stream_into_bronze, "quarantine", "queue_lines")
    assert_equals_sql(lake.bronze.read(), streams_sql.STREAM_BRONZE_INGEST)
    assert_equals_sql(lake.quarantine.read(), QUEUE_QUARANTINE)


def test_silver_and_views_match_batch_build(lake, run_with_stop, assert_equals_sql):
    def run_silver_stream(lake, deliveries_df):
        return stream_into_silver(
            lake, deliveries_df, [*gold_views(lake), unpaid_view(lake)]
        )

    run_with_stop(run_silver_stream, "silver")
    daily_metrics_df, trip_facts_df = read_gold(lake)
    assert_equals_sql(lake.silver.read(), silver_sql.SILVER_BUILD)
    assert_equals_sql(daily_metrics_df, streams_sql.STREAM_DAILY_METRICS)
    assert_equals_sql(trip_facts_df, streams_sql.STREAM_FACT_TRIPS)
    assert_equals_sql(read_unpaid_alerts(lake), streams_sql.STREAM_UNPAID_TRIPS)


def test_demand_windows_are_updated_across_batches(
    spark, lake, awkward_dir, run_with_stop, assert_equals_sql
):
    run_with_stop(
        partial(track_zone_demand, zones=common.zones(spark, awkward_dir)),
        "zone_demand",
    )
    assert_equals_sql(read_zone_demand(lake), streams_sql.STREAM_ZONE_DEMAND)


def test_late_pings_are_merged_into_sessions(lake, run_with_stop, assert_equals_sql):
    run_with_stop(track_ping_sessions, "ping_sessions")
    assert_equals_sql(read_ping_sessions(lake), streams_sql.STREAM_PING_SESSIONS)


def test_lateness_monitor_counts_each_row_once(lake, run_with_stop, assert_equals_sql):
    run_with_stop(monitor_lateness, "lateness")
    assert_equals_sql(read_lateness(lake), streams_sql.STREAM_LATENESS_MONITOR)


def test_late_file_with_old_modification_time_is_ingested(spark, lake, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    source.add(make_bronze_df(spark, make_delivery("recent")).toArrow())
    stream_into_silver(lake, source.stream())
    source.add(make_bronze_df(spark, make_delivery("skipped")).toArrow())
    os.utime(source.folder / "1.parquet", (0, 1_600_000_000))
    stream_into_silver(lake, source.stream())
    assert collect_rows(lake.silver.read(), "event_id") == [("recent",), ("skipped",)]


def test_missing_stream_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing to stream"):
        stream_input(spark, str(tmp_path), "bronze_events")


def test_running_stream_clears_unpaid_alert_when_payment_arrives(spark, lake, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    query = stream_into_silver(
        lake, source.stream(), [unpaid_view(lake)], every="100 milliseconds"
    )
    try:
        for event_type, expected_alert_count in [
            ("TRIP_COMPLETED", 1),
            ("PAYMENT_COMPLETED", 0),
        ]:
            batch_df = make_bronze_df(
                spark,
                make_delivery(event_type, arrived="2024-03-01 00:00", kind=event_type),
            )
            batch_df.write.parquet(str(source.folder), mode="append")
            query.processAllAvailable()
            assert read_unpaid_alerts(lake).count() == expected_alert_count
    finally:
        query.stop()


def test_on_time_events_are_deduplicated_and_other_rows_routed_separately(
    spark, lake, tmp_path, awkward_dir
):
    input_table = pq.read_table(f"{awkward_dir}/bronze_events.parquet").sort_by(
        "ingest_timestamp"
    )
    source, progress = MicroBatchSource(spark, tmp_path), []
    for chunk in (input_table.slice(0, 500), input_table.slice(500)):
        source.add_in_parts(chunk)
        progress += start_deduplication_stream(lake, source.stream()).recentProgress

    on_time_predicate = "ingest_timestamp <= event_timestamp + INTERVAL 49 HOUR"
    on_time_keys_sql = f"SELECT DISTINCT event_id, event_timestamp FROM bronze_events WHERE {on_time_predicate}"
    expected_set_aside = query_duckdb_rows(
        awkward_dir, f"FROM bronze_events WHERE ({on_time_predicate}) IS NOT TRUE"
    )
    on_time_df = read_route(lake, "timely")
    assert collect_rows(on_time_df, "event_id", "event_timestamp") == query_duckdb_rows(
        awkward_dir, on_time_keys_sql
    )
    assert (
        collect_rows(read_route(lake, "set_aside").drop("line_id"))
        == expected_set_aside
    )
    assert sum(batch.observedMetrics["routes"].set_aside for batch in progress) == len(
        expected_set_aside
    )
    assert progress[-1].stateOperators[0].numRowsTotal < on_time_df.count() / 2


def test_stream_partially_deduplicates_before_single_shuffle(spark, lake, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    dedup_keys = [
        ("a", "2024-01-01 00:00"),
        ("a", "2024-01-01 00:01"),
        ("b", "2024-01-01 00:00"),
    ]
    source.add(
        make_bronze_df(
            spark, *[make_delivery(*key) for key in dedup_keys] * 5_000
        ).toArrow()
    )
    progress = start_deduplication_stream(lake, source.stream()).recentProgress
    (state_operator,) = progress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == len(dedup_keys)
    on_time_rows = collect_rows(
        read_route(lake, "timely"), "event_id", "event_timestamp"
    )
    assert on_time_rows == [(event_id, at(ts)) for event_id, ts in dedup_keys]


def test_provisional_metrics_are_exact_regardless_of_batching_and_partitioning(
    spark, lake, tmp_path, awkward_dir, run_with_stop, assert_equals_sql
):
    run_with_stop(track_provisional_metrics, "provisional_metrics")
    assert_equals_sql(
        read_provisional_metrics(lake), streams_sql.STREAM_PROVISIONAL_METRICS
    )

    other_lake = Lake(
        with_settings(spark, {"spark.sql.shuffle.partitions": "7"}), f"{tmp_path}/other"
    )
    track_provisional_metrics(
        other_lake, stream_input(other_lake.spark, awkward_dir, "bronze_events")
    )
    assert_equals_sql(
        read_provisional_metrics(other_lake), streams_sql.STREAM_PROVISIONAL_METRICS
    )


def test_future_dated_event_stays_in_state_without_dropping_other_events(
    spark, lake, tmp_path
):
    source = MicroBatchSource(spark, tmp_path)
    for week in range(4):
        now = str(at("2024-01-01 00:00") + timedelta(weeks=week))
        rows = [
            make_delivery("ahead", "2030-01-01 00:00", now),
            make_delivery(f"week {week}", now),
        ]
        source.add(make_bronze_df(spark, *rows).toArrow())
    query = start_deduplication_stream(lake, source.stream())
    assert read_route(lake, "timely").count() == 5
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_timestamps_before_initial_watermark_remain_distinct(spark, lake, tmp_path):
    source = MicroBatchSource(spark, tmp_path)
    timestamps = ["1969-12-31 23:00", "1970-01-01 00:00"]
    for _ in range(2):
        source.add(
            make_bronze_df(
                spark, *(make_delivery("e", ts, timestamps[1]) for ts in timestamps)
            ).toArrow()
        )
    start_deduplication_stream(lake, source.stream())
    assert collect_rows(read_route(lake, "timely"), "event_timestamp") == [
        (at(ts),) for ts in timestamps
    ]


def test_input_not_in_arrival_order_is_reported(spark, lake, tmp_path, caplog):
    source = MicroBatchSource(spark, tmp_path)
    for month in (3, 2, 1):
        source.add(
            make_bronze_df(
                spark, make_delivery(f"e{month}", f"2024-0{month}-01 00:00")
            ).toArrow()
        )
    with pytest.raises(RuntimeError, match="not in arrival order"):
        start_deduplication_stream(lake, source.stream())

    query = start_deduplication_stream(
        Lake(spark, f"{tmp_path}/live"), source.stream(), every="1 second"
    )
    assert query.awaitTermination(120) and "not in arrival order" in caplog.text
