"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from curblake.plans.silver import build_silver
from curblake.queries import arrivals, common, fleet, ingest, reports, source
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def test_partial_deduplication_runs_before_shuffle(verbose, sample_dir):
    plan = get_physical_plan(common.events(verbose, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_each_gold_table_shuffles_once_after_deduplication(verbose, sample_dir):
    assert get_shuffle_keys(common.load_trip_facts(verbose, sample_dir)) == [
        "trip_id",
        "event_id",
    ]
    assert get_shuffle_keys(common.load_daily_metrics(verbose, sample_dir)) == [
        "event_date",
        "event_id",
    ]


@pytest.mark.parametrize(
    "query",
    [
        arrivals.watermark_loss_report,
        arrivals.out_of_order_arrivals,
        fleet.trip_track_distance,
        ingest.replay_and_scramble,
    ],
)
def test_ordered_scans_shuffle_deduplicated_rows_once(verbose, sample_dir, query):
    exchange_children = re.findall(
        r"- Exchange .*\n(.*)", get_physical_plan(query(verbose, sample_dir))
    )
    assert len([node for node in exchange_children if "Aggregate" not in node]) == 1


def test_join_condition_filters_pings_outside_trip_window(verbose, sample_dir):
    plan = get_physical_plan(fleet.ping_gap_report(verbose, sample_dir))
    assert re.search(
        r"Join .*LeftOuter.*>= tpep_pickup_datetime.*< expected_minutes", plan
    )


def test_unused_payload_column_is_pruned(verbose, sample_dir):
    assert "payload" not in get_physical_plan(reports.peak_hours(verbose, sample_dir))


def test_year_filter_is_pushed_down_and_expansion_does_not_shuffle(verbose, sample_dir):
    plan = get_physical_plan(source.trip_milestone_events(verbose, sample_dir))
    assert (
        "LessThan(tpep_pickup_datetime,2025-01-01T00:00)" in plan
        and "Exchange" not in plan
    )


def test_filtering_parsed_lines_does_not_reparse_json(verbose, sample_dir):
    assert (
        get_physical_plan(common.waiting(verbose, sample_dir)).count(
            "StructField(timestamp,"
        )
        == 1
    )


def test_zones_are_broadcast_only_below_threshold(spark, sample_dir):
    session = spark.newSession()
    plan = get_physical_plan(reports.top_pickup_zones(session, sample_dir))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in get_physical_plan(
        reports.top_pickup_zones(session, sample_dir)
    )


def test_sql_date_filter_prunes_partitions(spark, lake, awkward_dir):
    build_silver(lake.silver, common.bronze(spark, awkward_dir))
    lake.register_tables()
    plan = get_physical_plan(
        spark.sql("SELECT * FROM silver WHERE event_date = DATE '2024-01-16'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-16", plan)
