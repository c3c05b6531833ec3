"""Tests that jobs shuffle few unnecessary rows when no table is small enough to broadcast."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import PING
from curblake.functions.times import (
    to_calendar_date,
    add_seconds,
    timestamp_ntz_literal,
)
from curblake.operators import membership
from curblake.operators.arrivals import build_retry_report
from curblake.operators.dedup import to_silver
from curblake.operators.reconciliation import event_totals
from curblake.plans.bronze import load_bronze
from curblake.plans.builds import rebuild_silver_and_gold
from curblake.plans.lake import Lake
from curblake.plans.online_compaction import compact_while_landing
from curblake.plans.silver import apply_deliveries, build_silver
from curblake.sources import layout
from curblake.sources.manifest import write_manifest
from curblake.sources.scratch import materialize, temporary_scratch
from tests.support import make_bronze_df, make_delivery, get_physical_plan, collect_rows

NUM_EVENTS = 40_000
NUM_RETRIED_EVENTS = 400


def make_pings(spark: SparkSession, start: int, end: int, delay: int = 60) -> DataFrame:
    """Generate synthetic bronze ping deliveries with event times ten seconds apart."""
    event_timestamp = add_seconds(timestamp_ntz_literal("2024-01-01"), F.col("id") * 10)
    ingest_timestamp = add_seconds(event_timestamp, delay)
    columns = (
        F.md5(F.hex("id")),
        F.md5(F.hex(F.floor(F.col("id") / 50))),
        F.lit(PING),
        event_timestamp,
        F.to_json(F.struct(F.sha2(F.hex("id"), 512).alias("note"))),
        ingest_timestamp,
        to_calendar_date(ingest_timestamp),
        F.lit("events_00000.jsonl"),
        F.lit(None).cast("long"),
    )
    return spark.range(start, end, 1, 2).select(*columns).toDF(*schemas.BRONZE.names)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        executor_metrics = sc.env().metricsSystem().getSourcesByName("executor").head()
        return (
            executor_metrics.metricRegistry().counter("shuffleBytesWritten").getCount()
        )

    before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - before


@pytest.fixture
def lake(without_broadcasts, tmp_path) -> Lake:
    return Lake(without_broadcasts, str(tmp_path / "lake"))


@pytest.fixture
def bronze(without_broadcasts) -> DataFrame:
    retries_df = make_pings(without_broadcasts, 0, NUM_RETRIED_EVENTS, delay=90)
    return materialize(make_pings(without_broadcasts, 0, NUM_EVENTS).union(retries_df))


@pytest.fixture
def shuffles(bronze) -> Callable[[Callable[[], object]], float]:
    """Return a function that measures a job's shuffle bytes relative to one full bronze shuffle."""
    spark = bronze.sparkSession
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: materialize(bronze.repartition("event_id"))
    )
    return lambda job: measure_shuffle_bytes(spark, job) / baseline_bytes


def test_retry_report_shuffles_only_retried_rows(bronze, shuffles):
    report = []
    assert shuffles(lambda: report.extend(build_retry_report(bronze).collect())) < 0.2
    assert [(row.delivery_count, row.arrival_count) for row in report] == [
        (2, 2)
    ] * NUM_RETRIED_EVENTS


def test_retry_report_is_unchanged_when_prefilter_exceeds_capacity(bronze, monkeypatch):
    expected = collect_rows(build_retry_report(bronze))
    monkeypatch.setattr(membership, "MAX_SCREEN_KEYS", 50)
    assert collect_rows(build_retry_report(bronze)) == expected


def test_build_silver_shuffles_rows_once(lake, bronze, shuffles):
    assert shuffles(lambda: build_silver(lake.silver, bronze)) < 1.3
    assert collect_rows(lake.silver.read()) == collect_rows(to_silver(bronze))


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi"])
def test_prefiltered_join_matches_plain_join_with_low_shuffle_volume(
    bronze, shuffles, how
):
    lookup_df = make_pings(bronze.sparkSession, 0, 1_000).select(
        "event_id", F.lit(1).alias("mark")
    )
    actual = []
    with temporary_scratch(bronze.sparkSession) as scratch:
        joined_df = membership.prefiltered_join(
            bronze, lookup_df, "event_id", how, scratch
        )
        assert shuffles(lambda: actual.extend(collect_rows(joined_df))) < 0.1
    assert actual == collect_rows(bronze.join(lookup_df, "event_id", how))


def test_overlapping_load_shuffles_mostly_new_rows(lake, bronze, shuffles):
    build_silver(lake.silver, make_pings(lake.spark, NUM_EVENTS // 2, NUM_EVENTS))
    assert shuffles(lambda: apply_deliveries(lake.silver, bronze)) < 1.3
    assert collect_rows(lake.silver.read()) == collect_rows(to_silver(bronze))


def test_merge_matches_rebuild_when_prefilters_exceed_capacity(lake, monkeypatch):
    monkeypatch.setattr(membership, "MAX_SCREEN_KEYS", 1)
    existing_df = make_pings(lake.spark, 0, 300)
    batch_df = make_pings(lake.spark, 100, 400, delay=90).union(
        make_pings(lake.spark, 240, 360, delay=30)
    )
    build_silver(lake.silver, existing_df)
    apply_deliveries(lake.silver, batch_df)
    assert collect_rows(lake.silver.read()) == collect_rows(
        to_silver(existing_df.union(batch_df))
    )


def test_null_event_id_does_not_match_existing_rows(lake):
    for trip_id in ("first", "second"):
        apply_deliveries(
            lake.silver, make_bronze_df(lake.spark, make_delivery(None, trip=trip_id))
        )
    assert collect_rows(lake.silver.read(), "trip_id") == [("first",), ("second",)]


def test_batches_ingested_during_compaction_are_shuffled_once(lake, bronze, shuffles):
    for start in (-20, -10):
        lake.silver.append(to_silver(make_pings(lake.spark, start, start + 10)))
    report = []
    shuffle_ratio = shuffles(
        lambda: report.extend(compact_while_landing(lake.silver, [bronze]).collect())
    )
    assert shuffle_ratio < 1.5
    assert {row.status for row in report} == {"PASS"}
    assert sum(row.rows_landed for row in report) == NUM_EVENTS


def test_large_days_of_distinct_rows_use_unbuffered_shuffle(lake, bronze, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 4_000)
    plan = get_physical_plan(layout.gather_days_by_count(bronze, "ingest_date"))
    (num_partitions,) = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert int(num_partitions) <= 200
    load_bronze(lake, bronze)
    assert collect_rows(lake.bronze.read()) == collect_rows(bronze)


def test_silver_and_gold_rebuild_shuffles_bronze_once(lake, bronze, shuffles):
    write_manifest(event_totals(bronze), lake.manifest)
    load_bronze(lake, bronze)
    statuses = []
    assert (
        shuffles(lambda: statuses.append(rebuild_silver_and_gold(lake).first().status))
        < 1.3
    )
    assert statuses == ["PASS"] and lake.silver.read().count() == NUM_EVENTS
