"""Tests that merges avoid redundant scans of the batch, the index and the target tables."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from curblake.operators.dedup import to_silver
from curblake.plans.silver import build_silver, load_ingest_days
from curblake.sources.scratch import materialize
from tests.support import make_bronze_df, make_delivery, collect_rows
from tests.test_shuffle_volume import NUM_EVENTS, NUM_RETRIED_EVENTS, make_pings


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    def get_total_records_read() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        executor_metrics = sc.env().metricsSystem().getSourcesByName("executor").head()
        return executor_metrics.metricRegistry().counter("recordsRead").getCount()

    before = get_total_records_read()
    job()
    return get_total_records_read() - before


def test_overlapping_load_looks_up_and_deduplicates_ids_once(spark, lake):
    existing_df = make_pings(spark, NUM_EVENTS // 2, NUM_EVENTS).union(
        make_pings(spark, 0, NUM_RETRIED_EVENTS, delay=90)
    )
    build_silver(lake.silver, existing_df)
    bronze_df = materialize(make_pings(spark, 0, NUM_EVENTS))
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    assert (
        measure_rows_read(spark, lambda: load_ingest_days(lake.silver, bronze_df))
        < 12 * NUM_EVENTS
    )
    assert collect_rows(lake.silver.read()) == collect_rows(to_silver(bronze_df))
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_load_with_inserts_and_updates_scans_batch_six_times(spark, lake):
    build_silver(lake.silver, make_pings(spark, 0, NUM_RETRIED_EVENTS, delay=90))
    bronze_df = materialize(
        make_pings(spark, 0, NUM_EVENTS).union(make_pings(spark, 200, 600, delay=120))
    )
    assert (
        measure_rows_read(spark, lambda: load_ingest_days(lake.silver, bronze_df))
        < 7 * NUM_EVENTS
    )
    assert collect_rows(lake.silver.read()) == collect_rows(to_silver(bronze_df))


def test_load_deduplicates_batch_and_null_ids_do_not_replace_existing_rows(spark, lake):
    def make_deliveries(event_id, *arrival_days):
        return [
            make_delivery(event_id, arrived=f"2024-02-0{day}") for day in arrival_days
        ]

    unchanged_rows = [*make_deliveries(None, 1), *make_deliveries("lost", 2)]
    replaced_rows = make_deliveries("won", 5)
    upserted_rows = [
        *make_deliveries(None, 3),
        *make_deliveries("won", 3),
        *make_deliveries("new", 3),
        *make_deliveries("", 3),
    ]
    duplicate_rows = [
        *make_deliveries(None, 4),
        *make_deliveries("won", 3, 4, 6),
        *make_deliveries("new", 3, 4),
        *make_deliveries("lost", 2, 2, 3),
    ]
    build_silver(lake.silver, make_bronze_df(spark, *unchanged_rows, *replaced_rows))
    load_ingest_days(
        lake.silver, make_bronze_df(spark, *duplicate_rows, *upserted_rows)
    )
    expected = collect_rows(make_bronze_df(spark, *unchanged_rows, *upserted_rows))
    assert collect_rows(lake.silver.read().drop("event_date")) == expected
