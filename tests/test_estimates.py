"""Check that approximate queries stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from curblake.operators.sketches import (
    flag_possible_duplicates,
    build_event_id_bloom_filter,
)
from curblake.queries import estimates
from curblake.queries.common_sql import LINES, SILVER, seconds, typed_events_sql
from tests.support import check_concurrently, query_duckdb_rows, collect_rows


def assert_counts_close(estimated, exact):
    """Assert that the first two columns match exactly and the rest are within max(3, 5%)."""
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[2:], exact_row[2:], strict=True):
            assert abs(estimate - count) <= max(3, 0.05 * count)


def test_daily_volumes(spark, data_dirs):
    exact_sql = """
        SELECT ingest_date, count(*), count(DISTINCT event_id), count(DISTINCT trip_id)
        FROM bronze_events GROUP BY ingest_date"""

    def check(data_dir):
        estimated = collect_rows(estimates.approx_daily_volumes(spark, data_dir))
        assert_counts_close(estimated, query_duckdb_rows(data_dir, exact_sql))

    check_concurrently(data_dirs, check)


def test_weekly_active_drivers(spark, data_dirs):
    exact_sql = f"""
        WITH work AS (
            SELECT event_timestamp::DATE AS day, driver_id FROM {typed_events_sql("bronze_events")}
            WHERE event_type = 'DRIVER_ASSIGNED' AND day IS NOT NULL AND driver_id IS NOT NULL)
        SELECT day, count(*), count(DISTINCT driver_id),
               (SELECT count(DISTINCT driver_id) FROM work w WHERE work.day - w.day BETWEEN 0 AND 6)
        FROM work GROUP BY day"""

    def check(data_dir):
        estimated = collect_rows(
            estimates.approx_weekly_active_drivers(spark, data_dir)
        )
        assert_counts_close(estimated, query_duckdb_rows(data_dir, exact_sql))

    check_concurrently(data_dirs, check)


def test_delay_quantiles(spark, data_dirs):
    exact_sql = f"""
        WITH {SILVER}
        SELECT event_type, list_sort(list({seconds("event_timestamp", "ingest_timestamp")}))
        FROM silver WHERE event_timestamp IS NOT NULL GROUP BY event_type"""

    def check(data_dir):
        estimated = collect_rows(estimates.approx_delay_quantiles(spark, data_dir))
        for row, (event_type, delays) in zip(
            estimated, query_duckdb_rows(data_dir, exact_sql), strict=True
        ):
            assert row[:2] == (event_type, len(delays))
            for quantile, estimate in zip((0.5, 0.95, 0.99), row[2:], strict=True):
                min_rank = max(1, math.floor((quantile - 0.001) * len(delays)))
                max_rank = math.ceil((quantile + 0.001) * len(delays))
                assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]

    check_concurrently(data_dirs, check)


def test_heavy_hitter_trips(spark, data_dirs):
    exact_sql = """
        SELECT trip_id, count(*) AS n, (SELECT count(*) FROM bronze_events) AS total
        FROM bronze_events GROUP BY trip_id
        HAVING 200 * n >= (SELECT count(*) FROM bronze_events)"""

    def check(data_dir):
        heavy_hitters_df = estimates.approx_runaway_trips(spark, data_dir)
        assert collect_rows(heavy_hitters_df) == query_duckdb_rows(data_dir, exact_sql)

    check_concurrently(data_dirs, check)


def test_retry_screen_has_no_false_negatives(spark, data_dirs):
    exact_sql = f"""
        WITH {LINES}
        SELECT line_id, event_id, event_id IN (SELECT event_id FROM bronze_events) FROM landed"""

    def check(data_dir):
        estimated = collect_rows(estimates.approx_retry_screen(spark, data_dir))
        exact = query_duckdb_rows(data_dir, exact_sql)
        assert [row[:2] for row in estimated] == [row[:2] for row in exact]
        flagged_ids, known_ids = (
            {row[1] for row in rows if row[2]} for rows in (estimated, exact)
        )
        assert known_ids <= flagged_ids and None not in [row[2] for row in estimated]
        assert len(flagged_ids - known_ids) <= 5 + 0.01 * len(
            {row[1] for row in exact} - known_ids
        )

    check_concurrently(data_dirs, check)


def test_bloom_filter_is_small_with_low_false_positive_rate(spark):
    def make_ids_df(start, end):
        return spark.range(start, end).select(
            F.concat(F.lit("e"), "id").alias("event_id")
        )

    bloom_filter = build_event_id_bloom_filter(make_ids_df(0, 200_000))
    assert bloom_filter.count() <= 200_000 / 16
    assert (
        flag_possible_duplicates(make_ids_df(0, 200_000), bloom_filter)
        .filter("NOT maybe_seen")
        .count()
        == 0
    )
    assert (
        flag_possible_duplicates(make_ids_df(200_000, 400_000), bloom_filter)
        .filter("maybe_seen")
        .count()
        < 500
    )
