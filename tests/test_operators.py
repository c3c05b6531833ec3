"""Unit tests for operator edge cases that are prone to subtle bugs."""

import hashlib
import json
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import (
    ASSIGNED,
    COMPLETED,
    FACT_TYPES,
    PAID,
    PING,
    REQUESTED,
    STARTED,
)
from curblake.operators import dashboard, reconciliation
from curblake.operators.alerts import unpaid_completions
from curblake.operators.dedup import to_silver
from curblake.operators.disturbance import (
    DelayTier,
    inject_delivery_faults,
    inject_duplicates,
    simulate_arrival_delays,
    with_delivery_positions,
)
from curblake.operators.expansion import build_event_log, generate_trip_ticks
from curblake.operators.gold import daily_metrics, fact_trips
from curblake.operators.storage import audit_file_sizes
from curblake.operators.trips import DROPOFF, PICKUP, assign_drivers, sample_per_source
from curblake.queries import common
from curblake.queries.common_sql import SILVER, seeded_hash
from curblake.queries.ingest import replay_and_scramble
from tests.support import (
    at,
    make_bronze_df,
    make_delivery,
    query_duckdb_rows,
    make_df,
    collect_rows,
)

NOON = at("2024-01-16 12:00")


def make_trip(trip_id, seconds=600.0, **overrides):
    times = {PICKUP: NOON, DROPOFF: NOON + timedelta(seconds=seconds)}
    return {"trip_id": trip_id, "source_file": "a", **times, **overrides}


def make_silver_df(spark, *deliveries):
    return to_silver(make_bronze_df(spark, *deliveries))


def test_durations_round_half_to_even_before_tick_generation(spark):
    expected = {
        -5: 0,
        -500: 0,
        0: 0,
        0.5: 0,
        1: 1,
        60: 1,
        60.5: 1,
        61: 2,
        120.500001: 3,
    }
    trips = make_df(
        spark, schemas.TRIPS, [make_trip(str(seconds), seconds) for seconds in expected]
    )
    counts = Counter(
        float(trip_id)
        for (trip_id,) in collect_rows(generate_trip_ticks(trips), "trip_id")
    )
    assert counts == Counter(expected)


def test_very_long_trip_generates_all_ticks_across_partitions(spark):
    ticks = generate_trip_ticks(
        make_df(spark, schemas.TRIPS, [make_trip("stuck", 60 * 1_000_000)])
    )
    totals = ticks.agg(
        F.count("*"), F.count_distinct("tick_index"), F.max("tick_index")
    )
    assert tuple(totals.first()) == (1_000_000, 1_000_000, 999_999)
    assert (
        max(n for _, n in ticks.groupBy(F.spark_partition_id()).count().collect())
        < 400_000
    )


def test_fact_table_reconstructs_trips_after_expansion_and_fault_injection(spark):
    fields = {
        "pulocationid": 4,
        "dolocationid": 9,
        "trip_distance": 1e-7,
        "total_amount": -3.5,
    }
    trips = make_df(
        spark,
        schemas.TRIPS,
        [make_trip(f"t{n}", 30 * n - 60, **fields) for n in range(99)],
    )
    delivered = inject_delivery_faults(build_event_log(trips))
    assert (
        delivered.count()
        > build_event_log(trips).count()
        == to_silver(delivered).count()
    )
    assert collect_rows(fact_trips(to_silver(delivered))) == sorted(
        (f"t{n}", NOON - timedelta(seconds=30), NOON, 12, *fields.values())
        for n in range(99)
    )


def test_assignment_payload_contains_assigned_driver_id(spark):
    trips = make_df(spark, schemas.TRIPS, [make_trip("t", pulocationid=4)])
    events = build_event_log(
        assign_drivers(trips, make_df(spark, schemas.DRIVERS, [("d1", None)]))
    )
    payload = events.where(F.col("event_type") == ASSIGNED).first().payload
    assert json.loads(payload) == {"driver_id": "d1", "pickup_location_id": 4}
    unassigned = assign_drivers(trips, make_df(spark, schemas.DRIVERS, []))
    assert collect_rows(unassigned, "trip_id", "pool_slot", "driver_id") == [
        ("t", None, None)
    ]


@pytest.mark.parametrize("size", [1, 64, 700])
def test_sample_takes_first_rows_per_source_in_hash_order(spark, size):
    sources = {"large": range(3_000), "exact": range(3_000, 3_064), "single": [9_999]}
    rows = [
        make_trip(str(n), source_file=name)
        for name, ids in sources.items()
        for n in ids
    ]

    def hash_trip_id(n):
        return hashlib.md5(f"42:{n}".encode()).hexdigest()

    expected = [
        (name, rank, str(n))
        for name, ids in sorted(sources.items())
        for rank, n in enumerate(sorted(ids, key=hash_trip_id)[:size], start=1)
    ]
    sample = sample_per_source(make_df(spark, schemas.TRIPS, rows), size)
    assert collect_rows(sample, "source_file", "draw_rank", "trip_id") == expected


def test_delay_tier_upper_bound_is_exclusive(spark):
    events = make_bronze_df(spark, make_delivery("e"))
    boundary = simulate_arrival_delays(events).first().roll
    tiers = [
        DelayTier(boundary, 1, 0),
        DelayTier(boundary + 1e-5, 2, 0),
        DelayTier(1, 3, 0),
    ]
    assert simulate_arrival_delays(events, tiers).first().delay_seconds == 2


def test_daily_replay_order_is_deterministic_and_uncorrelated_with_time(
    spark, sample_dir
):
    result = replay_and_scramble(spark, sample_dir)
    rows = collect_rows(result)
    assert rows == collect_rows(replay_and_scramble(spark, sample_dir))
    assert [row[:-1] for row in rows] == query_duckdb_rows(
        sample_dir,
        f"""WITH {SILVER}
        SELECT event_id, unnest(if({seeded_hash(99, "event_id")} % 100 = 0, [0, 1], [0])),
               event_type, event_timestamp, ingest_timestamp, ingest_date FROM silver""",
    )
    result_pdf = result.toPandas()
    by_date = result_pdf.groupby("ingest_date")
    assert all(
        sorted(group.delivery_position) == [*range(1, len(group) + 1)]
        for _, group in by_date
    )
    percentile_ranks = by_date.delivery_position.rank(
        pct=True
    ), by_date.ingest_timestamp.rank(pct=True)
    assert abs(np.corrcoef(*percentile_ranks)[0, 1]) < 0.03


def test_replay_positions_ignore_input_order_on_edge_case_data(spark, awkward_dir):
    deliveries = inject_duplicates(common.events(spark, awkward_dir))
    reordered = deliveries.repartition(7, "payload").sortWithinPartitions(
        F.desc("event_id")
    )
    assert collect_rows(with_delivery_positions(deliveries)) == collect_rows(
        with_delivery_positions(reordered)
    )
    daily_counts = collect_rows(deliveries.groupBy("ingest_date").count())
    assert collect_rows(
        with_delivery_positions(deliveries), "ingest_date", "delivery_position"
    ) == [(day, n + 1) for day, count in daily_counts for n in range(count)]


def test_dedup_keeps_earliest_delivery_when_retry_has_different_type(spark):
    first = make_delivery("e", kind=PING)
    retry = make_delivery("e", arrived="2024-02-20 00:00", kind=PAID, total_amount=9)
    assert collect_rows(
        to_silver(make_bronze_df(spark, retry, first, first)), "event_type"
    ) == [(PING,)]
    assert to_silver(make_bronze_df(spark, retry, first), FACT_TYPES).count() == 0


def test_trips_and_payments_are_aggregated_by_event_date(spark):
    silver = make_silver_df(
        spark,
        make_delivery("c", "2024-01-16 23:59:55", kind=COMPLETED),
        make_delivery("p", "2024-01-17 00:00:05", kind=PAID, total_amount=20),
        make_delivery("q", "2024-01-17 00:01:00", kind=PAID, total_amount="10"),
        make_delivery("g", "2024-01-18 00:00:00", trip="only pings", total_amount=5),
    )
    days = [date(2024, 1, day) for day in (16, 17, 18)]
    assert collect_rows(daily_metrics(silver)) == [
        *zip(days, [1, 0, 0], [0.0, 30.0, 0.0])
    ]
    assert collect_rows(fact_trips(silver), "trip_id", "total_amount") == [("t1", 20.0)]


@pytest.mark.parametrize("build", [daily_metrics, fact_trips])
def test_strict_mode_raises_only_on_malformed_values_used_in_output(spark, build):
    # The malformed values are synthetic test data.
    benign_events = [
        make_delivery("absent", kind=PAID),
        make_delivery(
            "absent", arrived="2024-01-17 00:00", kind=PAID, total_amount="abc"
        ),
        make_delivery("null", kind=PAID, total_amount=None),
        make_delivery("other type", kind=STARTED, total_amount="abc"),
    ]
    assert len(build(make_silver_df(spark, *benign_events), strict=True).collect()) == 1
    for payload in ['{"total_amount": "abc"}', '{"total_amount": 1']:
        silver = make_silver_df(
            spark, {**make_delivery("bad", kind=PAID), "payload": payload}
        )
        assert len(build(silver).collect()) == 1
        with pytest.raises(Exception, match="Malformed total_amount in event bad"):
            build(silver, strict=True).collect()


def test_means_ignore_nulls_per_column(spark):
    silver = make_silver_df(
        spark,
        make_delivery("1", "2024-01-16 10:00:00", kind=REQUESTED, trip="a"),
        make_delivery("2", "2024-01-16 10:00:30", kind=STARTED, trip="a"),
        make_delivery("3", "2024-03-10 01:59:00", kind=REQUESTED, trip="b"),
        make_delivery("4", "2024-03-10 02:00:30", kind=STARTED, trip="b"),
        make_delivery("5", kind=COMPLETED, trip="c", trip_distance=4),
    )
    assert collect_rows(
        dashboard.compute_mean_wait_and_distance(fact_trips(silver))
    ) == [(1.0, 4.0)]
    assert collect_rows(dashboard.count_trips_by_hour(fact_trips(silver))) == [
        (2, 1),
        (10, 1),
        (None, 1),
    ]


def test_top_zones_group_by_name_and_break_ties_by_name(spark):
    names = {1: "Twin", 2: "Twin", 3: None, 4: "b", 5: "C"}
    zones = make_df(spark, "locationid long, zone_name string", names.items())
    facts = make_df(
        spark, "pickup_location_id long", zip([1, 2, 3, 4, 5, 99, 99, 99, None])
    )
    top_zones = dashboard.get_top_zones(facts, zones, "pickup", count=3).collect()
    assert [tuple(row) for row in top_zones] == [("Twin", 2), ("C", 1), ("b", 1)]


@pytest.mark.parametrize(
    ("completions", "payments", "expected"),
    [
        (1, [0.1, 0.2], (0, 0.0, "PASS")),
        (1, [0.1, 0.19], (0, 0.01, "FAIL")),
        (0, [0.3], (1, 0.0, "FAIL")),
        (0, [], (1, 0.3, "FAIL")),
    ],
)
def test_reconciliation_fails_on_drift_of_one_cent_or_one_trip(
    spark, completions, payments, expected
):
    source_totals = reconciliation.trip_totals(
        make_df(spark, schemas.TRIPS, [make_trip("t", total_amount=0.3)])
    )
    events = [make_delivery("c", kind=COMPLETED)] * completions
    events += [
        make_delivery(str(amount), kind=PAID, total_amount=amount)
        for amount in payments
    ]
    lake_totals = reconciliation.event_totals(make_bronze_df(spark, *events))
    result = reconciliation.reconcile(source_totals, lake_totals)
    assert collect_rows(result, "trip_drift", "revenue_drift", "status") == [expected]


def test_diff_rows_accounts_for_duplicates_and_nulls(spark):
    left = make_df(spark, "n long", zip([1, 1, 2, None]))
    right = make_df(spark, "n long", zip([1, 2, 3]))
    assert collect_rows(reconciliation.diff_rows(left, right)) == [
        (1, 1),
        (3, -1),
        (None, 1),
    ]


def test_file_size_audit_passes_when_exactly_half_of_files_are_small(spark):
    sizes = {
        "a/1.parquet": 1_048_575,
        "a/2.parquet": 1_048_576,
        "b/1.parquet": 0,
        "c/1.crc": 9,
    }
    audit = audit_file_sizes(make_df(spark, schemas.FILE_LISTING, sizes.items()))
    assert collect_rows(audit, "layer", "status") == [
        ("a", "PASS"),
        ("b", "WARNING"),
        ("c", "WARNING"),
    ]


def test_payment_within_ten_minutes_after_completion_clears_alert(spark):
    cleared_by_delay = {-1e-6: False, 0: True, 299: True, 600: True, 600.000001: False}
    events = []
    for completed_at in (NOON, NOON + timedelta(seconds=301)):
        for delay in cleared_by_delay:
            trip_id, paid_at = f"{completed_at}|{delay}", completed_at + timedelta(
                seconds=delay
            )
            events += [
                make_delivery(
                    f"c{trip_id}", str(completed_at), kind=COMPLETED, trip=trip_id
                )
            ]
            events += [
                make_delivery(f"p{trip_id}", str(paid_at), kind=PAID, trip=trip_id)
            ]
    alerts = collect_rows(unpaid_completions(make_bronze_df(spark, *events)), "trip_id")
    assert Counter(float(trip_id.split("|")[1]) for (trip_id,) in alerts) == {
        -1e-6: 2,
        600.000001: 2,
    }


def test_gold_is_identical_regardless_of_row_order_and_partitioning(spark, sample_dir):
    bronze = common.bronze(spark, sample_dir)
    shuffled = bronze.unionByName(bronze).repartition(
        7, F.hash("payload", "ingest_timestamp")
    )
    for build in (daily_metrics, fact_trips):
        assert collect_rows(build(to_silver(shuffled))) == collect_rows(
            build(to_silver(bronze))
        )


def test_reconciliation_includes_amounts_that_overflow_decimal(spark):
    trips = make_df(spark, schemas.TRIPS, [make_trip("t1", total_amount=5.0)])
    payments = [make_delivery(f"p{n}", kind=PAID, total_amount=n) for n in (5.0, 1e26)]
    events = make_bronze_df(spark, make_delivery("c", kind=COMPLETED), *payments)
    totals = reconciliation.trip_totals(trips), reconciliation.event_totals(events)
    summary = collect_rows(
        reconciliation.reconcile(*totals), "silver_revenue", "revenue_drift", "status"
    )
    assert summary == [(1e26, -1e26, "FAIL")]
    discrepancies = collect_rows(
        reconciliation.reconcile_trips(trips, events), "problem", "lake_amount"
    )
    assert discrepancies == [("amount_differs", 1e26)]
