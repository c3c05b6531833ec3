"""Unit tests for the reports on missing data, duplicate trips and stale files."""

from curblake import schemas
from curblake.event_types import ASSIGNED, PAID, REQUESTED, STARTED
from curblake.operators.backlog import (
    missing_milestones,
    build_queue_inventory,
    triage_rejects,
)
from curblake.operators.reconciliation import event_totals, reconcile, trip_totals
from curblake.operators.storage import find_stale_files
from curblake.operators.trips import DROPOFF, PICKUP, find_duplicate_trips
from tests.support import at, make_bronze_df, make_delivery, make_df, collect_rows

RIDE = {
    PICKUP: at("2024-01-16 10:00"),
    DROPOFF: at("2024-01-16 10:09"),
    "total_amount": 8.5,
}


def test_inventory_marks_file_older_than_latest_ingested_row_as_skipped(spark):
    arrivals = {
        "events_0.jsonl": "2024-01-01",
        "old": "2024-01-15",
        "new": "2024-01-16 10:00",
    }
    lines = [
        {"source_file": name, "received_at": at(time)}
        for name, time in arrivals.items()
    ]
    bronze = make_bronze_df(
        spark, make_delivery("a"), {**make_delivery("b"), "source_file": "done"}
    )
    inventory = build_queue_inventory(
        bronze, make_df(spark, schemas.QUEUE_LINES, lines)
    )
    assert dict(collect_rows(inventory, "source_file", "state")) == {
        "done": "landed",
        "events_0.jsonl": "partly_landed",
        "old": "skipped",
        "new": "waiting",
    }


def test_triage_requests_resend_only_for_missing_events(spark):
    # Synthetic lines, deliberately truncated.
    expected_actions = {
        '{"event_id": "landed", "tri': "discard",
        '{"event_id": "again", "tri': "discard",
        '{"event_id": "lost"}': "resend",
        '{"event_id": "lo': "inspect",
        " \t": "discard",
    }
    retry = '{"event_id":"again","trip_id":"t","event_type":"X","timestamp":"2024-01-16T10:00:00"}'
    lines = [
        {"line_id": n, "raw_line": line}
        for n, line in enumerate([*expected_actions, retry])
    ]
    bronze = make_bronze_df(spark, make_delivery("landed"), make_delivery("landed"))
    triaged = triage_rejects(make_df(spark, schemas.QUEUE_LINES, lines), bronze)
    assert collect_rows(triaged, "line_id", "action") == list(
        enumerate(expected_actions.values())
    )


def test_milestone_backfill_resolves_drift_and_is_idempotent(spark):
    trips = make_df(
        spark, schemas.TRIPS, [{"trip_id": trip_id, **RIDE} for trip_id in ("t1", "t2")]
    )
    events = make_bronze_df(spark, make_delivery("p", kind=PAID, total_amount=8.5))
    backfilled = events.unionByName(
        missing_milestones(trips, events), allowMissingColumns=True
    )
    assert backfilled.count() == 10 and missing_milestones(trips, backfilled).isEmpty()
    assert (
        reconcile(trip_totals(trips), event_totals(backfilled)).first().status == "PASS"
    )


def test_backfill_omits_completion_and_payment_when_dropoff_is_null(spark):
    trips = make_df(spark, schemas.TRIPS, [{"trip_id": "t", **RIDE, DROPOFF: None}])
    backfilled_types = collect_rows(
        missing_milestones(trips, make_bronze_df(spark)), "event_type"
    )
    assert backfilled_types == [(ASSIGNED,), (REQUESTED,), (STARTED,)]


def test_duplicate_trips_reference_minimum_trip_id(spark):
    rows = [{"trip_id": trip_id, **RIDE, "source_file": trip_id} for trip_id in "cab"]
    rows += [
        {"trip_id": "dearer", **RIDE, "total_amount": 9.0},
        {"trip_id": "x"},
        {"trip_id": "y"},
    ]
    duplicates = find_duplicate_trips(make_df(spark, schemas.TRIPS, rows))
    assert collect_rows(duplicates) == [
        ("b", "a", 3, "b", 8.5),
        ("c", "a", 3, "c", 8.5),
    ]


def test_files_are_stale_only_when_unused_and_at_least_one_day_old(spark):
    reasons = {
        "silver/d/a.parquet": None,
        "silver/d/.a.parquet.crc": None,
        "silver/d/.fresh.parquet.inprogress.crc": None,
        "silver/e/.a.parquet.crc": "stray_crc",
        "silver/d/b.parquet.inprogress": "unfinished_write",
        "silver/d/empty.parquet": "empty_file",
        "silver_tmp/d/a.parquet": "abandoned_copy",
    }
    files = [(path, int("empty" not in path), at("2024-01-15")) for path in reasons]
    files += [("silver/d/fresh.parquet.inprogress", 1, at("2024-01-16"))]
    stale = collect_rows(
        find_stale_files(make_df(spark, schemas.FILE_LISTING, files)),
        "file_path",
        "reason",
    )
    assert dict(stale) == {path: reason for path, reason in reasons.items() if reason}
