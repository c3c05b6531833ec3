"""Test that the late merge report lists every event's outcome in about one scan of silver."""

import json
from datetime import date

from curblake import schemas
from curblake.plans.silver import build_silver
from curblake.queries import silver as silver_queries
from tests.support import at, make_bronze_df, make_delivery, make_df, collect_rows
from tests.test_read_volume import measure_rows_read
from tests.test_shuffle_volume import NUM_EVENTS, make_pings


def make_queue_line(
    line_id: int, event_id: str | None, event_date: str, received_at: str
) -> tuple:
    """Build a synthetic queue line."""
    event = {"event_id": event_id, "trip_id": "t", "event_type": "X"}
    return (
        line_id,
        "queue.jsonl",
        at(received_at),
        json.dumps(event | {"timestamp": f"{event_date}T10:00:00"}),
    )


def test_reports_outcomes_of_moved_duplicate_and_null_id_events_in_one_scan(
    spark, lake, tmp_path, monkeypatch
):
    event_dates = {
        "moves": "2024-03-01",
        None: "2024-03-01",
        "host": "2024-03-02",
        "stays": "2024-03-03",
    }
    event_dates |= {"gets a day": None, "undated": None}
    edge_cases = [
        make_delivery(event_id, day, "2024-03-10")
        for event_id, day in event_dates.items()
    ]
    build_silver(
        lake.silver,
        make_pings(spark, 0, NUM_EVENTS).union(make_bronze_df(spark, *edge_cases * 2)),
    )
    monkeypatch.setattr(silver_queries, "lake_with_silver", lambda *_: lake)
    late_events = [
        ("moves", "2024-03-02", "2024-03-09"),
        ("gets a day", "2024-03-05", "2024-03-09"),
        ("stays", "2024-03-04", "2024-03-10"),
        ("on a rewritten day", "2024-03-01", "2024-03-11"),
        ("on an old day", "2024-03-03", "2024-03-11"),
        ("on a new day", "2024-03-04", "2024-03-11"),
        (None, "2024-03-04", "2024-03-09"),
    ]
    lines = [make_queue_line(n, *event) for n, event in enumerate(late_events * 2)]
    make_df(spark, schemas.QUEUE_LINES, lines).write.parquet(
        f"{tmp_path}/queue_lines.parquet"
    )

    report = silver_queries.silver_late_merge(spark, str(tmp_path))
    actual = []
    columns = "event_id", "event_date", "outcome"
    rows_read = measure_rows_read(
        spark, lambda: actual.extend(collect_rows(report, *columns))
    )
    assert [row for row in actual if not row[1] or row[1].month == 3] == [
        ("gets a day", date(2024, 3, 5), "replaced"),
        ("host", date(2024, 3, 2), "unchanged"),
        ("moves", date(2024, 3, 2), "replaced"),
        ("on a new day", date(2024, 3, 4), "inserted"),
        ("on a rewritten day", date(2024, 3, 1), "inserted"),
        ("on an old day", date(2024, 3, 3), "inserted"),
        ("stays", date(2024, 3, 3), "unchanged"),
        ("undated", None, "unchanged"),
        (None, date(2024, 3, 1), "unchanged"),
    ]
    assert [row[2] for row in actual if row[1] and row[1].month == 1] == [
        "unchanged"
    ] * NUM_EVENTS
    assert rows_read < 1.1 * NUM_EVENTS
