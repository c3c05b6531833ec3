"""Trip index lookups return all matching event dates and skip most event entries."""

from datetime import date

from curblake.operators.dedup import to_silver
from curblake.plans.views import id_index
from curblake.sources import day_index
from curblake.sources.scratch import materialize
from tests.support import make_bronze_df, make_delivery, make_df
from tests.test_read_volume import measure_rows_read
from tests.test_shuffle_volume import NUM_EVENTS, make_pings


def test_lookup_of_all_trips_scans_small_fraction_of_index(spark, lake, monkeypatch):
    lake.silver.append(to_silver(make_pings(spark, 0, NUM_EVENTS)))
    trips_df = materialize(
        lake.silver.read().select("trip_id", "event_date").distinct()
    )
    for id_threshold in (NUM_EVENTS, 2):
        monkeypatch.setattr(day_index, "_MANY_IDS", id_threshold)
        with id_index(lake.silver).entries(trips_df, "trip_id") as entries_df:
            assert entries_df.count() == trips_df.count()
            assert measure_rows_read(spark, entries_df.collect) < 0.4 * NUM_EVENTS


def test_lookup_matches_null_and_duplicate_trip_ids_after_rebuilding_ungrouped_index(
    spark, lake, monkeypatch
):
    trips = [
        ("a", "2024-01-01"),
        ("a", None),
        (None, "2024-01-02"),
        ("other", "2024-01-03"),
    ]
    rows = [
        make_delivery(f"e{i}", day, "2024-02-01", trip=t)
        for i, (t, day) in enumerate(trips)
    ]
    lake.silver.append(to_silver(make_bronze_df(spark, *rows)))
    lookup_df = make_df(
        spark, "trip_id string", [("a",), ("a",), (None,), ("unknown",)]
    )
    expected = {date(2024, 1, 1), date(2024, 1, 2), None}
    with monkeypatch.context() as patch:
        patch.setattr(day_index, "_GROUP_SHIFT", 0)
        assert set(id_index(lake.silver).days_with(lookup_df, "trip_id")) == expected
    state = lake.silver.workspace.read_note("index/state")
    lake.silver.workspace.write_note(
        "index/state", buckets=state["buckets"], additions=0
    )
    assert set(id_index(lake.silver).days_with(lookup_df, "trip_id")) == expected
