"""Test that a full build writes a gzipped queue with the same lines as an uncompressed one."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from curblake import cli, schemas
from curblake.operators.trips import DROPOFF, PICKUP
from curblake.plans.builds import build_from_trips, enqueue_trips
from curblake.sources.queue import read_exported_queue, scan_queue_files
from tests.support import at, make_df, collect_rows


@pytest.fixture
def trips(spark) -> DataFrame:
    ride = {
        PICKUP: at("2024-01-16 10:00"),
        DROPOFF: at("2024-01-16 10:15"),
        "total_amount": 8.5,
    }
    return make_df(
        spark, schemas.TRIPS, [{"trip_id": f"t{n}", **ride} for n in range(100)]
    )


def read_queue_contents(queue_dir: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(queue_dir).glob("events_*")}


def test_build_compresses_queue_at_least_5x_and_preserves_lines(lake, trips):
    enqueue_trips(lake, trips)
    uncompressed = read_queue_contents(lake.queue)
    events = collect_rows(read_exported_queue(lake.spark, lake.queue))
    assert build_from_trips(lake, trips).first().status == "PASS"

    compressed = read_queue_contents(lake.queue)
    assert 5 * sum(map(len, compressed.values())) < sum(map(len, uncompressed.values()))
    assert {
        name: sorted(gzip.decompress(data).splitlines())
        for name, data in compressed.items()
    } == {
        f"{name}.gz": sorted(data.splitlines()) for name, data in uncompressed.items()
    }
    assert (
        collect_rows(lake.silver.read(), *schemas.EVENTS.names, "source_file") == events
    )


def test_gzipped_queue_is_read_by_rehearse_but_ignored_by_queue_scan(
    spark, lake, trips
):
    enqueue_trips(lake, trips, gzipped=True)
    assert (
        cli.run(
            spark, cli.parse_arguments(["rehearse", lake.root, "--queue", lake.queue])
        )
        == 0
    )
    assert lake.bronze.read().select("event_id").distinct().count() == 100 * (5 + 15)
    assert scan_queue_files(spark, lake.queue).isEmpty()
