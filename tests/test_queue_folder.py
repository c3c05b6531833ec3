"""Tests for incremental batch and streaming ingestion of a folder of JSON Lines files."""

import json
import os
from datetime import date

import pytest

from curblake.plans.lake import Lake
from curblake.plans.queue_folder import land_files, land_folder
from curblake.session import with_settings
from curblake.sources.queue import list_queue_files
from curblake.streaming.layers import stream_queue_folder
from tests.support import Stop, assert_direct_reads_match, collect_rows

JANUARY_17 = 1_705_449_600


def write_queue_file(path, event_ids, *extra_lines):
    event = {"trip_id": "t", "event_type": "X", "timestamp": "2024-01-16T10:00:00"}
    lines = [json.dumps({"event_id": event_id, **event}) for event_id in event_ids]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [*lines, *extra_lines]))
    os.utime(path, (0, JANUARY_17))


def test_alternating_batch_and_streaming_runs_ingest_each_file_once(
    spark, lake, tmp_path
):
    queue_dir = tmp_path / "queue"
    # Deliberately include a blank line and a truncated line.
    write_queue_file(queue_dir / "events.jsonl", "aab", "", '{"event_id')
    write_queue_file(queue_dir / "manifest.json", "m")
    assert land_folder(lake, str(queue_dir)) == (3, 2)

    write_queue_file(queue_dir / "events.jsonl", "never read")
    write_queue_file(queue_dir / "deep" / "x=[1] %" / "events.jsonl", "ac", "")
    stream_queue_folder(Lake(spark, lake.root), str(queue_dir))
    assert land_folder(Lake(spark, lake.root), str(queue_dir)) == (0, 0)

    bronze_rows = collect_rows(
        lake.bronze.read(), "event_id", "source_file", "ingest_date"
    )
    assert bronze_rows == [
        (event_id, "events.jsonl", date(2024, 1, 17)) for event_id in "aaabc"
    ]
    assert collect_rows(lake.quarantine.read(), "raw_line") == [
        ("",),
        ("",),
        ('{"event_id',),
    ]
    assert_direct_reads_match(lake.bronze, lake.quarantine)


def test_interrupted_ingestion_resumes_with_different_input_splits(
    spark, lake, tmp_path, stop_before_publishing
):
    event_ids = [f"e{n // 2:03d}" for n in range(600)]
    write_queue_file(tmp_path / "queue" / "1.jsonl", event_ids[:400], "")
    write_queue_file(tmp_path / "queue" / "2.jsonl", event_ids[400:])
    stop_before_publishing("quarantine")
    with pytest.raises(Stop):
        land_files(lake, list_queue_files(spark, f"{tmp_path}/queue"), files_per_wave=1)
    assert lake.bronze.read().count() == 400

    small_split_session = with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "5000"}
    )
    land_folder(Lake(small_split_session, lake.root), f"{tmp_path}/queue")
    assert [
        row[1] for row in collect_rows(lake.bronze.read(), "line_id", "event_id")
    ] == event_ids
    assert lake.quarantine.read().count() == 1


def test_missing_folder_raises_but_empty_folder_does_not(lake, tmp_path):
    assert land_folder(lake, str(tmp_path)) == (0, 0)
    with pytest.raises(FileNotFoundError):
        land_folder(lake, f"{tmp_path}/typo")
