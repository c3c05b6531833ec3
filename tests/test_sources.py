import json
import re
from contextlib import suppress
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curblake import schemas
from curblake.operators.landing import parse_lines, parse_events_strict, summarize_queue
from curblake.operators.zones import with_name_counts
from curblake.queries.common_sql import SILVER, json_object
from curblake.queries.ingest import event_queue_export
from curblake.sources import queue
from curblake.sources.manifest import read_manifest, write_manifest
from curblake.sources.queue import export_queue, read_exported_queue, scan_queue_files
from curblake.sources.trips import read_trip_sources
from curblake.sources.zones import read_zone_csv
from tests.support import (
    assert_same_table,
    at,
    check_concurrently,
    damaged,
    make_delivery,
    query_duckdb,
    make_df,
    collect_rows,
    parse_strict_json_object,
)

ENVELOPE_FIELDS = '"event_id": "e", "trip_id": "t", "event_type": "X", "timestamp": "2024-01-16T10:00:00"'


def test_write_manifest_overwrites_and_preserves_decimal_precision(spark, tmp_path):
    totals = (7, Decimal("123456789012345678.91"), 1e30)
    for row in [(1, Decimal(1)), totals]:
        write_manifest(make_df(spark, schemas.MANIFEST, [row]), str(tmp_path))
    assert collect_rows(read_manifest(spark, str(tmp_path))) == [totals]


def test_read_manifest_accepts_single_file_and_raises_if_missing(spark, tmp_path):
    path = tmp_path / "totals.json"
    with pytest.raises(FileNotFoundError, match="no manifest"):
        read_manifest(spark, str(path))
    path.write_text('{"total_trips": 3,\n "total_revenue": 30.299999999999997}')
    assert collect_rows(read_manifest(spark, str(path))) == [
        (3, Decimal("30.30"), None)
    ]


def test_monthly_file_columns_are_resolved_by_name_and_types_widened(spark, tmp_path):
    monthly_files = {
        "jan.parquet": {
            "passenger_count": [2, 2],
            "PULocationID": pa.array([7, 7], pa.int32()),
        },
        "feb.parquet": {"extra": ["x"], "pulocationid": [8], "passenger_count": [1.5]},
    }
    for name, columns in monthly_files.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    trips_df = read_trip_sources(
        spark, [str(tmp_path / name) for name in monthly_files]
    )
    assert trips_df.dtypes == read_trip_sources(spark, []).dtypes
    assert collect_rows(
        trips_df, "source_file", "passenger_count", "pulocationid", "total_amount"
    ) == [
        ("feb.parquet", 1.5, 8, None),
        ("jan.parquet", 2.0, 7, None),
        ("jan.parquet", 2.0, 7, None),
    ]
    assert (
        len(set(collect_rows(trips_df, "trip_id") + collect_rows(trips_df, "trip_id")))
        == 3
    )


def test_identical_records_in_same_named_files_get_unique_stable_ids(spark, tmp_path):
    sources = [
        "2024/01/trips.parquet",
        "2024/02/trips.parquet",
        "2025/01/trips.parquet",
    ]
    for root in ("a b", "moved/to"):
        for source in sources:
            (tmp_path / root / source).parent.mkdir(parents=True)
            pq.write_table(
                pa.table({"total_amount": [5.0, 5.0]}), tmp_path / root / source
            )

    def read_sources_by_id(folder, num_files, root=None):
        paths = [f"{tmp_path}/{folder}/{source}" for source in sources[:num_files]]
        return dict(
            collect_rows(
                read_trip_sources(spark, paths * 2, root), "trip_id", "source_file"
            )
        )

    assert sorted(read_sources_by_id("a b", 3).values()) == sorted(sources * 2)
    assert read_sources_by_id("a b", 1).keys() < read_sources_by_id("a b", 3).keys()
    assert read_sources_by_id("a b", 3, f"{tmp_path}/a b") == read_sources_by_id(
        "moved/to", 3, f"{tmp_path}/moved/to/"
    )
    assert len(read_sources_by_id("a b", 3, f"{tmp_path}/a b")) == 6


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_zone_names_round_trip_through_csv(spark, tmp_path, line_end):
    names = [
        'A, "B"',
        " pad ",
        "NA",
        "null",
        "Čelna 信",
        "back\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
    ]
    escaped_names = [name.replace('"', '""') for name in names]
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '20,"",,"NA"',
        '21,"B","NA",""',
    ]
    lines += [
        f'{location_id},"B","{name}","S"'
        for location_id, name in enumerate(escaped_names)
    ]
    (tmp_path / "zones.csv").write_bytes(line_end.join([*lines, ""]).encode())
    assert collect_rows(
        with_name_counts(read_zone_csv(spark, str(tmp_path / "zones.csv")))
    ) == [
        *(
            (location_id, "B", name, "S", 2 if name == "NA" else 1)
            for location_id, name in enumerate(names)
        ),
        (20, None, None, "NA", None),
        (21, "B", "NA", None, 2),
    ]


def test_zone_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Zone,Borough,service_zone\n1,a,b,c\n"
    )
    with pytest.raises(Exception, match="header"):
        read_zone_csv(spark, str(tmp_path / "zones.csv")).collect()


def test_parse_lines_assigns_first_matching_rejection_reason(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected_reasons = {
        f' {{"extra": [1], {ENVELOPE_FIELDS}}}\t': None,
        f"{{{ENVELOPE_FIELDS}}}".replace('"e"', '"7"'): None,
        f"{{{ENVELOPE_FIELDS}}}".replace('"e"', "7"): "missing_field",
        f"{{{ENVELOPE_FIELDS}}}".replace("trip_id", "Trip_Id").replace(
            "2024", "x"
        ): "missing_field",
        f"{{{ENVELOPE_FIELDS}}}".replace(":00:00", ":00:00+01:00"): "bad_timestamp",
        f'{{{ENVELOPE_FIELDS}, "payload": {{}}}}'.replace(
            '"t"', "true"
        ): "missing_field",
        f'{{{ENVELOPE_FIELDS}, "payload": {{}}}}}}': "not_json_object",
        f"[{{{ENVELOPE_FIELDS}}}]": "not_json_object",
        "": "not_json_object",
    }
    parsed_df = parse_lines(make_df(spark, "raw_line string", zip(expected_reasons)))
    assert dict(collect_rows(parsed_df, "raw_line", "reason")) == expected_reasons


def reference_parse(line):
    fields = parse_strict_json_object(line)
    if fields is None:
        return "not_json_object"
    required_values = [fields.get(key) for key in ("event_id", "trip_id", "event_type")]
    if not all(value and isinstance(value, str) for value in required_values):
        return "missing_field"
    with suppress(TypeError, ValueError):
        timestamp_match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", fields.get("timestamp")
        )
        return (*required_values, at(timestamp_match[0]), fields.get("payload"))
    return "bad_timestamp"


def test_parse_lines_matches_strict_parser_on_corrupted_input(spark):
    seed_lines = [
        f'{{{ENVELOPE_FIELDS}, "payload": {{"a": 1.5, "b": "x"}}}}',
        f'{{"payload": {{"payload": {{}}}}, {ENVELOPE_FIELDS}, "x": {{"a": 2}}}}',
        f'{{{ENVELOPE_FIELDS},"payload":"{{}}"}}'.replace('"e"', '"10"').replace(
            ":00:00", ":00:00.25"
        ),
    ]
    lines_df = make_df(spark, "raw_line string", zip(damaged(seed_lines, 20_000)))
    for row in (
        parse_lines(lines_df)
        .select(*schemas.EVENTS.names, "reason", "raw_line")
        .collect()
    ):
        actual = row.reason or (*row[:4], json.loads(row.payload or "null"))
        assert actual == reference_parse(row.raw_line), row.raw_line


def test_payloads_are_preserved_as_json_strings(spark):
    flat_payload = '{"lat": 33.40400000000000000001, "id": "7"}'
    edge_cases = [
        '"text"',
        '"{\\"a\\": 1}"',
        "[1, 2]",
        "7.0",
        '{"payload": {"a": 1.0}}',
        "null",
    ]
    edge_cases += ['{"inner": {"a": 1, "a": 2}}', '{"a": 1e999}', '"~"', '""']
    lines = [
        f'{{{ENVELOPE_FIELDS}, "payload": {payload}}}'
        for payload in [flat_payload, *edge_cases]
    ]
    lines += [
        f'{{"payload": {{"a": 1}}, {ENVELOPE_FIELDS}, "inner": {{"payload": {{"a": 2}}}}}}'
    ]
    parsed_df = parse_lines(make_df(spark, "raw_line string", zip(lines)))
    payloads = [row.payload for row in parsed_df.collect()]
    assert payloads[0] == flat_payload
    assert [repr(json.loads(text or "null")) for text in payloads[1:]] == [
        repr(json.loads(text)) for text in [*edge_cases, '{"a": 1}']
    ]


@pytest.mark.parametrize(
    "payload", ['{"a":1e999,"b":[12345678901234567.5,-0],"c":"1.0"}', "1.10"]
)
def test_numeric_precision_is_preserved_regardless_of_payload_position(spark, payload):
    lines = [
        f'{{"payload": {payload}, {ENVELOPE_FIELDS}}}',
        f' {{{ENVELOPE_FIELDS}, "payload": {payload}, "x": 1}} ',
    ]
    parsed_df = parse_lines(make_df(spark, "raw_line string", zip(lines)))
    assert collect_rows(parsed_df, "payload") == [(payload,)] * 2


def test_queue_files_are_discovered_recursively(spark, tmp_path):
    line = f'{{{ENVELOPE_FIELDS}, "payload": {{}}}}'
    (tmp_path / "a" / "b=1").mkdir(parents=True)
    (tmp_path / "top.jsonl").write_text(f"{line}\n\n{{{ENVELOPE_FIELDS}}}\n")
    (tmp_path / "manifest.json").write_text(line)
    assert parse_events_strict(scan_queue_files(spark, str(tmp_path))).count() == 2

    # The first line is deliberately truncated.
    (tmp_path / "a" / "b=1" / "deep.jsonl").write_text(f"{line[:40]}\n{line}")
    event_timestamp = at("2024-01-16 10:00")
    assert collect_rows(summarize_queue(scan_queue_files(spark, str(tmp_path)))) == [
        (event_timestamp.date(), "X", 3, 1, 2, event_timestamp, event_timestamp)
    ]
    with pytest.raises(Exception, match="deep.jsonl: not_json_object"):
        parse_events_strict(scan_queue_files(spark, str(tmp_path))).collect()


def test_queue_export_matches_event_log(spark, data_dirs):
    sql = f"""
        WITH {SILVER}
        SELECT event_id, trip_id, event_type, event_timestamp,
               {json_object("payload")} IS NOT NULL AS has_payload,
               {json_object("payload")} AS payload
        FROM silver"""

    def check_export(data_dir):
        exported = event_queue_export(spark, data_dir).toArrow()
        expected = query_duckdb(data_dir, sql)
        assert_same_table(exported.drop("file_name"), expected, as_json=["payload"])
        trip_file_pairs = set(
            zip(exported["trip_id"].to_pylist(), exported["file_name"].to_pylist())
        )
        assert len(trip_file_pairs) == len(dict(trip_file_pairs))

    check_concurrently(data_dirs, check_export)


def test_export_is_idempotent_and_writes_whole_trips_within_per_file_limit(
    spark, tmp_path
):
    rows = [
        make_delivery(f"e{n}", "2024-03-10 02:30:00.000001", trip=f"t{n % 40}")
        for n in range(200)
    ]
    events_df = make_df(spark, schemas.EVENTS, rows).withColumn(
        "payload", F.lit('{"a":\r\n"é\\n"}')
    )
    for _ in range(2):
        export_queue(events_df, str(tmp_path), trips_per_file=5)

    exported_df = read_exported_queue(spark, str(tmp_path))
    trips_per_file = collect_rows(
        exported_df.groupBy("source_file").agg(F.count_distinct("trip_id"))
    )
    assert exported_df.count() == spark.read.text(str(tmp_path)).count() == 200
    assert (
        sum(n for _, n in trips_per_file) == 40
        and max(n for _, n in trips_per_file) <= 5
    )

    replayed_df = parse_events_strict(scan_queue_files(spark, str(tmp_path)))
    assert collect_rows(replayed_df.drop("payload")) == collect_rows(
        exported_df.drop("payload")
    )
    assert all(re.fullmatch(r"events_\d{5}\.jsonl", name) for name, _ in trips_per_file)

    text = max(
        Path(file.removeprefix("file:")).read_text()
        for file in exported_df.inputFiles()
    )
    record = json.loads(text.splitlines()[0])
    assert list(record) == ["event_id", "trip_id", "event_type", "timestamp", "payload"]
    assert (record["timestamp"], record["payload"]) == (
        "2024-03-10T02:30:00.000001",
        {"a": "é\n"},
    )


def test_export_isolates_hot_trip_and_does_not_overwrite_unrelated_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(queue, "HOT_TRIP_EVENTS", 50)
    rows = [make_delivery(f"e{n}", trip=f"t{min(n, 100)}") for n in range(200)]
    export_queue(make_df(spark, schemas.EVENTS, rows), str(tmp_path))
    grouped_by_file = read_exported_queue(spark, str(tmp_path)).groupBy("source_file")
    assert (["t100"], 100) in collect_rows(
        grouped_by_file.agg(F.collect_set("trip_id"), F.count("*")).drop("source_file")
    )

    (tmp_path / "thesis.txt").write_text("not the export's")
    with pytest.raises(FileExistsError):
        export_queue(make_df(spark, schemas.EVENTS, rows), str(tmp_path))
