"""Generators for small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted payloads and queue lines. Values are
sampled from short lists, so ties, duplicates and boundary values occur frequently.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curblake.event_types import MILESTONES, PING
from curblake.sources.inputs import INPUT_SCHEMAS

# Midnight boundaries and New York's spring-forward DST gap.
BASE_TIMESTAMPS = [
    datetime(2024, 1, 16),
    datetime(2024, 2, 10),
    datetime(2024, 3, 10, 2),
]
OFFSETS = [
    -7_200,
    -600,
    -150,
    -10,
    -5,
    -1e-6,
    0,
    0.5,
    60,
    60.5,
    150,
    300.000001,
    600,
    1_800,
    7_200,
]
DELAYS = [
    -90_000,
    0,
    0,
    1,
    20,
    3_599,
    3_600,
    7 * 3_600,
    48 * 3_600,
    49 * 3_600,
    49 * 3_600 + 1e-6,
]
EVENT_TYPES = [
    *MILESTONES,
    *MILESTONES,
    *[PING] * 6,
    "TRIP_CANCELLED",
    "trip_completed",
    f"{PING} ",
]
FILE_NAMES = ["a.parquet", "B.parquet", "é.parquet"]

INVALID_VALUES = ["null", '"abc"', '""', '"NaN"', "true", "[1]", '"12,50"', '{"a": 1}']
LOCATIONS = [
    "1",
    "1",
    "2",
    "3",
    '"4"',
    "5",
    "6",
    "9",
    '"10"',
    "-1",
    "2.0",
    "99999999999999999999",
]
PAYLOAD_VALUES = {
    "pickup_location_id": LOCATIONS,
    "dropoff_location_id": LOCATIONS,
    "driver_id": ['"d1"', '"d1"', '"d2"', '"D2"', '"d\\u00e9"', '"dé"', "7"],
    "lat": ["33.5", "33.501", '"33.503"', "0", "-33.5", "90", "91"],
    "lon": ["-42.7", "-42.702", "0.0", "180", "-180", "-181"],
    "trip_distance": ["1.25", '"9"', "10", "0", "1e2"],
    "total_amount": ["20", '"10.10"', "-7.5", "1.005", "-0.125", "2.5E1", '"1e999"'],
}
ZONES = [
    (1, "North", "Docks", "Core"),
    (2, "North", "Docks", ""),
    (3, "north", "docks ", None),
    (4, None, None, "NA"),
    (5, "NA", 'The "Old", Mill\\', "null"),
    (6, "Élm", " Two\nlines", "Outer"),
    (7, "Quiet", "", "Outer"),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables as Parquet files; any table missing from ``tables`` is empty."""
    for name, schema in INPUT_SCHEMAS.items():
        fields = list(to_arrow_schema(schema))
        if name == "bronze_events":
            fields = [field for field in fields if field.name != "line_id"]
        arrow_schema = pa.schema(fields)
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables. As in real data, keys are unique apart from exact duplicates."""
    rng = random.Random(seed)
    bronze = _random_deliveries(rng, 900)
    return {
        "bronze_events": [
            (*row, row[-1].date(), f"events_{row[-1].second % 3}.jsonl")
            for row in bronze
        ],
        "queue_lines": [_random_queue_line(rng, index, bronze) for index in range(300)],
        "trip_records": [_random_trip(rng, index) for index in range(10, 130)],
        "silver_fragments": [
            (*row, rng.choice(BASE_TIMESTAMPS).date(), rng.choice(FILE_NAMES))
            for row in _random_deliveries(rng, 300)
        ],
        "lake_files": _random_file_listing(rng),
        "zone_lookup": ZONES,
        "driver_pool": [("d1", "Blue"), ("d2", None), ("dé", "Red"), ("Z", "Red")],
    }


def _time(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSETS))


def _random_payload(rng: random.Random) -> str | None:
    pairs = [
        f'"{key}":{rng.choice(["", " "])}{rng.choice(INVALID_VALUES if rng.random() < 0.06 else values)}'
        for key, values in PAYLOAD_VALUES.items()
        if rng.random() < 0.9
    ]
    payload = "{" + ", ".join(pairs) + "}"
    corrupted = [
        None,
        "",
        "{}",
        "null",
        payload[:-3],
        f"{payload} x",
        f"[{payload}]",
        payload.upper(),
    ]
    edge_cases = [
        f" {payload} ",
        '{"inner": {"total_amount": 5, "note": "\\"lat\\": 1"}, ' + payload[1:],
    ]
    return rng.choice(corrupted + edge_cases) if rng.random() < 0.15 else payload


def _random_event(rng: random.Random, num_ids: int) -> tuple:
    trip_id = "t0" if rng.random() < 0.33 else f"t{rng.randrange(60)}"
    event_time = None if rng.random() < 0.04 else _time(rng)
    ingest_time = (event_time or _time(rng)) + timedelta(seconds=rng.choice(DELAYS))
    return (
        f"e{rng.randrange(num_ids)}",
        trip_id,
        rng.choice(EVENT_TYPES),
        event_time,
        _random_payload(rng),
        ingest_time,
    )


def _random_deliveries(rng: random.Random, count: int) -> list[tuple]:
    """Generate deliveries, including retries that may differ in every field but the event ID."""
    events = [_random_event(rng, count) for _ in range(count)]
    for trip_index in range(60, 75):
        event_times = sorted(_time(rng) for _ in MILESTONES)
        event_times[2] = rng.choice(
            [event_times[2], event_times[2], None, event_times[0]]
        )
        events += [
            (
                f"m{trip_index}{milestone}",
                f"t{trip_index}",
                milestone,
                event_time,
                _random_payload(rng),
                event_times[-1],
            )
            for milestone, event_time in zip(MILESTONES, event_times)
        ]
    unique_deliveries = list({(row[0], row[-1]): row for row in events}.values())
    return unique_deliveries + rng.choices(unique_deliveries, k=count // 10)


def _random_queue_line(rng: random.Random, line_id: int, bronze: list[tuple]) -> tuple:
    event_id, trip_id, event_type, event_time, payload, ingest_time = _random_event(
        rng, 1_200
    )
    if rng.random() < 0.2:
        event_id, *_, ingest_time = rng.choice(bronze[:20])
    fields = {
        "event_id": event_id,
        "trip_id": rng.choice([trip_id, trip_id, trip_id, "t100"]),
        "event_type": event_type,
        "timestamp": event_time and event_time.isoformat(),
    }
    if rng.random() < 0.12:
        fields[rng.choice(list(fields))] = rng.choice(
            [None, "", 7, True, {"a": 1}, "7"]
        )
    if rng.random() < 0.08:
        fields["timestamp"] = rng.choice(
            [
                "2024-02-30T00:00:00",
                "2024-01-16 00:00:00",
                "2024-01-16T00:00:00Z",
                "2024-01-16",
            ]
            + [
                "2024-01-16T24:00:00",
                "2024-01-16T00:00:00.1234567",
                "2024-01-16T00:00:00.1",
            ]
        )
    if rng.random() < 0.08:
        payload = json.dumps(rng.choice([payload, "{}", 5, "text"]))
    line = json.dumps(fields)[:-1] + (
        "}" if payload is None else f', "payload": {payload}}}'
    )
    if rng.random() < 0.1:
        line = rng.choice(
            ["", " ", "null", line[:30], f"[{line}]", f" {line}\t", line + line]
        )
    return line_id, f"events_{line_id % 4}.jsonl", ingest_time, line


def _random_trip(rng: random.Random, trip_index: int) -> tuple:
    pickup = rng.choice([*(_time(rng) for _ in range(20)), None, datetime(2025, 1, 1)])
    duration = rng.choice(
        [-5, 0, 0.5, 1, 1.5, 60, 60.5, 61, 150, 600, 7_200, 10_800.5, 90_000]
    )
    dropoff = (
        None
        if rng.random() < 0.05
        else (pickup or _time(rng)) + timedelta(seconds=duration)
    )
    distance = rng.choice([None, math.nan, 0.0, 1.25, 1.25, 3.0, 9.0, 500.0])
    amount = rng.choice(
        [None, math.inf, -math.inf, math.nan, -7.5, 1.005, 10.1, 20.0, 20.0, 20.0]
    )
    pickup_zone, dropoff_zone = (
        rng.choice([None, 1, 1, 2, 3, 4, 5, 6, 9]) for _ in range(2)
    )
    passengers = rng.choice([None, 1, 2])
    payment_type = rng.choice([None, 1, 2])
    source_file = rng.choice(
        ["trips_2024-01.parquet", "trips_2024-02.parquet", "trips [3].parquet"]
    )
    trip_fields = (
        pickup,
        dropoff,
        passengers,
        distance,
        pickup_zone,
        dropoff_zone,
        payment_type,
    )
    return f"t{trip_index}", *trip_fields, 5.0, amount, source_file


def _random_file_listing(rng: random.Random) -> list[tuple]:
    folders = [
        "event_date=2024-01-17",
        "event_date=2024-02-30",
        "event_date=2024-1-7",
        "misc",
    ]
    folders += ["event_date=2024-01-18/deeper", "x/event_date=2024-01-17"]
    names = [
        "data_0.parquet",
        "ingest_2024-01-18_a_b.parquet",
        "ingest_2024-01-19_c.parquet",
    ]
    names += ["ingest_2024-13-01_a.parquet", "a.PARQUET", "a.parquet.crc"]
    paths = [f"silver/{folder}/{name}" for folder in folders for name in names]
    paths += [
        "bronze/ingest_date=2024-01-18/a_b.parquet",
        "silver/ingest_2024-01-18_a_b.parquet",
    ]
    paths += [
        "silver_tmp/event_date=2024-01-16/a.parquet",
        "queue/a.jsonl",
        "loose.parquet",
    ]
    sizes = [0, 1_048_575, 1_048_576, 65_536, 134_217_728, 134_217_729]
    return [(path, rng.choice(sizes), _time(rng)) for path in paths]
