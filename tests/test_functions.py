import hashlib
import json
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curblake.functions import documents, times
from curblake.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from curblake.functions.hashing import hash_bucket, seeded_hash
from curblake.functions.numbers import round_to_cents, money_sum, rounded_ratio
from tests.support import at, damaged, make_df, parse_strict_json_object


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_seeded_hash_matches_md5_prefix(spark):
    keys = ["", "trip-1", "Ölvane 信号"]
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:15], 16) for key in keys
    ]
    assert evaluate(spark, "key string", zip(keys), seeded_hash(42, "key")) == expected
    assert evaluate(spark, "key string", [("a",)], hash_bucket(42, "key", 0)) == [None]


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (times.hour_boundaries_between, [1, 0, 1, -1, None]),
        (times.seconds_between, [20.0, 3599.999999, 2400.0, -0.5, None]),
        (times.whole_seconds_between, [20, 3599, 2400, 0, None]),
        (times.rounded_seconds_between, [20, 3600, 2400, 0, None]),
    ],
)
def test_time_differences_ignore_session_time_zone(spark, measure, expected):
    pairs = [
        ("2024-01-16 10:59:50", "2024-01-16 11:00:10"),
        ("2024-01-16 10:00:00", "2024-01-16 10:59:59.999999"),
        ("2024-03-10 02:30:00", "2024-03-10 03:10:00"),
        ("2024-01-17 00:00:00", "2024-01-16 23:59:59.5"),
        (None, "2024-01-16 10:00:00"),
    ]
    rows = [(at(start), at(end)) for start, end in pairs]
    assert (
        evaluate(spark, "a timestamp_ntz, b timestamp_ntz", rows, measure("a", "b"))
        == expected
    )


def test_floor_time_handles_dst_gap_and_pre_epoch_timestamps(spark):
    rows = [(at("2024-03-10 02:44:59.9"),), (at("1969-12-31 23:59:59.5"),)]
    floored = evaluate(spark, "t timestamp_ntz", rows, times.floor_time("t", 900))
    assert floored == [at("2024-03-10 02:30"), at("1969-12-31 23:45")]


def test_parse_iso_time_accepts_only_valid_timestamps(spark):
    valid = [
        "2024-03-10T02:30:00",
        "2024-02-29T23:59:59.000001",
        "2024-01-01T00:00:00.5",
    ]
    invalid = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00\n",
        "2024-01-01T00:00:00.",
        "",
        None,
    ]
    invalid += [
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00.1234567",
        "0000-01-01T00:00:00",
    ]
    parsed = evaluate(
        spark, "t string", zip(valid + invalid), times.parse_iso_time(F.col("t"))
    )
    assert parsed == [*map(at, valid), *[None] * len(invalid)]


def test_round_to_cents_rounds_half_away_from_zero(spark):
    amounts = [1.005, -0.125, 2.675, math.nan, math.inf, 1e300, None]
    expected = [
        Decimal("1.01"),
        Decimal("-0.13"),
        Decimal("2.68"),
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, "x double", zip(amounts), round_to_cents("x")) == expected


def test_money_sum_is_exact_under_any_partitioning(spark):
    cents = random.Random(1).choices(range(-5_000, 50_000), k=5_000)
    amounts = make_df(spark, "x double", [(value / 100,) for value in cents])
    totals = {amounts.repartition(n).agg(money_sum("x")).first()[0] for n in (1, 7)}
    assert totals == {sum(cents) / 100}


def test_money_sum_does_not_round(spark):
    assert evaluate(spark, "x double", [(0.001,), (0.003,)], money_sum("x")) == [0.004]
    assert evaluate(spark, "x double", [(1e308,), (None,)], money_sum("x")) == [1e308]
    assert evaluate(spark, "x double", [(None,)], money_sum("x")) == [None]


def test_rounded_ratio_rounds_half_up(spark):
    rows = [(201, 200), (1, 3), (2**62, 2**61), (1, 0)]
    ratio = rounded_ratio(F.col("a"), F.col("b"), 2)
    assert evaluate(spark, "a long, b long", rows, ratio) == [1.01, 0.33, 2.0, None]


def test_great_circle_handles_antimeridian_and_antipodal_points(spark):
    rows = [(0.0, 179.5, 0.0, -179.5), (10.0, 20.0, -10.0, -160.0)]
    distance = great_circle_miles(*map(F.col, "abcd"))
    miles = evaluate(spark, "a double, b double, c double, d double", rows, distance)
    half_circumference = EARTH_RADIUS_MILES * math.pi
    assert miles == pytest.approx([half_circumference / 180, half_circumference])


def test_members_matches_strict_parser_on_corrupted_json(spark):
    # Synthetic JSON documents that are randomly corrupted below.
    seeds = [
        '{"a": 1.5, "b": "x-1"}',
        '{"b":"a","a":-7,"a":"8"}',
        '{"c": {"a": 2, "b": [1, {"a": 3}]}, "a": "q\\"}", "b": null}',
        "{}",
    ]
    texts = seeds + [
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1},{"a": 2}]',
        '{"a": 1}]',
        "null",
        "[{}]",
    ]
    texts += ['{"a": 1},{"_end_of_document": ""}]}', *damaged(seeds, 4_000)]

    actual = evaluate(
        spark, "d string", zip(texts), documents.members(F.col("d"), ["a", "b"])
    )
    for text, members in zip(texts, actual):
        expected = parse_strict_json_object(text)
        assert (members is None) == (expected is None), text
        if members is not None:
            values = [member and json.loads(member) for member in members]
            assert values == [expected.get("a"), expected.get("b")], text


def test_members_parses_large_documents_completely(spark):
    many_keys = json.dumps({**{f"k{n}": n for n in range(100_000)}, "a": 7})
    long_value = json.dumps({"log": 'say "a": 1\n' * 100_000, "a": 7})
    member = documents.members(F.col("d"), ["a"])["a"]
    assert evaluate(
        spark, "d string", [(many_keys,), (long_value,), (many_keys[:-1],)], member
    ) == ["7", "7", None]


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            documents.as_integer,
            {"7": 7, '"-7"': -7, "9223372036854775807": 2**63 - 1},
            ["7.0", "7e0", '"7.0"', '" 7"', "9223372036854775808", "true", "[7]", '""'],
        ),
        (
            documents.as_number,
            {"7": 7.0, '"-1.5"': -1.5, "1E2": 100.0, '"2e-1"': 0.2, '"\\u0031"': 1.0},
            [
                '"NaN"',
                '"Infinity"',
                "1e999",
                '"1f"',
                '"0x10"',
                '"12,50"',
                "true",
                "{}",
                "null",
            ],
        ),
        (
            documents.as_string,
            {
                '"d1"': "d1",
                '"7"': "7",
                '"\\u00e9\\""': 'é"',
                '" "': " ",
                '"null"': "null",
            },
            ['""', "7", "true", '["d1"]', "null"],
        ),
    ],
)
def test_typed_readers_return_null_for_incompatible_values(
    spark, reader, readable, unreadable
):
    rows = [(f'{{"a": {value}}}',) for value in [*readable, *unreadable]]
    values = evaluate(
        spark, "d string", rows, reader(documents.members(F.col("d"), ["a"])["a"])
    )
    assert values == [*readable.values(), *[None] * len(unreadable)]
