"""Compare the chunked scans with plain Python on data skewed toward one group."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from curblake.operators.ordered import OrderedChunks, exact_percentiles
from tests.support import make_df, collect_rows

RNG = random.Random(5)
ROWS = [
    (
        RNG.choice(["hot"] * 12 + [None] * 4 + [f"cold{n % 97}"] * 3),
        n,
        RNG.randrange(-50, 50),
    )
    for n in range(3_000)
]


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return make_df(session, "g string, n long, x long", ROWS)


def groups():
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row))
    return [
        (key, [row[2] for row in group])
        for key, group in groupby(sorted_rows, lambda row: row[0])
    ]


@pytest.mark.parametrize(
    ("scan", "expected"),
    [
        (OrderedChunks.running_sum, accumulate),
        (OrderedChunks.running_max, lambda values: accumulate(values, max)),
        (OrderedChunks.with_previous, lambda values: [None, *values[:-1]]),
    ],
)
def test_scans_carry_values_across_chunk_boundaries(rows, scan, expected):
    actual = collect_rows(
        scan(OrderedChunks(rows, ["g"], ["n"]), "x", "result"), "g", "n", "result"
    )
    assert [row[2] for row in actual] == [
        x for _, values in groups() for x in expected(values)
    ]


def test_with_previous_carries_value_across_all_null_chunks(rows):
    sparse = rows.select("n", F.when(F.col("n").isin(5, 2_000), F.col("n")).alias("x"))
    actual = OrderedChunks(sparse, [], ["n"]).with_previous("x", "previous")
    expected = [None] * 6 + [5] * 1_995 + [2_000] * 999
    assert [row[1] for row in collect_rows(actual, "n", "previous")] == expected


def test_row_numbers_start_at_one_per_group(rows):
    numbered = collect_rows(
        OrderedChunks(rows, ["g"], ["n"]).numbered("position"), "g", "n", "position"
    )
    assert [row[2] for row in numbered] == [
        n + 1 for _, values in groups() for n in range(len(values))
    ]


def test_global_row_numbering_avoids_single_partition(rows):
    numbered = OrderedChunks(rows, [], ["n"]).numbered("position")
    assert collect_rows(numbered, "n", "position") == [
        (n, n + 1) for n in range(len(ROWS))
    ]
    partition_stats = numbered.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("position")
    )
    assert max(row[1] for row in partition_stats.collect()) < len(ROWS) / 8


def test_exact_percentiles_use_nearest_rank(rows):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}

    def compute_percentiles(values):
        return [
            sorted(values)[math.ceil(len(values) * p / 100) - 1]
            for p in percentiles.values()
        ]

    expected = [
        (key, len(values), *compute_percentiles(values)) for key, values in groups()
    ]
    assert collect_rows(exact_percentiles(rows, ["g"], "x", percentiles)) == expected
