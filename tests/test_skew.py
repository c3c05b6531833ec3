"""Tests for skewed joins, where most rows share one join key."""

import pytest
from pyspark.sql import functions as F

from curblake.event_types import COMPLETED, PAID
from curblake.functions.times import timestamp_ntz_literal
from curblake.operators.alerts import unpaid_completions
from curblake.operators.sketches import (
    flag_possible_duplicates,
    build_event_id_bloom_filter,
)
from curblake.operators.skew import salted_left_join
from curblake.sources.scratch import materialize
from tests.support import get_physical_plan, collect_rows


def test_salted_join_matches_plain_join_and_distributes_hot_key(without_broadcasts):
    session = without_broadcasts
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    join_key = (
        F.when(F.col("id") < 6_000, 0)
        .when(F.col("id") < 8_990, F.col("id"))
        .alias("key")
    )
    skewed_df = session.range(9_000).select("id", join_key)
    lookup_df = session.range(0, 9_000, 2).select(F.col("id").alias("key"), F.hex("id"))
    joined_df = salted_left_join(skewed_df, lookup_df, "key", "id")
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            n
            for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 1_500
    )


def screen_against_itself(events):
    return flag_possible_duplicates(
        events, materialize(build_event_id_bloom_filter(events))
    )


@pytest.mark.parametrize("job", [unpaid_completions, screen_against_itself])
def test_adaptive_execution_splits_skewed_join_partitions(without_broadcasts, job):
    session = without_broadcasts
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_key = F.hex(F.greatest("id", F.lit(39_990)))
    events_df = session.range(0, 40_000, 1, 8).select(
        skewed_key.alias("event_id"),
        skewed_key.alias("trip_id"),
        F.when(F.col("id") % 2 == 0, COMPLETED).otherwise(PAID).alias("event_type"),
        timestamp_ntz_literal("2024-01-16").alias("event_timestamp"),
    )
    result_df = job(materialize(events_df))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
