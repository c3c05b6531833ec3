"""Fault injection for testing the lake against late, duplicate and out-of-order events.

All randomness comes from hashing the event id, so simulations are exactly reproducible.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.functions.hashing import SAMPLE_SEED, REPLAY_SEED, hash_bucket
from curblake.functions.times import (
    MICROS_PER_SECOND,
    to_calendar_date,
    add_microseconds,
)
from curblake.operators.ordered import OrderedChunks


class DelayTier(NamedTuple):
    """A delay of ``base_seconds + seconds_per_roll * roll`` for random draws under ``below``."""

    below: float
    base_seconds: int
    seconds_per_roll: int


# 95% of events arrive within a minute, 4% nearly six hours late and 1% nearly two days late.
DELAY_TIERS = (
    DelayTier(0.95, 0, 60),
    DelayTier(0.99, 3_600, 18_000),
    DelayTier(1.00, 43_200, 129_600),
)
RANDOM_DRAW_BUCKETS = 100_000
DUPLICATE_ONE_IN = 100


def simulate_arrival_delays(
    events: DataFrame, tiers: Sequence[DelayTier] = DELAY_TIERS, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Add ``roll``, ``delay_seconds`` and the delayed ``stamped_timestamp`` and ``stamped_date``.

    ``roll`` is a draw in [0, 1), not rescaled within its tier. Delays are exact to the microsecond.
    """
    bucket = F.col("_step")
    delay_micros = F.col("_micros")
    delays = [
        F.when(
            bucket < round(tier.below * RANDOM_DRAW_BUCKETS),
            bucket * (tier.seconds_per_roll * MICROS_PER_SECOND // RANDOM_DRAW_BUCKETS)
            + tier.base_seconds * MICROS_PER_SECOND,
        )
        for tier in tiers
    ]
    arrival_time = add_microseconds("event_timestamp", delay_micros)
    return (
        events.withColumn("_step", hash_bucket(seed, "event_id", RANDOM_DRAW_BUCKETS))
        .withColumn("_micros", F.coalesce(*delays))
        .withColumns(
            {
                "roll": bucket / RANDOM_DRAW_BUCKETS,
                "delay_seconds": delay_micros / MICROS_PER_SECOND,
                "stamped_timestamp": arrival_time,
                "stamped_date": to_calendar_date(arrival_time),
            }
        )
        .drop("_step", "_micros")
    )


def inject_duplicates(
    events: DataFrame, one_in: int = DUPLICATE_ONE_IN, seed: int = REPLAY_SEED
) -> DataFrame:
    """Duplicate one in ``one_in`` events in one pass; ``copy_number`` is 1 for copies, else 0."""
    extra_copies = (hash_bucket(seed, "event_id", one_in) == 0).cast("int")
    return events.withColumn(
        "copy_number", F.explode(F.sequence(F.lit(0), extra_copies))
    )


def random_sort_key(*key_cols: str, seed: int = SAMPLE_SEED) -> Column:
    """Return a pseudorandom sort key that is independent of event and arrival time."""
    return F.xxhash64(F.lit(seed), *key_cols)


def with_delivery_positions(
    deliveries: DataFrame, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Add ``delivery_position``, a pseudorandom ordering of replayed events per ingest date."""
    key_cols = ["event_id", "copy_number"]
    keyed = deliveries.withColumn("_key", random_sort_key(*key_cols, seed=seed))
    chunks = OrderedChunks(keyed, ["ingest_date"], ["_key", *key_cols])
    return chunks.numbered("delivery_position").drop("_key")


def inject_delivery_faults(events: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Convert events to bronze deliveries with tiered delays and injected duplicates.

    An event with a null timestamp cannot be delayed; it keeps its existing ingest time, if any.
    """
    fallback_cols = ["ingest_timestamp"] if "ingest_timestamp" in events.columns else []
    arrival_time = F.coalesce("stamped_timestamp", *fallback_cols)
    ingest_cols = {
        "ingest_timestamp": arrival_time,
        "ingest_date": to_calendar_date(arrival_time),
        "line_id": F.lit(None).cast("long"),
    }
    delayed = simulate_arrival_delays(events, seed=seed).withColumns(ingest_cols)
    return inject_duplicates(delayed).select(
        *dict.fromkeys([*events.columns, *ingest_cols])
    )
