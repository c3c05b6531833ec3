"""Approximate aggregations that use small, mergeable sketches to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.times import seconds_between
from curblake.operators.fleet import assignments
from curblake.operators.membership import build_bloom_filter, with_bloom_membership
from curblake.operators.skew import find_frequent_keys

# A HyperLogLog sketch of 2**14 registers takes 16 KiB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

DELAY_PERCENTILES = (50, 95, 99)
_QUANTILE_ACCURACY = 10_000

HEAVY_HITTER_SHARE = 0.005

DRIVER_SKETCHES = schemas.schema(
    event_date=schemas.DATE, assignment_rows=schemas.LONG, drivers=schemas.BINARY
)


def estimate_daily_volumes(bronze: DataFrame) -> DataFrame:
    """Count deliveries exactly and estimate distinct events and trips per ingest date."""
    return bronze.groupBy("ingest_date").agg(
        F.count("*").alias("delivery_count"),
        _estimate_distinct("event_id").alias("approx_events"),
        _estimate_distinct("trip_id").alias("approx_trips"),
    )


def sketch_daily_drivers(bronze: DataFrame) -> DataFrame:
    """Count assignment rows and build a HyperLogLog sketch of driver IDs per event date.

    Duplicate deliveries do not affect the sketch.
    """
    return (
        assignments(bronze)
        .groupBy(F.col("event_timestamp").cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("assignment_rows"),
            F.hll_sketch_agg("driver_id", _HLL_LG_CONFIG_K).alias("drivers"),
        )
    )


def estimate_active_drivers(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct drivers per day and over a trailing window, using only daily sketches."""
    window_end = F.explode(
        F.sequence("event_date", F.date_add("event_date", window_days - 1))
    )
    rolling = (
        sketches.select(window_end.alias("event_date"), "drivers")
        .groupBy("event_date")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias(
                "approx_weekly_drivers"
            )
        )
    )
    daily = F.hll_sketch_estimate("drivers").alias("approx_daily_drivers")
    return sketches.select("event_date", "assignment_rows", daily).join(
        rolling, "event_date"
    )


def estimate_delay_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate median and tail ingestion delay per event type, with at most 0.01% rank error."""
    delay = seconds_between("event_timestamp", "ingest_timestamp")
    quantiles = {f"p{percent}_seconds": percent / 100 for percent in DELAY_PERCENTILES}
    return (
        silver.filter(F.col("event_timestamp").isNotNull())
        .groupBy("event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.percentile_approx(delay, [*quantiles.values()], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns({name: F.col("quantiles")[i] for i, name in enumerate(quantiles)})
        .drop("quantiles")
    )


def find_heavy_hitter_trips(
    bronze: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the trips that account for at least ``min_share`` of all rows.

    A frequent-items sketch with ``2 / min_share`` counters finds every such trip, plus some false
    positives. A second pass counts only those candidates, so the table is never shuffled by trip.
    """
    candidate_ids = find_frequent_keys(bronze, "trip_id", min_share / 2)
    total_rows = bronze.count()
    return (
        bronze.filter(F.col("trip_id").isin(candidate_ids))
        .groupBy("trip_id")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
        .filter(F.try_divide("approx_rows", "total_rows") >= min_share)
    )


def build_event_id_bloom_filter(events: DataFrame) -> DataFrame:
    """Build a Bloom filter of event IDs, using about two bytes per distinct ID."""
    estimate, num_rows = events.agg(
        F.approx_count_distinct("event_id", 0.02), F.count("*")
    ).first()
    return build_bloom_filter(events, "event_id", min(estimate, num_rows))


def flag_possible_duplicates(events: DataFrame, bloom_df: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, true for every event ID in the Bloom filter and rare false positives."""
    return with_bloom_membership(events, "event_id", bloom_df, "maybe_seen")


def _estimate_distinct(col_name: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_name, _HLL_LG_CONFIG_K))
