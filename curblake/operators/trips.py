"""Filter, sample and profile source trip records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.columns import join_null_safe
from curblake.functions.hashing import SAMPLE_SEED, hash_bucket, seeded_hash
from curblake.functions.numbers import finite_or_null
from curblake.functions.times import in_year
from curblake.operators.ordered import OrderedChunks
from curblake.operators.zones import with_zone
from curblake.sources.scratch import materialize

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Records that match on these columns describe the same trip.
TRIP_NATURAL_KEY = (
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "total_amount",
)

SOURCE_YEAR = 2024
SAMPLE_SIZE = 70_000


def filter_by_pickup_year(trips: DataFrame, year: int = SOURCE_YEAR) -> DataFrame:
    """Return trips picked up in ``year``. Monthly files include some records from other years."""
    return trips.filter(in_year(PICKUP, year))


def sample_per_source(
    trips: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly ``size`` trips per ``source_file`` (all if fewer), ranked by ``draw_rank``.

    Trips are ordered by a hash of their id, so a smaller sample is a prefix of a larger one. To
    avoid sorting an entire source, a first pass counts its hashes by bit length and finds the
    smallest cutoff that includes enough rows. Each additional bit doubles the count, so at most
    about twice ``size`` rows are ranked, regardless of the source's size.
    """
    hashed = trips.withColumn("_draw", seeded_hash(seed, "trip_id")).withColumn(
        "_bits", F.length(F.bin("_draw"))
    )
    bit_length_window = Window.partitionBy("source_file").orderBy("_bits")
    bit_limits = (
        hashed.groupBy("source_file", "_bits")
        .count()
        .withColumn("_shorter", F.sum("count").over(bit_length_window) - F.col("count"))
        .filter(F.col("_shorter") < size)
        .groupBy("source_file")
        .agg(F.max("_bits").alias("_limit"))
    )
    rank_window = Window.partitionBy("source_file").orderBy("_draw", "trip_id")
    return (
        hashed.join(materialize(bit_limits), "source_file")
        .filter(F.col("_bits") <= F.col("_limit"))
        .withColumn("draw_rank", F.row_number().over(rank_window).cast("long"))
        .filter(F.col("draw_rank") <= size)
        .select(*trips.columns, "draw_rank")
    )


def assign_drivers(
    trips: DataFrame, pool: DataFrame, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Assign drivers uniformly by trip id hash, adding ``pool_slot`` and the pool's columns."""
    numbered = OrderedChunks(pool, [], ["driver_id"]).numbered("pool_slot")
    driver_slots = numbered.withColumn("pool_slot", F.col("pool_slot") - 1)
    bucketed_trips = trips.withColumn(
        "pool_slot", hash_bucket(seed, "trip_id", pool.count())
    )
    return bucketed_trips.join(driver_slots, "pool_slot", "left")


def profile_sources(
    trips: DataFrame, zones: DataFrame, year: int = SOURCE_YEAR
) -> DataFrame:
    """Count records and failed quality checks per ``source_file``. A record may fail several."""

    def violates(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    issues = {
        "outside_year": violates(in_year(PICKUP, year)),
        "bad_duration": violates(F.col(DROPOFF) > F.col(PICKUP)),
        "missing_amount": finite_or_null("total_amount").isNull(),
        "negative_amount": finite_or_null("total_amount") < 0,
        "bad_distance": violates(finite_or_null("trip_distance") > 0),
        "unknown_zone": F.col("known_pickup").isNull()
        | F.col("known_dropoff").isNull(),
    }
    grouped = trips.groupBy("source_file", *TRIP_NATURAL_KEY).agg(
        F.count("*").alias("records")
    )
    grouped = with_zone(
        grouped, zones, "pulocationid", "left", known_pickup="locationid"
    )
    grouped = with_zone(
        grouped, zones, "dolocationid", "left", known_dropoff="locationid"
    )
    records = F.col("records")
    return grouped.groupBy("source_file").agg(
        F.sum(records).alias("record_count"),
        *(
            F.sum(F.when(issue, records).otherwise(0)).alias(name)
            for name, issue in issues.items()
        ),
        F.sum(records - 1).alias("repeated_records"),
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return records that duplicate a trip under another id, across all source files.

    Duplicates inflate the manifest. The lowest id per natural key is the ``original_trip_id``.
    Records without a pickup time are excluded because they cannot be matched reliably.
    """
    with_pickup = trips.dropna(subset=PICKUP)
    key_counts = with_pickup.groupBy(*TRIP_NATURAL_KEY).agg(
        F.min("trip_id").alias("original_trip_id"), F.count("*").alias("booking_count")
    )
    duplicate_keys = materialize(key_counts.filter(F.col("booking_count") > 1))
    return (
        join_null_safe(with_pickup, duplicate_keys, TRIP_NATURAL_KEY, "inner")
        .filter(F.col("trip_id") != F.col("original_trip_id"))
        .select(
            "trip_id",
            "original_trip_id",
            "booking_count",
            "source_file",
            "total_amount",
        )
    )
