"""Graph analytics with zones as nodes and the trips between them as edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.times import HOUR, whole_seconds_between
from curblake.operators.graphs import connected_components, page_rank, shortest_paths
from curblake.operators.trips import DROPOFF, PICKUP
from curblake.operators.zones import with_zone
from curblake.sources.scratch import materialize

MAX_TRIP_SECONDS = 3 * HOUR


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's outbound and inbound trip counts and PageRank (long-run vehicle share)."""
    edges = materialize(_trip_counts(trips, zones))
    ranked = page_rank(_zone_nodes(zones), edges)
    for endpoint, count_col in (("source", "trips_out"), ("target", "trips_in")):
        totals = edges.groupBy(F.col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = ranked.join(totals, "node", "left").fillna({count_col: 0})
    return ranked.select(
        F.col("node").alias("locationid"), "trips_out", "trips_in", "score"
    )


def find_catchments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find dispatch areas: connected components of zones linked to their top destinations."""
    weight_desc_target_asc = F.struct(-F.col("weight"), "target")
    top_edges = materialize(
        _trip_counts(trips, zones)
        .groupBy("source")
        .agg(F.min_by("target", weight_desc_target_asc).alias("target"))
    )
    return (
        connected_components(_zone_nodes(zones), top_edges)
        .join(top_edges.withColumnRenamed("source", "node"), "node", "left")
        .select(
            F.col("node").alias("locationid"),
            F.col("target").alias("main_destination"),
            F.col("component").alias("catchment_id"),
            F.col("component_size").alias("catchment_size"),
        )
    )


def compute_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the shortest-path and direct travel times between zones."""
    edges = materialize(_median_durations(trips, zones))
    direct_times = edges.withColumnRenamed("length", "direct_seconds")
    return (
        shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .select(
            F.col("source").alias("from_location_id"),
            F.col("target").alias("to_location_id"),
            F.col("length").alias("best_seconds"),
            "link_count",
            "direct_seconds",
        )
    )


def _zone_nodes(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("locationid").alias("node"))


def _trip_counts(
    trips: DataFrame, zones: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Count trips as ``weight`` for each (``source``, ``target``) pair of distinct known zones."""
    counts = (
        trips.withColumnsRenamed({"pulocationid": "source", "dolocationid": "target"})
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target", *extra_group_cols)
        .agg(F.count("*").alias("weight"))
    )
    return with_zone(with_zone(counts, zones, "source"), zones, "target")


def _median_durations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the lower median trip duration per zone pair, in whole seconds.

    Uses a histogram of at most 10,800 rows per pair.
    """
    durations_df = trips.withColumn("seconds", whole_seconds_between(PICKUP, DROPOFF))
    valid_df = durations_df.filter(F.col("seconds").between(1, MAX_TRIP_SECONDS))
    window = Window.partitionBy("source", "target")
    reaches_median = F.sum("weight").over(window.orderBy("seconds")) * 2 >= F.sum(
        "weight"
    ).over(window)
    return (
        _trip_counts(valid_df, zones, "seconds")
        .withColumn("candidate", F.when(reaches_median, F.col("seconds")))
        .groupBy("source", "target")
        .agg(F.min("candidate").alias("length"))
    )
