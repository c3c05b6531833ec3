"""Zone clustering by hourly demand profile, to distinguish commuter, office and nightlife areas."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.hashing import SAMPLE_SEED
from curblake.operators.trips import PICKUP
from curblake.operators.zones import with_zone
from curblake.sources.scratch import materialize

NUM_CLUSTERS = 4
MIN_TRIPS = 5

_HOURS = range(24)
_MAX_FIT_ATTEMPTS = 20
# Convergence tolerance: smaller centroid shifts are floating-point noise from summation order.
_EPSILON = 1e-12


def build_demand_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int
) -> DataFrame:
    """Return the 24 hourly pickup shares and peak hour of known zones with ``min_trips`` or more."""
    hour, hourly = F.hour(PICKUP), F.col("hourly")
    counts = trips.groupBy(F.col("pulocationid").alias("locationid")).agg(
        F.count(hour).alias("trip_count"),
        F.array(*(F.count_if(hour == n) for n in _HOURS)).alias("hourly"),
    )
    return with_zone(
        counts.filter(F.col("trip_count") >= min_trips), zones, "locationid"
    ).select(
        "locationid",
        "trip_count",
        (F.array_position(hourly, F.array_max(hourly)) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform(hourly, lambda count: count / F.col("trip_count")).alias("profile"),
    )


def cluster_zones(
    trips: DataFrame,
    zones: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    min_trips: int = MIN_TRIPS,
) -> DataFrame:
    """Cluster zones by demand profile, running k-means to convergence.

    Clusters are numbered in order of their minimum ``locationid``. Each row includes the zone's
    distance to its centroid.
    """
    profiles = materialize(build_demand_profiles(trips, zones, min_trips))
    features = array_to_vector("profile")
    distinct_profiles = materialize(
        profiles.groupBy("profile").count().orderBy("profile")
    )
    num_clusters = min(num_clusters, distinct_profiles.count())
    if num_clusters > 1:
        model = _fit_kmeans(
            distinct_profiles.withColumn("features", features), num_clusters
        )
        centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
        assignments = model.transform(profiles.withColumn("features", features))
        centroid = F.get(centroids, "prediction")
    else:
        assignments, centroid = profiles.withColumn("prediction", F.lit(0)), F.col(
            "profile"
        )

    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    cluster_ids = (
        assignments.groupBy("prediction")
        .agg(F.min("locationid").alias("lowest"))
        .withColumn("cluster_id", F.row_number().over(Window.orderBy("lowest")) - 1)
    )
    return assignments.join(cluster_ids, "prediction").select(
        "locationid",
        "trip_count",
        "peak_hour",
        "cluster_id",
        distance.alias("centre_distance"),
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new initialization if any cluster is empty."""
    for seed in range(SAMPLE_SEED, SAMPLE_SEED + _MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="count", tol=_EPSILON, maxIter=10_000
        )
        model = kmeans.setInitMode(
            "k-means||" if seed == SAMPLE_SEED else "random"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"No start out of {_MAX_FIT_ATTEMPTS} led to {num_clusters} non-empty clusters."
    )
