"""A classifier for events arriving at least an hour late, based on borough, event type and hour."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.event_types import STARTED
from curblake.functions.times import HOUR, add_seconds
from curblake.operators.payloads import with_payload
from curblake.operators.skew import salted_left_join
from curblake.operators.zones import with_zone
from curblake.sources.scratch import materialize

LATE_THRESHOLD_SECONDS = HOUR

_FEATURES = ["borough", "event_type", "event_hour"]
_HASH_BUCKETS = 1 << 14


def build_lateness_examples(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Build features and the ``is_late`` label for timestamped events, using the pickup borough."""
    pickups = (
        with_payload(
            silver.filter(F.col("event_type") == STARTED), {"pickup_location_id": None}
        )
        .groupBy("trip_id")
        .agg(F.max("pickup_location_id").alias("locationid"))
    )
    boroughs = materialize(with_zone(pickups, zones, "locationid", borough="borough"))
    is_late = F.col("ingest_timestamp") >= add_seconds(
        "event_timestamp", LATE_THRESHOLD_SECONDS
    )
    return (
        salted_left_join(
            silver.dropna(subset="event_timestamp"), boroughs, "trip_id", "event_id"
        )
        .withColumns({"event_hour": F.hour("event_timestamp"), "is_late": is_late})
        .select("event_id", "event_timestamp", "is_late", *_FEATURES)
    )


def train_lateness_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None if there are no examples.

    Events are pre-aggregated by features and label, so the solver iterates over a few thousand
    weighted rows regardless of input size.
    """
    weighted_examples = materialize(
        examples.groupBy(
            *_FEATURES, F.col("is_late").cast("double").alias("label")
        ).count()
    )
    event_count = weighted_examples.agg(F.sum("count")).first()[0]
    if not event_count:
        return None
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    classifier = LogisticRegression(
        family="binomial",
        weightCol="count",
        standardization=False,
        regParam=1 / event_count,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, classifier]).fit(weighted_examples)


def score_lateness(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return each event's ``is_late`` label and ``late_probability`` (null without a model)."""
    probability = F.lit(None).cast("double")
    if model is not None:
        examples = model.transform(examples)
        probability = vector_to_array("probability")[1]
    return examples.select("event_id", "is_late", probability.alias("late_probability"))
