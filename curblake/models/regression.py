"""Regression models for trip fare and duration.

Both are weighted ridge regressions on engineered features. They are solved with the normal
equations, so training needs a single pass over the trips and a fixed-size matrix.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.functions.numbers import finite_or_null
from curblake.functions.times import HOUR, MINUTE, to_calendar_date, seconds_between
from curblake.operators.trips import DROPOFF, PICKUP

MAX_DISTANCE_MILES = 100
MAX_DURATION_SECONDS = 3 * HOUR
MAX_TOTAL_AMOUNT = 1_000
CARD_PAYMENT = 1

_CATEGORY_BUCKETS = 1_024
# Regularization shrinks the coefficient of a category with this many trips by about half.
_PRIOR_TRIPS = 10
_DAILY_HARMONICS = 4


@dataclass(frozen=True)
class TripRegression:
    """A regression's row filter, target and features. Expressions are supplied as callables."""

    usable: Callable[[], Column]
    target: Callable[[], Column]
    numbers: Callable[[], dict[str, Column]]
    categories: tuple[str, ...] = ()

    def train(self, trips: DataFrame) -> PipelineModel | None:
        """Fit a model on the usable trips, or return None if there are none."""
        # Errors grow with trip distance, so downweight long trips.
        weight = 1 / (1 + F.col("trip_distance"))
        examples = self._labelled(trips).withColumns(
            {**self.numbers(), "weight": weight}
        )
        row_count, label_stddev = examples.agg(
            F.count("*"), F.stddev_pop("actual")
        ).first()
        if not row_count:
            return None
        stages, feature_cols = [], list(self.numbers())
        if self.categories:
            category_cols = list(self.categories)
            hasher = FeatureHasher(
                inputCols=category_cols,
                categoricalCols=category_cols,
                outputCol="categories",
            )
            stages.append(hasher.setNumFeatures(_CATEGORY_BUCKETS))
            feature_cols.append("categories")
        regression = LinearRegression(
            labelCol="actual",
            weightCol="weight",
            solver="normal",
            standardization=False,
            regParam=_PRIOR_TRIPS * label_stddev / row_count,
        )
        assembler = VectorAssembler(
            inputCols=feature_cols, outputCol="features", handleInvalid="keep"
        )
        return Pipeline(stages=[*stages, assembler, regression]).fit(examples)

    def predict(self, model: PipelineModel | None, trips: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, null if the model or a required feature is missing.

        The input does not need labels.
        """
        if model is None:
            return trips.withColumn("predicted", F.lit(None).cast("double"))
        estimate = finite_or_null("prediction")
        predicted = F.when(estimate < 0, 0.0).otherwise(estimate).alias("predicted")
        return model.transform(trips.withColumns(self.numbers())).select(
            *trips.columns, predicted
        )

    def score(self, model: PipelineModel | None, trips: DataFrame) -> DataFrame:
        """Return the ``actual`` and ``predicted`` values for each usable trip."""
        return self.predict(model, self._labelled(trips)).select(
            "trip_id", "actual", "predicted"
        )

    def _labelled(self, trips: DataFrame) -> DataFrame:
        return trips.filter(self.usable()).withColumn("actual", self.target())


def _duration_seconds() -> Column:
    return seconds_between(PICKUP, DROPOFF)


def _is_positive_within_limit(value: Column, limit: int) -> Column:
    return (value > 0) & (value <= limit)


def _is_plausible_trip() -> Column:
    is_valid_distance = _is_positive_within_limit(
        F.col("trip_distance"), MAX_DISTANCE_MILES
    )
    return is_valid_distance & _is_positive_within_limit(
        _duration_seconds(), MAX_DURATION_SECONDS
    )


def _is_plausible_fare() -> Column:
    return _is_plausible_trip() & _is_positive_within_limit(
        F.col("total_amount"), MAX_TOTAL_AMOUNT
    )


def _fare_features() -> dict[str, Column]:
    """Build distance, duration and card payment features, with interaction terms.

    Fares are metered on miles and minutes. Tips scale with both but are recorded only for cards.
    """
    miles = F.col("trip_distance")
    minutes = _duration_seconds() / MINUTE
    paid_by_card = F.coalesce(
        (F.col("payment_type") == CARD_PAYMENT).cast("double"), F.lit(0.5)
    )
    return {
        "miles": miles,
        "minutes": minutes,
        "by_card": paid_by_card,
        "card_miles": paid_by_card * miles,
        "card_minutes": paid_by_card * minutes,
    }


def _duration_features() -> dict[str, Column]:
    """Build distance features, with Fourier terms so pace varies smoothly by time of day."""
    miles = F.col("trip_distance")
    angle = (F.hour(PICKUP) * 60 + F.minute(PICKUP)) * (2 * math.pi / 1_440)
    is_weekend = (F.weekday(to_calendar_date(PICKUP)) >= 5).cast("double")
    features = {"miles": miles, "weekend_miles": is_weekend * miles}
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        features[f"miles_sin_{harmonic}"] = miles * F.sin(angle * harmonic)
        features[f"miles_cos_{harmonic}"] = miles * F.cos(angle * harmonic)
    return features


FARE = TripRegression(
    _is_plausible_fare,
    lambda: F.col("total_amount"),
    _fare_features,
    ("pulocationid", "dolocationid"),
)
DURATION = TripRegression(_is_plausible_trip, _duration_seconds, _duration_features)
