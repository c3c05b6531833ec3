"""Multivariate anomaly scoring on a trip's fare, distance, timing and GPS track."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake.functions.numbers import finite_or_null
from curblake.functions.times import MINUTE, in_year, seconds_between
from curblake.operators.trips import DROPOFF, PICKUP, SOURCE_YEAR
from curblake.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Lower bound on the spread, so near-constant signals still tolerate about 5% variation.
_MIN_SPREAD = 0.05
# Z-scores are clipped to this range when estimating correlations, so outliers do not bias them.
_NORMAL_RANGE = 3.0


def compute_anomaly_signals(
    trips: DataFrame, facts: DataFrame, tracks: DataFrame, year: int = SOURCE_YEAR
) -> DataFrame:
    """Compute anomaly signals for each trip record. The signals vary little across normal trips.

    Four are log ratios, null if an input is missing. ``missing_readings`` counts missing meter
    values, and ``bad_clock`` is 1 for a trip outside ``year`` or with a non-positive duration.
    """
    miles = finite_or_null("trip_distance")
    amount = finite_or_null("total_amount")
    minutes = seconds_between(PICKUP, DROPOFF) / MINUTE
    track_miles = F.when(F.col("fix_count") > 1, F.col("track_miles"))
    ratios = {
        "fare_per_mile": (amount, miles),
        "speed": (miles, minutes),
        "track_to_meter": (track_miles, miles),
        "paid_to_booked": (F.col("paid"), amount),
    }
    readings = (miles, amount, F.col(PICKUP), F.col(DROPOFF))
    missing_count = reduce(
        add, (reading.isNull().cast("double") for reading in readings)
    )
    invalid_time_flag = F.when(~in_year(PICKUP, year) | (minutes <= 0), 1.0).otherwise(
        0.0
    )
    return (
        trips.join(
            facts.select("trip_id", F.col("total_amount").alias("paid")),
            "trip_id",
            "left",
        )
        .join(tracks, "trip_id", "left")
        .select(
            "trip_id",
            *(
                (_safe_log(num) - _safe_log(denom)).alias(name)
                for name, (num, denom) in ratios.items()
            ),
            missing_count.alias("missing_readings"),
            invalid_time_flag.alias("bad_clock"),
        )
    )


def score_anomalies(signals: DataFrame) -> DataFrame:
    """Combine each trip's signals into an unsupervised ``anomaly_score``.

    Each signal is converted to a robust z-score, ``<signal>_z``, using its median and IQR. The
    score is the Mahalanobis distance of the z-scores, so a rare combination scores high even if no
    single signal is extreme. Null z-scores are treated as zero. ``main_signal`` names the signal
    with the largest absolute z-score, and ``suspicious`` flags scores of at least
    ``ANOMALY_THRESHOLD``.
    """
    signal_cols = [name for name in signals.columns if name != "trip_id"]
    z_scores = _compute_robust_z_scores(materialize(signals), signal_cols)
    imputed = [F.coalesce(f"{name}_z", F.lit(0.0)) for name in signal_cols]
    inv_corr = np.linalg.inv(_regularized_correlation_matrix(z_scores, imputed))
    squared_distance = reduce(
        add,
        (
            imputed[i] * imputed[j] * float(weight)
            for (i, j), weight in np.ndenumerate(inv_corr)
        ),
    )
    magnitudes = [
        F.struct(F.abs(z).alias("size"), F.lit(name).alias("name"))
        for name, z in zip(signal_cols, imputed)
    ]
    score = F.col("anomaly_score")
    return z_scores.withColumn("anomaly_score", F.sqrt(squared_distance)).select(
        "trip_id",
        score,
        (score >= ANOMALY_THRESHOLD).alias("suspicious"),
        F.when(score > 0, F.greatest(*magnitudes)["name"]).alias("main_signal"),
        *(f"{name}_z" for name in signal_cols),
    )


def _safe_log(value: Column) -> Column:
    """Apply a signed log1p transform, which is also defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def _compute_robust_z_scores(signals: DataFrame, signal_cols: list[str]) -> DataFrame:
    quartiles = signals.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in signal_cols)
    )
    z_scores = []
    for name, signal_quartiles in zip(signal_cols, quartiles.first()):
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        spread = max((q3 - q1) / _IQR_PER_SIGMA, _MIN_SPREAD)
        z_scores.append(((F.col(name) - median) / spread).alias(f"{name}_z"))
    return signals.select("trip_id", *z_scores)


def _regularized_correlation_matrix(
    z_scores: DataFrame, columns: list[Column]
) -> np.ndarray:
    """Estimate the correlation matrix, shrunk towards the identity to keep it invertible."""
    clipped = [
        F.greatest(F.least(z, F.lit(_NORMAL_RANGE)), F.lit(-_NORMAL_RANGE))
        for z in columns
    ]
    products = z_scores.agg(*(F.avg(a * b) for a in clipped for b in clipped)).first()
    moments = np.array([value or 0.0 for value in products]).reshape(len(columns), -1)
    scales = np.sqrt(np.maximum(np.diag(moments), 1e-12))
    correlations = 0.95 * moments / np.outer(scales, scales)
    np.fill_diagonal(correlations, 1.0)
    return correlations
