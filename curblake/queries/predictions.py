"""Machine learning queries. Supervised models train on data before March and score the rest."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import COMPLETED, PAID, PING, STARTED
from curblake.functions.times import timestamp_ntz_literal
from curblake.models import anomalies, lateness
from curblake.models.clusters import cluster_zones
from curblake.models.forecast import forecast_week
from curblake.models.regression import DURATION, FARE, TripRegression
from curblake.operators.gold import fact_trips
from curblake.operators.tracks import compute_track_lengths
from curblake.operators.trips import PICKUP
from curblake.queries.common import events, load_source_year_trips, zones
from curblake.sources.inputs import read_input
from curblake.sources.scratch import materialize, scratch_path

HELD_OUT_FROM = "2024-03-01"
FORECAST_FROM = date(2024, 3, 25)
FORECAST_HISTORY_WEEKS = 12


def fare_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and score a fare model, used to estimate missing payments and flag outliers."""
    predictions = _train_and_score(
        FARE, load_source_year_trips(spark, data_dir), model_path
    )
    return predictions.toDF("trip_id", "actual_amount", "predicted_amount")


def trip_duration_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and score a model that predicts trip duration at pickup time."""
    predictions = _train_and_score(
        DURATION, load_source_year_trips(spark, data_dir), model_path
    )
    return predictions.toDF("trip_id", "actual_seconds", "predicted_seconds")


def late_arrival_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and score a classifier that predicts which events arrive at least an hour late."""
    silver = events(spark, data_dir, payload_types=[STARTED])
    silver = materialize(silver.select(*schemas.EVENTS.names, "ingest_timestamp"))
    examples = lateness.build_lateness_examples(silver, zones(spark, data_dir))
    train_df, test_df = _train_test_split(examples, "event_timestamp")
    model = lateness.train_lateness_model(train_df)
    _store(spark, model, model_path)
    return lateness.score_lateness(model, test_df)


def borough_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of hourly pickups per borough and compare against actuals."""
    trips = load_source_year_trips(spark, data_dir)
    return forecast_week(
        trips, zones(spark, data_dir), FORECAST_FROM, FORECAST_HISTORY_WEEKS
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by their daily demand profile."""
    return cluster_zones(
        load_source_year_trips(spark, data_dir), zones(spark, data_dir)
    )


def trip_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip to detect meter faults and fraud."""
    silver = events(spark, data_dir, (PING, COMPLETED, PAID))
    silver = materialize(silver.select(schemas.EVENTS.names))
    trips = read_input(spark, data_dir, "trip_records")
    signals = anomalies.compute_anomaly_signals(
        trips, fact_trips(silver), compute_track_lengths(silver)
    )
    return anomalies.score_anomalies(signals)


def _train_and_score(
    regression: TripRegression, trips: DataFrame, model_path: str | None
) -> DataFrame:
    train_df, test_df = _train_test_split(trips, PICKUP)
    model = regression.train(train_df)
    _store(trips.sparkSession, model, model_path)
    return regression.score(model, test_df)


def _train_test_split(rows: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    cutoff = timestamp_ntz_literal(HELD_OUT_FROM)
    return rows.filter(F.col(time_col) < cutoff), rows.filter(F.col(time_col) >= cutoff)


def _store(spark: SparkSession, model: PipelineModel | None, path: str | None) -> None:
    """Save the model, if any, to a new directory for later use with ``PipelineModel.load``."""
    if model is not None:
        model.save(path or scratch_path(spark, "model"))
