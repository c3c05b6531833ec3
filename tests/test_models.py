"""Evaluate each model against a simple baseline on held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from curblake import schemas
from curblake.models.anomalies import score_anomalies
from curblake.models.clusters import cluster_zones
from curblake.models.forecast import forecast_week
from curblake.models.lateness import score_lateness, train_lateness_model
from curblake.models.regression import DURATION, FARE
from curblake.operators.trips import DROPOFF, PICKUP
from curblake.queries import common, predictions
from curblake.queries.common_sql import FACTS, TRIPS, seconds
from tests.support import at, check_concurrently, query_duckdb, make_df, collect_rows

RIDES_SQL = f"""
WITH {TRIPS}
SELECT trip_id, pickup >= DATE '2024-03-01' AS held_out, 1.0::DOUBLE AS one, trip_distance,
       {seconds("pickup", "dropoff")} AS duration, total_amount
FROM trips
WHERE trip_distance > 0 AND trip_distance <= 100 AND duration > 0 AND duration <= 10800"""


def least_squares_error(rides, feature_cols, label_col):
    train = rides[~rides.held_out]
    held_out = rides[rides.held_out]
    weights = np.linalg.lstsq(train[feature_cols], train[label_col])[0]
    return (held_out[feature_cols] @ weights - held_out[label_col]).abs().mean()


def area_under_curve(is_positive, score):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        score.rank()[is_positive].sum() / positives - (positives + 1) / 2
    ) / negatives


def test_fare_model_outperforms_linear_baseline(spark, sample_dir, tmp_path):
    model_path = str(tmp_path / "model")
    scored = predictions.fare_model(spark, sample_dir, model_path)
    result = scored.toPandas()
    rides = (
        query_duckdb(sample_dir, RIDES_SQL)
        .to_pandas()
        .query("0 < total_amount <= 1000")
    )
    held_out = rides[rides.held_out]
    assert dict(zip(result.trip_id, result.actual_amount)) == dict(
        zip(held_out.trip_id, held_out.total_amount)
    )
    baseline_mae = least_squares_error(
        rides, ["one", "trip_distance", "duration"], "total_amount"
    )
    assert (result.predicted_amount - result.actual_amount).abs().mean() < baseline_mae

    without_fare = common.load_source_year_trips(spark, sample_dir).drop("fare_amount")
    rescored = FARE.score(
        PipelineModel.load(model_path),
        without_fare.withColumn("total_amount", F.lit(1.0)),
    )
    assert set(collect_rows(scored, "trip_id", "predicted_amount")) <= set(
        collect_rows(rescored, "trip_id", "predicted")
    )


def test_duration_model_outperforms_linear_baseline(spark, sample_dir):
    result = predictions.trip_duration_model(spark, sample_dir).toPandas()
    rides = query_duckdb(sample_dir, RIDES_SQL).to_pandas()
    assert sorted(result.trip_id) == sorted(rides[rides.held_out].trip_id)
    baseline_mae = least_squares_error(rides, ["one", "trip_distance"], "duration")
    assert (
        result.predicted_seconds - result.actual_seconds
    ).abs().mean() < 0.85 * baseline_mae


@pytest.mark.parametrize(("regression", "expected"), [(FARE, 9.0), (DURATION, 300.0)])
def test_regression_trains_on_single_trip_with_nulls(spark, regression, expected):
    times = {PICKUP: at("2024-01-16 10:00"), DROPOFF: at("2024-01-16 10:05")}
    trips = make_df(
        spark, schemas.TRIPS, [{**times, "trip_distance": 1.0, "total_amount": 9.0}]
    )
    assert (
        regression.score(regression.train(trips), trips).first().predicted == expected
    )
    assert (
        regression.score(regression.train(trips.limit(0)), trips).first().predicted
        is None
    )


@pytest.mark.parametrize(
    ("regression", "unknown"), [(FARE, "total_amount"), (DURATION, DROPOFF)]
)
def test_regression_predicts_on_unlabeled_trips(
    spark, awkward_dir, regression, unknown
):
    trips = common.load_source_year_trips(spark, awkward_dir)
    model = regression.train(trips)
    predicted = dict(
        collect_rows(
            regression.predict(model, trips.drop(unknown)), "trip_id", "predicted"
        )
    )
    assert len(predicted) == trips.count()
    assert (
        set(collect_rows(regression.score(model, trips), "trip_id", "predicted"))
        <= predicted.items()
    )
    missing_distance = collect_rows(
        trips.where("trip_distance IS NULL OR isnan(trip_distance)"), "trip_id"
    )
    assert {predicted[trip_id] for (trip_id,) in missing_distance} == {None}


def test_lateness_model_auc_exceeds_borough_baseline(spark, sample_dir):
    events = query_duckdb(
        sample_dir,
        f"""WITH {FACTS}
        SELECT event_id, coalesce(borough, '') AS borough, event_date >= '2024-03-01' AS held_out,
               {seconds("event_timestamp", "ingest_timestamp")} >= 3600 AS late
        FROM silver LEFT JOIN facts USING (trip_id)
        LEFT JOIN zone_lookup ON pickup_location_id = locationid WHERE event_date IS NOT NULL""",
    ).to_pandas()
    train = events[~events.held_out]
    scored = predictions.late_arrival_model(spark, sample_dir).toPandas()
    result = scored.merge(events[events.held_out], how="outer")
    assert (
        result.is_late.equals(result.late)
        and result.late_probability.between(0, 1).all()
    )
    baseline = result.borough.map(train.groupby("borough").late.mean()).fillna(
        train.late.mean()
    )
    assert area_under_curve(result.late, result.late_probability) > area_under_curve(
        result.late, baseline
    )


@pytest.mark.parametrize("late", [False, True])
def test_lateness_model_trains_on_single_class(spark, late):
    schema = "event_id string, is_late boolean, borough string, event_type string, event_hour int"
    examples = make_df(spark, schema, [("e", late, None, "X", 3)])
    assert collect_rows(score_lateness(train_lateness_model(examples), examples)) == [
        ("e", late, float(late))
    ]


def test_forecast_is_no_worse_than_weekly_mean_and_has_no_leakage(spark, sample_dir):
    forecast = predictions.borough_demand_forecast(spark, sample_dir)
    result = forecast.fillna({"borough": "none"}).toPandas()
    pickups = query_duckdb(
        sample_dir,
        f"""WITH {TRIPS}
        SELECT coalesce(borough, 'none') AS borough, date_trunc('hour', pickup) AS hour_start
        FROM trips JOIN zone_lookup ON pulocationid = locationid""",
    ).to_pandas()
    counts = pickups.value_counts().to_dict()

    def get_lagged_counts(weeks):
        hours = result.hour_start - pd.Timedelta(weeks=weeks)
        return np.array([counts.get(key, 0) for key in zip(result.borough, hours)])

    assert (
        len(result) == 168 * result.borough.nunique() == len(result.drop_duplicates())
    )
    assert list(result.actual_trips) == list(get_lagged_counts(0))
    baseline = np.mean([get_lagged_counts(weeks) for weeks in range(1, 13)], axis=0)
    errors = [
        math.dist(predicted, result.actual_trips)
        for predicted in (result.forecast_trips, baseline)
    ]
    assert errors[0] <= errors[1]

    history = common.load_source_year_trips(spark, sample_dir).where(
        f"{PICKUP} < '2024-03-25'"
    )
    history_only_forecast = forecast_week(
        history, common.zones(spark, sample_dir), date(2024, 3, 25), 12
    )
    assert collect_rows(history_only_forecast.drop("actual_trips")) == collect_rows(
        forecast.drop("actual_trips")
    )


def test_zones_are_assigned_to_nearest_centroid(spark, sample_dir, awkward_dir):
    def check(data_dir):
        result = predictions.zone_demand_clusters(spark, data_dir).toPandas()
        result = result.set_index("locationid").sort_index()
        pickups = query_duckdb(
            data_dir,
            f"""WITH {TRIPS} SELECT locationid, hour(pickup) AS hour
            FROM trips JOIN zone_lookup ON pulocationid = locationid""",
        ).to_pandas()
        counts = pd.crosstab(pickups.locationid, pickups.hour)
        counts = counts[counts.sum(axis=1) >= 5]
        assert result.trip_count.to_dict() == counts.sum(axis=1).to_dict()
        assert result.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
        assert list(result.cluster_id.unique()) == [0, 1, 2, 3]

        profiles = counts.div(counts.sum(axis=1), axis=0)
        centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
        distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(result)), result.cluster_id]
        assert result.centre_distance.to_numpy() == pytest.approx(
            assigned_distances, abs=1e-9
        )
        assert assigned_distances == pytest.approx(distances.min(axis=1), abs=1e-9)

    check_concurrently([sample_dir, awkward_dir], check)


@pytest.mark.parametrize(
    ("hours", "clusters"), [([8, 8, 8], [0, 0, 0]), ([9, 8, 9], [0, 1, 0])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, clusters):
    pickups = [
        {"pulocationid": zone, PICKUP: at(f"2024-01-16 0{hour}:00")}
        for zone, hour in enumerate(hours)
        for _ in range(5 + zone)
    ]
    zones = make_df(spark, schemas.ZONES, zip(range(3)))
    actual = cluster_zones(make_df(spark, schemas.TRIPS, pickups), zones)
    expected = [(zone, cluster, 0.0) for zone, cluster in enumerate(clusters)]
    assert (
        collect_rows(actual, "locationid", "cluster_id", "centre_distance") == expected
    )


def test_injected_outliers_get_highest_anomaly_scores(spark):
    noise = np.random.default_rng(1).normal(size=(2_000, 3))
    inliers = [
        (f"t{n}", a, a + 0.1 * b, c) for n, (a, b, c) in enumerate(noise.tolist())
    ]
    injected = [
        ("extreme", 0.0, 0.0, 9.0),
        ("odd mix", 1.5, -1.5, 0.0),
        ("blank", None, None, None),
    ]
    signals = make_df(
        spark, "trip_id string, a double, b double, c double", inliers + injected
    )
    scores = score_anomalies(signals).toPandas().set_index("trip_id")
    assert set(scores.index[scores.suspicious]) == {"extreme", "odd mix"}
    assert scores.main_signal["extreme"] == "c" and scores.anomaly_score["blank"] == 0


def test_known_anomalies_are_flagged_and_overall_flag_rate_is_low(spark, sample_dir):
    scores = (
        predictions.trip_anomaly_scoring(spark, sample_dir)
        .toPandas()
        .set_index("trip_id")
    )
    anomalies_sql = f"WITH {TRIPS} SELECT trip_id FROM trips WHERE total_amount < 0 OR trip_distance > 100"
    assert (
        scores.suspicious[
            query_duckdb(sample_dir, anomalies_sql)["trip_id"].to_pylist()
        ].mean()
        > 0.9
    )
    assert scores.suspicious.mean() < 0.08

    validity_sql = """
        SELECT trip_id, coalesce(isfinite(total_amount + trip_distance)
                                 AND year(tpep_pickup_datetime) = 2024
                                 AND tpep_dropoff_datetime > tpep_pickup_datetime, false) is_sound
        FROM trip_records"""
    records = query_duckdb(sample_dir, validity_sql).to_pandas().set_index("trip_id")
    assert sorted(scores.index) == sorted(records.index) and not records.is_sound.all()
    assert scores.suspicious[records.index[~records.is_sound]].all()


def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    def check(query):
        result = query(spark, awkward_dir).toPandas()
        estimates = result.filter(regex="predicted|probability|forecast|score|distance")
        assert len(result) and np.isfinite(estimates).all(axis=None)
        assert query(spark, empty_dir).collect() == []

    query_names = [
        "fare_model",
        "trip_duration_model",
        "late_arrival_model",
        "trip_anomaly_scoring",
    ]
    query_names += ["borough_demand_forecast", "zone_demand_clusters"]
    check_concurrently([getattr(predictions, name) for name in query_names], check)
