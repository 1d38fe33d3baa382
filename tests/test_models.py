"""Tests for model holdout accuracy, data leakage and saved artifacts."""

import itertools
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import timestamp_ntz_literal
from curbpulse.models import next_day, next_hour
from curbpulse.models.daily_profiles import run_clustering, run_pca
from curbpulse.models.encoding import FeatureEncoder
from curbpulse.models.evaluation import score
from curbpulse.models.next_day import run_forecast, get_forecast_table
from curbpulse.models.next_hour import run_training, run_tuning
from curbpulse.models.trees import ModelVersions, predict
from curbpulse.models.zone_model import (
    predict_zone_hours,
    run_zone_training,
    build_zone_hour_grid,
)
from curbpulse.queries import modelling
from curbpulse.schema import (
    PICKUP,
    PICKUP_ZONE,
    SERIES,
    SERIES_SCHEMA,
    TAXI_DEMAND,
    ZONE,
)
from curbpulse.sources.tables import (
    SchemaValidationError,
    read_table,
    create_small_table,
    table_path,
)
from tests import brute_force
from tests.support import (
    assert_same_table,
    hour,
    approx_row,
    make_hourly_series,
    read_stored_rows,
    collect_tuples,
)


def make_seasonal_series(spark, series_lengths: dict[int, int]) -> DataFrame:
    rng = np.random.default_rng(0)
    rows = [
        (
            series_id,
            hour(step),
            None,
            int(
                50 * series_id * (1.2 + math.sin(step * math.pi / 12)) + rng.integers(9)
            ),
        )
        for series_id, length in series_lengths.items()
        for step in range(length)
    ]
    return create_small_table(spark, rows, SERIES_SCHEMA)


def scale_demand_from(series_df: DataFrame, start_hour: int) -> DataFrame:
    should_scale = F.col(PICKUP) >= timestamp_ntz_literal(str(hour(start_hour)))
    return series_df.withColumn(
        TAXI_DEMAND, F.col(TAXI_DEMAND) * F.when(should_scale, 7).otherwise(1)
    ).repartition(3)


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_random_forest_beats_series_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    holdout, baseline_errors = {}, []
    for series_id, values in brute_force.read_series_values(
        data_dir, TAXI_DEMAND
    ).items():
        train_size = len(values) - len(values) // 5
        holdout |= {
            (series_id, time): value for time, value in values[train_size:].items()
        }
        baseline_errors += list(abs(values[train_size:] - values[:train_size].mean()))
    result = modelling.train_forest_forecast(spark, data_dir).toPandas()
    assert (
        len(result) == len(holdout)
        and result.set_index([SERIES, PICKUP]).actual.to_dict() == holdout
    )
    assert result.prediction.between(0, 1e9).all()
    assert abs(result.prediction - result.actual).mean() < 0.6 * np.mean(
        baseline_errors
    )


def test_predicts_daily_peak_of_24_times_the_mean(spark, tmp_path):
    series_df = make_hourly_series(
        spark, [240 * (step % 24 == 18) for step in range(24 * 30)]
    )
    for predictions_df in (
        run_training(series_df, f"{tmp_path}/hour"),
        run_forecast(series_df, f"{tmp_path}/day"),
    ):
        labelled = predictions_df.dropna(subset=["actual"]).toPandas()
        assert labelled.actual.max() == 240
        np.testing.assert_allclose(
            labelled.prediction, labelled.actual, rtol=0.05, atol=0.5
        )


def test_next_hour_predictions_do_not_leak_current_or_future_rows(spark, tmp_path):
    series_df = make_seasonal_series(spark, {1: 200, 2: 200, 3: 4})
    original, perturbed = (
        run_training(df, str(tmp_path), [SERIES])
        .drop("actual")
        .toPandas()
        .set_index([PICKUP, SERIES])
        .sort_index()
        for df in (series_df, scale_demand_from(series_df, 180))
    )
    np.testing.assert_allclose(original[: hour(180)], perturbed[: hour(180)])
    assert not np.allclose(original[hour(181) :], perturbed[hour(181) :])
    assert ModelVersions(spark, f"{tmp_path}/models").latest() == 2
    assert pq.read_table(tmp_path / "scores.parquet").column_names == [
        "n",
        "rmse",
        "mae",
        "r2",
    ]


@pytest.mark.parametrize("examples", [next_hour.examples, next_day.examples])
def test_features_are_independent_of_partitioning(
    spark, awkward, limit_groups, examples
):
    expected = examples(read_table(spark, awkward, "hourly_series"), [SERIES]).toArrow()
    limit_groups(20)
    assert_same_table(
        examples(read_table(spark, awkward, "hourly_series"), [SERIES]).toArrow(),
        expected,
    )


def test_tuning_marks_and_saves_best_candidate(spark, small, tmp_path):
    series_df = read_table(spark, small, "hourly_series")
    scores = run_tuning(series_df, str(tmp_path), [SERIES]).toPandas()
    assert sorted(zip(scores.family, scores.max_depth)) == list(
        itertools.product(["boosted", "forest"], [3, 6])
    )
    [best] = scores[scores.is_best].itertuples()
    assert best.rmse == scores.rmse.min() and best.mae < best.baseline_mae

    series_values = list(brute_force.read_series_values(small, TAXI_DEMAND).values())
    splits = [
        (y[: len(y) - len(y) // 5], y[len(y) - len(y) // 5 :]) for y in series_values
    ]
    holdout = np.concatenate([validation for _, validation in splits])
    assert (best.n_train, best.n_valid) == (
        sum(len(train) for train, _ in splits),
        len(holdout),
    )
    assert best.r2 == pytest.approx(1 - best.rmse**2 / holdout.var())
    baseline_errors = np.concatenate(
        [abs(validation - train.mean()) for train, validation in splits]
    )
    assert best.baseline_mae == pytest.approx(baseline_errors.mean())

    saved_model = ModelVersions(spark, f"{tmp_path}/models").load()
    metrics_df = score(
        predict(
            saved_model,
            next_hour.examples(series_df, [SERIES]).where(next_hour.HELD_OUT),
        )
    )
    assert metrics_df.first().rmse == pytest.approx(best.rmse)


@pytest.mark.parametrize("folder", ["awkward", "medium"])
def test_next_day_forecasts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    demand = {
        key: values
        for key, values in brute_force.read_series_values(data_dir, TAXI_DEMAND).items()
        if len(values)
    }
    result = modelling.forecast_next_day(spark, data_dir).collect()
    expected_keys = itertools.product(demand, ["backtest", "live"], range(1, 25))
    assert sorted(row[:3] for row in result) == sorted(expected_keys)
    abs_errors = []
    for series_id, run_kind, horizon, target_time, actual, prediction in result:
        observed = demand[series_id]
        origin = observed.index[-1] - timedelta(hours=24 * (run_kind == "backtest"))
        assert (target_time, actual) == (
            origin + timedelta(hours=horizon),
            observed.get(target_time),
        )
        assert (
            prediction is None
            if observed[:origin].empty
            else 0 <= prediction < math.inf
        )
        if None not in (actual, prediction):
            abs_errors.append(
                (abs(prediction - actual), abs(observed[:origin].iloc[-1] - actual))
            )
    if len(abs_errors) >= 500:
        model_mae, naive_mae = np.mean(abs_errors, axis=0)
        assert model_mae < 0.7 * naive_mae


def test_backtest_has_no_leakage_and_reruns_overwrite_by_origin(spark, tmp_path):
    series_df = make_seasonal_series(spark, {1: 150, 2: 150})

    def run_backtest(df: DataFrame, retrain: bool = True) -> list[float]:
        backtest_df = run_forecast(df, str(tmp_path), [SERIES], retrain).where(
            "run_kind = 'backtest'"
        )
        return [row[-1] for row in collect_tuples(backtest_df, SERIES, "horizon")]

    assert run_backtest(series_df) == pytest.approx(
        run_backtest(scale_demand_from(series_df, 126))
    )
    assert (
        get_forecast_table(series_df, str(tmp_path), [SERIES]).read().count() == 2 * 48
    )
    run_backtest(make_seasonal_series(spark, {1: 150, 2: 151}), retrain=False)
    assert (
        get_forecast_table(series_df, str(tmp_path), [SERIES]).read().count() == 3 * 48
    )
    assert ModelVersions(spark, f"{tmp_path}/models").latest() == 2


def test_forecast_with_insufficient_history_or_invalid_schema(spark, tmp_path):
    assert [
        row.prediction
        for row in run_forecast(
            make_hourly_series(spark, [1, 2]), str(tmp_path)
        ).collect()
    ] == [None] * 48
    with pytest.raises(FileNotFoundError, match="No model has been saved"):
        run_forecast(make_hourly_series(spark, [1, 2]), str(tmp_path), retrain=False)
    with pytest.raises(SchemaValidationError, match="taxi_demand is string"):
        run_forecast(
            make_hourly_series(spark, [1]).withColumn(TAXI_DEMAND, F.lit("many")),
            str(tmp_path),
        )


def test_zone_model_beats_mean_baselines_without_holdout_leakage(
    spark, medium, tmp_path
):
    zones_df, weather_df = (
        read_table(spark, medium, name) for name in ("zones", "weather_obs")
    )
    trips = pd.read_parquet(table_path(medium, "trips"))
    trips[trips[PICKUP] < "2025-09-01"].to_parquet(tmp_path / "earlier.parquet")
    result, result_without_holdout = (
        run_zone_training(spark, source, zones_df, weather_df, str(tmp_path))
        .orderBy(ZONE, PICKUP)
        .toPandas()
        for source in (table_path(medium, "trips"), f"{tmp_path}/earlier.parquet")
    )
    np.testing.assert_allclose(result.prediction, result_without_holdout.prediction)

    matched_trips = trips[trips[PICKUP_ZONE].isin(result.locationid)]
    assert len(result) == 720 * zones_df.count()
    assert (
        result.actual.sum()
        == matched_trips[PICKUP]
        .between("2025-09-01", "2025-10-01", inclusive="left")
        .sum()
    )
    train_trips = matched_trips[
        matched_trips[PICKUP].between("2025-01-01", "2025-09-01", inclusive="left")
    ]
    zone_means = result.locationid.map(train_trips[PICKUP_ZONE].value_counts()).fillna(
        0
    ) / (243 * 24)
    errors = [
        np.mean((result.actual - y_pred) ** 2)
        for y_pred in (result.prediction, zone_means, zone_means.mean())
    ]
    assert errors == sorted(errors)

    versions = ModelVersions(spark, f"{tmp_path}/models")
    holdout_df = build_zone_hour_grid(
        read_table(spark, medium, "trips"),
        zones_df,
        weather_df,
        "2025-09-01",
        "2025-10-01",
    )
    predictions_df = predict_zone_hours(
        versions.load(1), versions.table("encoder", 1), holdout_df
    )
    np.testing.assert_allclose(
        predictions_df.orderBy(ZONE, PICKUP).toPandas().prediction, result.prediction
    )


def test_saved_encoder_treats_unseen_categories_as_null(spark, tmp_path):
    def make_encoder() -> FeatureEncoder:
        return FeatureEncoder(str(tmp_path), {"flag": "code"}, {"fare": "score"})

    schema = "flag string, fare double"
    make_encoder().fit(
        spark.createDataFrame(
            [("b", 1.0), ("b", 3.0), ("c", None), ("a", math.inf)], schema
        )
    )
    inference_df = spark.createDataFrame(
        [("a", 4.0), ("b", math.nan), ("new", 2.0), (None, 0.0)], schema
    )
    encoded_df = make_encoder().transform(inference_df).select("flag", "code", "score")
    assert collect_tuples(encoded_df) == [
        (None, 3, -2.0),
        ("a", 1, 2.0),
        ("b", 0, None),
        ("new", 3, 0.0),
    ]


@pytest.mark.parametrize("folder", ["awkward", "medium"])
def test_clustering_converges(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    profiles = brute_force.compute_daily_profiles(data_dir)
    members = run_clustering(
        read_table(spark, data_dir, "hourly_series"), str(tmp_path), [SERIES]
    ).collect()
    assert sorted(row[:2] for row in members) == sorted(profiles)
    points = np.array([profiles[row[:2]] for row in members])
    labels = np.array([row.cluster_id for row in members])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row.distance for row in members] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert np.max(assigned_distances - distances.min(axis=1)) <= 0.001
    assert sorted(read_stored_rows(tmp_path / "centres.parquet")) == [
        (cluster, np.sum(labels == cluster), pytest.approx(centroids[cluster]))
        for cluster in range(4)
    ]


@pytest.mark.parametrize("peaks", [[1, 1, 1], [1] * 9 + [2, 3], [1] * 60 + [2, 3, 4]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, peaks):
    series_df = make_hourly_series(
        spark, [1000 + (step == peak) for peak in peaks for step in range(24)]
    )
    members = collect_tuples(run_clustering(series_df, str(tmp_path)))
    assert len(
        {(peak, row[1]) for peak, row in zip(peaks, members, strict=True)}
    ) == len(set(peaks))
    assert {row[1] for row in members} == set(range(len(set(peaks))))


@pytest.mark.parametrize("folder", ["awkward", "medium"])
def test_pca_matches_numpy(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    points = np.array(
        [
            profile
            for _, profile in sorted(
                brute_force.compute_daily_profiles(data_dir).items()
            )
        ]
    )
    variances, components = np.linalg.eigh(np.cov(points.T))
    components = np.array(
        [
            vector * np.sign(vector[abs(vector).argmax()])
            for vector in components.T[:-4:-1]
        ]
    )
    result_df = run_pca(
        read_table(spark, data_dir, "hourly_series"), str(tmp_path), [SERIES]
    ).drop("mean_share")
    assert collect_tuples(result_df) == [
        approx_row(
            (
                i + 1,
                step,
                components[i, step],
                variance,
                variance / variances.sum(),
                len(points),
            ),
            1e-9,
        )
        for i, variance in enumerate(variances[:-4:-1])
        for step in range(24)
    ]
    scores = [row[2:] for row in sorted(read_stored_rows(tmp_path / "scores.parquet"))]
    np.testing.assert_allclose(
        scores, (points - points.mean(axis=0)) @ components.T, atol=1e-9
    )


def test_pca_returns_no_components_for_three_distinct_profiles(spark, tmp_path):
    series_df = make_hourly_series(
        spark, [1 + (step == peak) for peak in (1, 2, 3, 1, 2) for step in range(24)]
    )
    assert run_pca(series_df, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "train_forest_forecast",
        "tune_demand_model",
        "forecast_next_day",
        "cluster_daily_profiles",
    ],
)
def test_all_null_input_returns_no_rows(spark, hollow, name):
    assert getattr(modelling, name)(spark, hollow).isEmpty()
