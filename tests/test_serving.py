"""Tests for quarterly retraining, the model registry and streaming forecasts."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbpulse.models.evaluation import score
from curbpulse.models.retraining import ModelRegistry, run_prediction, run_retraining
from curbpulse.models.trees import EnsembleConfig
from curbpulse.queries import modelling, streams
from curbpulse.schema import PICKUP, SERIES, SERIES_SCHEMA, TAXI_DEMAND
from curbpulse.sources.tables import read_table, table_path
from curbpulse.streaming.arrivals import read_file_stream
from curbpulse.streaming.forecasts import NextHourForecastStream
from tests import brute_force
from tests.support import ts, hour, fail_after_write, collect_tuples, write_parquet_file


def test_retraining_creates_quarterly_versions_and_promotes_better_model(spark, medium):
    baseline_errors = pd.concat(
        abs(values - values.expanding().mean().shift(fill_value=0))
        for values in brute_force.read_series_values(medium, TAXI_DEMAND).values()
        if len(values)
    )
    quarterly_stats = baseline_errors.groupby(
        baseline_errors.index.to_period("Q").end_time.date
    ).agg(["size", "mean"])
    versions = sorted(modelling.retrain_and_promote(spark, medium).collect())
    assert [(*row[:4], row.baseline_mae) for row in versions] == [
        (
            quarter_end,
            version,
            quarterly_stats["size"].iloc[:version].sum(),
            row_count,
            pytest.approx(baseline_mae),
        )
        for version, (quarter_end, row_count, baseline_mae) in enumerate(
            quarterly_stats.itertuples()
        )
        if version
    ]
    champion = None
    for row in versions:
        assert row.champion_version == champion and row.mae <= row.rmse < math.inf
        assert row.promoted == (
            row.champion_rmse is None
            if champion is None
            else row.rmse < row.champion_rmse
        )
        assert row.n_train < 5000 or row.mae < 0.6 * row.baseline_mae
        champion = row.version if row.promoted else champion


def test_retraining_is_incremental_and_inference_uses_champion(spark, small, tmp_path):
    series_df = read_table(spark, small, "hourly_series").where(F.year(PICKUP) == 2025)
    output_dir = str(tmp_path)
    model_config = EnsembleConfig("forest", max_depth=2, trees=2)
    with pytest.raises(FileNotFoundError, match="No version has been promoted"):
        run_prediction(series_df, output_dir, [SERIES])
    [v1] = run_retraining(
        series_df.where(F.month(PICKUP) < 7), output_dir, [SERIES], model_config
    ).collect()
    v1_metrics = score(
        run_prediction(series_df, output_dir, [SERIES]).where(F.month(PICKUP) >= 7)
    ).first()
    v1_after_rerun, v2 = sorted(
        run_retraining(series_df, output_dir, [SERIES], model_config).collect()
    )
    assert v1_after_rerun == v1 and (v2.version, v2.max_depth) == (2, 2)
    assert v2.champion_rmse == pytest.approx(v1_metrics.rmse)
    assert ModelRegistry(spark, output_dir).champion == (v2 if v2.promoted else v1)


def expected_targets(data_dir: str) -> list[tuple]:
    rows = []
    for series_id, values in brute_force.read_series_values(
        data_dir, TAXI_DEMAND
    ).items():
        demand_by_time = values.to_dict()
        for target_time in (time + timedelta(hours=1) for time in demand_by_time):
            lags = [
                demand_by_time.get(target_time - timedelta(hours=hours))
                for hours in (1, 24, 168)
            ]
            if None not in lags and target_time >= ts("2025-01-01"):
                rows.append(
                    (series_id, target_time, *lags, demand_by_time.get(target_time))
                )
    return sorted(rows)


def test_streaming_forecasts_beat_previous_hour_baseline(spark, medium):
    forecasts_df = streams.stream_next_hour_forecast(spark, medium)
    assert [row[:-1] for row in collect_tuples(forecasts_df)] == expected_targets(
        medium
    )
    scored = forecasts_df.toPandas()
    assert scored.prediction.between(0, 1e9).all()
    assert (
        abs(scored.prediction - scored.actual).mean()
        < 0.9 * abs(scored.lag_1 - scored.actual).mean()
    )


def test_forecasts_are_unaffected_by_out_of_order_data_and_restart(
    spark, awkward, tmp_path, monkeypatch
):
    table = pq.read_table(table_path(awkward, "hourly_series"))
    (tmp_path / "inbox").mkdir()

    def run_stream():
        job = NextHourForecastStream(spark, f"{tmp_path}/job")
        return job.catch_up(read_file_stream(spark, f"{tmp_path}/inbox", SERIES_SCHEMA))

    assert (
        NextHourForecastStream(spark, f"{tmp_path}/job").train(
            read_table(spark, awkward, "hourly_series")
        )
        == 1
    )
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(table)), 2
    )
    pq.write_table(table.take(first_indices), tmp_path / "inbox" / "0.parquet")
    run_stream()
    pq.write_table(table.take(second_indices), tmp_path / "inbox" / "1.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        fail_after_write(patch, "forecasts")
        run_stream()
    forecasts = collect_tuples(run_stream())
    assert [row[:-1] for row in forecasts] == expected_targets(awkward)
    assert forecasts == collect_tuples(
        streams.stream_next_hour_forecast(spark, awkward)
    )


def test_forecast_is_stored_before_actual_arrives_and_is_null_without_model(
    spark, tmp_path
):
    job = NextHourForecastStream(spark, f"{tmp_path}/job")
    for batch_id, (hours, actual) in enumerate([([0, 144, 167], None), ([168], 168)]):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            SERIES_SCHEMA,
            [(1, hour(n), None, n) for n in hours],
        )
        forecasts_df = job.catch_up(
            read_file_stream(spark, f"{tmp_path}/inbox", SERIES_SCHEMA)
        )
        assert collect_tuples(forecasts_df) == [
            (1, hour(168), 167, 144, 0, actual, None)
        ]


@pytest.mark.parametrize(
    "query", [modelling.retrain_and_promote, streams.stream_next_hour_forecast]
)
def test_all_null_input_returns_no_rows(spark, hollow, query):
    assert query(spark, hollow).isEmpty()
