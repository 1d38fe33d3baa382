"""Tests for trend fitting, autocorrelation, stationarity and the analysis job that combines them."""

import numpy as np
import pandas as pd
import pytest

from curbpulse.operators.autocorrelation import autocorrelations, with_white_noise_bands
from curbpulse.operators.packing import apply_kernel
from curbpulse.operators.stationarity import adf_test, differencing_order, p_value
from curbpulse.operators.trend import fit_growth, fit_hourly_trend, with_hourly_trend
from curbpulse.plans.analyze import run_analysis
from curbpulse.queries import series as series_queries
from curbpulse.schema import SERIES, SERIES_SCHEMA
from curbpulse.sources.sinks import write_csv
from curbpulse.sources.tables import read_hourly_series, read_table, create_small_table
from tests import brute_force
from tests.support import (
    MONDAY,
    hour,
    approx_row,
    make_hourly_series,
    get_physical_plan,
    collect_tuples,
)


def test_hourly_trend_fits_linear_data_exactly(spark):
    series_df = make_hourly_series(spark, [3 + 2 * (step % 24) for step in range(48)])
    assert fit_hourly_trend(series_df).first() == pytest.approx((2, 3, 48))
    assert [
        row.residual for row in with_hourly_trend(series_df).collect()
    ] == pytest.approx([0] * 48, abs=1e-9)


def test_growth_is_unaffected_by_daily_seasonality(spark):
    series_df = make_hourly_series(
        spark, [step + (step % 24) ** 2 for step in range(60)]
    )
    assert fit_growth(series_df).first().slope_per_day == pytest.approx(24)


def test_autocorrelation_of_linear_series(spark):
    acf_df = with_white_noise_bands(
        autocorrelations(make_hourly_series(spark, [1, 2, 3, 4, 5]))
    )
    assert [row[1] for row in collect_tuples(acf_df)] == pytest.approx(
        [0.4, -0.1, -0.4, -0.4, 0]
    )


@pytest.mark.parametrize(("size", "limit"), [(64, 8), (257, 8), (3000, 500)])
def test_distributed_autocorrelation_matches_brute_force(
    spark, limit_groups, size, limit
):
    limit_groups(limit)
    values = np.random.default_rng(size).integers(0, 50, size).cumsum() % 977 + 10**9
    actual = collect_tuples(
        autocorrelations(make_hourly_series(spark, values.tolist())).select(
            "lag", "acf"
        )
    )
    assert [lag for lag, _ in actual] == list(range(size + 1))
    assert [acf for _, acf in actual] == pytest.approx(
        [brute_force.acf(values, lag) for lag, _ in actual], abs=1e-9
    )


@pytest.mark.parametrize("operator", [autocorrelations, adf_test, differencing_order])
def test_operators_use_grouped_map_instead_of_scalar_udfs(spark, both_routes, operator):
    series_df = create_small_table(
        spark,
        [(key, hour(step), step, step) for key in (1, 2) for step in range(20)],
        SERIES_SCHEMA,
    )
    plan = get_physical_plan(operator(series_df, [SERIES]))
    assert "FlatMapGroupsInArrow" in plan and "EvalPython" not in plan


def test_apply_kernel_replaces_arrays_and_preserves_null_and_duplicate_keys(spark):
    rows = [(1, [1.0, 2.0], 1), (1, [3.0], 2), (None, [4.0], 3)]
    packed_df = create_small_table(
        spark, rows, "key bigint, values array<double>, factor int"
    )
    scaled_df = apply_kernel(
        packed_df, ["key"], np.multiply, ["values", "factor"], "scaled array<double>"
    )
    assert collect_tuples(scaled_df) == [
        (None, 3, [12.0]),
        (1, 1, [1.0, 2.0]),
        (1, 2, [6.0]),
    ]


def test_constant_series_has_null_statistics(spark, both_routes):
    series_df = make_hourly_series(spark, [5] * 40)
    assert [row.acf for row in autocorrelations(series_df).collect()] == [None] * 41
    assert adf_test(series_df).collect() == [(40, None, None, None, None, None)]


@pytest.mark.parametrize(
    ("stat", "expected"),
    [(-19, 0), (-3.43, 0.01), (-2.8616, 0.05), (-2.567, 0.1), (2.8, 1)],
)
def test_p_values_at_published_critical_values(stat, expected):
    assert p_value(stat) == pytest.approx(expected, abs=2e-4)


@pytest.mark.parametrize("folder", ["awkward", "small"])
def test_adf_matches_brute_force(spark, request, both_routes, folder):
    data_dir = request.getfixturevalue(folder)
    values = brute_force.read_series_values(data_dir)
    actual = series_queries.adf_test(spark, data_dir).collect()
    assert sorted(row.series_id for row in actual) == sorted(values)
    for row in actual:
        stat, lag = brute_force.adf(values[row.series_id].to_numpy())
        assert (row.n, row.stat, row.used_lag) == approx_row(
            (len(values[row.series_id]), stat, lag)
        )
        if stat is not None:
            assert (row.n_obs, row.is_stationary) == (
                row.n - lag - 1,
                p_value(stat) < 0.05,
            )


def test_adf_is_numerically_stable_with_extreme_outlier_and_multilevel_merge(
    spark, both_routes
):
    values = np.random.default_rng(3).integers(0, 100, 1500)
    values[700] = 2**32
    actual = adf_test(make_hourly_series(spark, values.tolist())).first()
    assert (actual.stat, actual.used_lag) == pytest.approx(
        brute_force.adf(values.astype(float)), rel=1e-7
    )


def test_differencing_order_matches_brute_force(spark, awkward, both_routes):
    values_by_id = brute_force.read_series_values(awkward)
    assert {
        row[0]: row[1:]
        for row in series_queries.differencing_order(spark, awkward).collect()
    } == {
        series_id: pytest.approx(brute_force.find_differencing_order(values.to_numpy()))
        for series_id, values in values_by_id.items()
    }


def test_differencing_order_increases_with_integration_order(spark, both_routes):
    walks = [np.random.default_rng(5).integers(-50, 51, 200)]
    for _ in range(3):
        walks.append(walks[-1].cumsum())
    rows = [
        (order, hour(step), int(value), 0)
        for order, walk in enumerate(walks)
        for step, value in enumerate(walk)
    ]
    actual = collect_tuples(
        differencing_order(create_small_table(spark, rows, SERIES_SCHEMA), [SERIES])
    )
    assert [row[1:3] for row in actual] == [
        *(("stationary", order) for order in range(3)),
        ("not_stationary", 2),
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [brute_force.find_differencing_order(walk * 1.0)[2] for walk in walks]
    )


def test_analysis_of_csv_matches_brute_force_and_writes_all_tables(
    spark, awkward, tmp_path
):
    write_csv(read_table(spark, awkward, "hourly_series"), f"{tmp_path}/series.csv")
    summary_df = run_analysis(
        read_hourly_series(spark, f"{tmp_path}/series.csv"), f"{tmp_path}/out", [SERIES]
    )
    assert {row[0]: row[1:] for row in summary_df.collect()} == {
        series_id: approx_row(brute_force.study(values), 1e-6)
        for series_id, values in brute_force.read_series_values(awkward).items()
    }
    expected_tables = "autocorrelation correlogram features month quarter rolling stationarity statistics summary week"
    assert (
        sorted(path.stem for path in (tmp_path / "out").iterdir())
        == expected_tables.split()
    )


def test_analysis_of_single_series_ignores_invalid_timestamp(spark, tmp_path):
    values = pd.Series(
        np.random.default_rng(2).integers(0, 99, 60),
        pd.date_range(MONDAY, periods=60, freq="h"),
    )
    lines = [f"{time},{value},1" for time, value in values.items()]
    (tmp_path / "series.csv").write_text(
        "\n".join(["timestamp,passenger_demand,taxi_demand", *lines, "junk,5,5"])
    )
    summary_df = run_analysis(
        read_hourly_series(spark, f"{tmp_path}/series.csv"), f"{tmp_path}/out"
    )
    assert summary_df.collect() == [approx_row(brute_force.study(values.astype(float)))]
