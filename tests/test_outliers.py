"""Tests for quantiles, IQR outlier filtering and the isolation forest."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbpulse.models.isolation import anomaly_scores, draw_samples, isolation_scores
from curbpulse.operators.outliers import drop_outliers, flag_outliers
from curbpulse.operators.peeling import flag_outliers_iteratively
from curbpulse.operators.quantiles import quantiles
from curbpulse.queries import distributions
from curbpulse.schema import MEASURES, PASSENGER_DEMAND, PICKUP, SERIES, TAXI_DEMAND
from curbpulse.sources.tables import create_small_table
from tests import brute_force
from tests.support import make_hourly_series, collect_tuples


def test_quantiles_match_numpy(spark, both_routes):
    rng = np.random.default_rng(0)
    samples = {"smooth": rng.normal(size=301), "tied": rng.integers(0, 3, 200)}
    samples |= {"pair": [1, 2], None: [-0.0, 0.0]}
    rows = [
        (key, float(value)) for key, values in samples.items() for value in values
    ] + [("pair", None)]
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "median": 0.5,
        "high": 0.875,
        "most": 1.0,
    }
    result_df = quantiles(
        create_small_table(spark, rows, "key string, value double"),
        ["key"],
        "value",
        probabilities,
    )
    assert {key: values for key, *values in result_df.collect()} == {
        key: pytest.approx(np.quantile(values, list(probabilities.values())))
        for key, values in samples.items()
    }


def test_second_measure_bounds_exclude_first_measure_outliers(spark, both_routes):
    series_df = make_hourly_series(
        spark, [10, 11, 12, 13, 14, 15, 16, 17, 1000], [1, 2, 3, 4, 5, 6, 7, 12, 100]
    )
    flagged = flag_outliers(series_df).orderBy(PICKUP).collect()
    assert [row.removed_by for row in flagged] == [None] * 7 + [
        "taxi_demand",
        "passenger_demand",
    ]
    assert flagged[0][-4:] == (6, 22, -2.5, 11.5)


def test_constant_measure_has_no_outliers(spark):
    assert drop_outliers(make_hourly_series(spark, [5] * 6)).count() == 6


@pytest.mark.parametrize("limit", [100_000, 160, 20])
def test_iterative_removal_matches_brute_force(spark, awkward, limit_groups, limit):
    limit_groups(limit)
    table = (
        pd.read_parquet(f"{awkward}/hourly_series.parquet")
        .dropna()
        .set_index([SERIES, PICKUP])
    )
    expected = {
        key: status
        for _, group in table.groupby(SERIES)
        for key, status in brute_force.find_outliers_iteratively(group).items()
    }
    result = distributions.iqr_filter_until_stable(spark, awkward).collect()
    assert len(result) == len(expected)
    assert {
        row[:2]: (row.removed_in_round, row.removed_by) for row in result
    } == expected


def test_heavy_tail_requires_multiple_iterations(spark, both_routes):
    measures = {
        PASSENGER_DEMAND: [int(1.7**step) for step in range(16)],
        TAXI_DEMAND: [3, 1, 40, 2] + [1, 2, 3] * 4,
    }
    expected = brute_force.find_outliers_iteratively(pd.DataFrame(measures))
    assert max(iteration or 0 for iteration, _ in expected.values()) >= 3
    flagged_df = flag_outliers_iteratively(
        make_hourly_series(spark, *measures.values())
    )
    assert [row[-2:] for row in collect_tuples(flagged_df)] == list(expected.values())


@pytest.mark.parametrize("limit", [8, 400])
def test_iterative_removal_weights_duplicate_values_by_frequency(
    spark, limit_groups, limit
):
    limit_groups(limit)
    rng = np.random.default_rng(4)
    measures = {name: rng.geometric(0.5, 500).tolist() for name in MEASURES}
    flagged_df = flag_outliers_iteratively(
        make_hourly_series(spark, *measures.values())
    )
    assert [row[-2:] for row in collect_tuples(flagged_df)] == list(
        brute_force.find_outliers_iteratively(pd.DataFrame(measures)).values()
    )


def _generate_hourly_demand(num_hours: int) -> tuple[list, list]:
    rng = np.random.default_rng(0)
    trips = rng.integers(100, 400, num_hours)
    return (trips * rng.normal(1.4, 0.05, num_hours)).astype(
        int
    ).tolist(), trips.tolist()


def test_isolation_forest_detects_spikes_and_multivariate_outliers(spark):
    passengers, trips = _generate_hourly_demand(600)
    anomalies = {10: (7000, 5000), 20: (0, 0), 30: (540, 105), 40: (150, 390)}
    for index, counts in {**anomalies, 50: (None, 200)}.items():
        passengers[index], trips[index] = counts
    scored = (
        isolation_scores(make_hourly_series(spark, passengers, trips))
        .orderBy(PICKUP)
        .toPandas()
    )
    assert set(scored.anomaly_score.nlargest(len(anomalies)).index) == set(anomalies)
    assert scored.is_outlier[
        list(anomalies)
    ].all() and scored.is_outlier.sum() < 0.02 * len(scored)
    assert scored.anomaly_score.isna().tolist() == [index == 50 for index in range(600)]


def test_isolation_scores_are_independent_of_partitioning(spark, limit_groups):
    series_df = make_hourly_series(spark, *_generate_hourly_demand(6000))
    expected = collect_tuples(isolation_scores(series_df))
    limit_groups(1000)
    assert collect_tuples(isolation_scores(series_df.repartition(3))) == expected
    assert len(expected) == 6000


def test_anomaly_scores_match_recursive_reference_implementation():
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(62, 2)), [[6, 6], [0, -5]]])

    def avg_path_length(size: int) -> float:
        return (
            2 * sum(1 / i for i in range(1, size)) - 2 * (size - 1) / size
            if size
            else 0
        )

    def sample_path_length(
        point: np.ndarray, node_points: np.ndarray, depth: int = 0
    ) -> float:
        if len(node_points) <= 1 or depth == 6:
            return depth + avg_path_length(len(node_points))
        axis = rng.integers(2)
        split = rng.uniform(node_points[:, axis].min(), node_points[:, axis].max())
        return sample_path_length(
            point,
            node_points[(node_points[:, axis] > split) == (point[axis] > split)],
            depth + 1,
        )

    expected = [
        0.5
        ** (
            np.mean([sample_path_length(x, points) for _ in range(300)])
            / avg_path_length(64)
        )
        for x in points[-12:]
    ]
    assert anomaly_scores(
        np.stack([points] * 64), points[-12:], seed=0
    ) == pytest.approx(expected, abs=0.05)


@pytest.mark.parametrize("values", [[7], [7] * 30])
def test_constant_series_has_neutral_anomaly_scores(spark, values):
    scores = [
        row.anomaly_score
        for row in isolation_scores(make_hourly_series(spark, values)).collect()
    ]
    assert scores == pytest.approx([0.5] * len(values))


def test_tree_sampling_covers_all_rows_of_long_series():
    draws = [draw_samples(20_000, 64, 256, seed) for seed in range(30)]
    assert len(np.unique(draws[0])) > 10_000 and len(np.unique(draws)) == 20_000
    assert all(len(set(sample)) == 256 for sample in draws[0])


def test_isolation_forest_query_scores_each_series_independently(
    spark, awkward, limit_groups
):
    scored_df = distributions.isolation_forest_outliers(spark, awkward)
    rows = collect_tuples(scored_df)
    assert len({row[0] for row in rows}) > 10
    assert all(
        (row[-2] is None) == (None in row[2:4]) and (row[-2] is None or 0 < row[-2] < 1)
        for row in rows
    )
    single_series_df = isolation_scores(
        scored_df.where(F.col(SERIES) == 2).drop("anomaly_score", "is_outlier"),
        [SERIES],
    )
    assert collect_tuples(single_series_df) == [row for row in rows if row[0] == 2]
    limit_groups(100)
    assert (
        collect_tuples(distributions.isolation_forest_outliers(spark, awkward)) == rows
    )
