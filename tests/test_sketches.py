"""Tests that approximate queries stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbpulse.functions.clock import add_hours, timestamp_ntz_literal
from curbpulse.operators.sketches import approx_period_medians
from curbpulse.queries import profiling
from curbpulse.schema import (
    DISTANCE,
    DROPOFF,
    FARE,
    PICKUP,
    PICKUP_ZONE,
    SOURCE_FILE,
    TRIP_FIELDS,
)
from tests.support import MONDAY


@pytest.fixture(params=["awkward", "medium"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def trips(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/trips.parquet")


def finite_sorted(values: pd.Series) -> np.ndarray:
    return np.sort(values[np.isfinite(values)])


def is_within_rank_error(
    values: np.ndarray, estimate: float, probability: float, error: float
) -> bool:
    first_rank = np.searchsorted(values, estimate, "left") + 1
    last_rank = np.searchsorted(values, estimate, "right")
    low = math.floor((probability - error) * len(values))
    high = math.ceil((probability + error) * len(values))
    return max(first_rank, low) <= min(last_rank, high)


def test_approx_quantiles_are_within_rank_error(spark, data_dir, trips):
    values = {
        (file, column): finite_sorted(group[column])
        for file, group in trips.groupby(SOURCE_FILE)
        for column in (DISTANCE, FARE, "total_amount")
    }
    result = profiling.approx_trip_quantiles(spark, data_dir).collect()
    assert len(result) == 5 * sum(len(group) > 0 for group in values.values())
    for file, column, percent, n, estimate in result:
        assert n == len(values[file, column]) and is_within_rank_error(
            values[file, column], estimate, percent / 100, 0.001
        )


def test_approx_period_medians_are_within_rank_error(spark, data_dir, trips):
    fares = (
        trips[np.isfinite(trips[FARE])].dropna(subset=PICKUP).set_index(PICKUP)[FARE]
    )
    labels = {"hour": fares.index.floor("h")}
    for grain, freq in {"week": "W", "month": "M", "quarter": "Q"}.items():
        labels[grain] = fares.index.to_period(freq).end_time.floor("D")
    values = {
        (grain, label): np.sort(group)
        for grain in labels
        for label, group in fares.groupby(labels[grain])
    }
    result = profiling.approx_median_fare_rollups(spark, data_dir).collect()
    assert len(result) == len(values)
    for grain, label, n, median in result:
        assert n == len(values[grain, label]) and is_within_rank_error(
            values[grain, label], median, 0.5, 0.005
        )


def test_medians_stay_within_tolerance_when_merging_many_full_sketches(spark):
    id_col = F.col("id")
    df = spark.range(400_000).select(
        add_hours(timestamp_ntz_literal(str(MONDAY)), id_col % 40).alias("time"), id_col
    )
    result = approx_period_medians(df, "time", "id").collect()
    assert sorted(row.n for row in result) == [10_000] * 40 + [400_000] * 3
    assert [row.median for row in result] == pytest.approx(
        [200_000] * 43, abs=0.005 * 400_000
    )


def test_approx_iqr_fences_and_outlier_counts(spark, data_dir, trips):
    fares_by_zone = {
        zone: finite_sorted(group)
        for zone, group in trips[FARE].groupby(trips[PICKUP_ZONE].fillna(-1))
    }
    result = (
        profiling.approx_iqr_fences(spark, data_dir).fillna({PICKUP_ZONE: -1}).collect()
    )
    assert len(result) == sum(len(group) > 0 for group in fares_by_zone.values())
    for zone, n, q1, q3, lower, upper, n_outliers in result:
        fares = fares_by_zone[zone]
        assert is_within_rank_error(fares, q1, 0.25, 0.001) and is_within_rank_error(
            fares, q3, 0.75, 0.001
        )
        assert (n, lower, upper) == (
            len(fares),
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )
        assert n_outliers == np.sum((fares < lower) | (fares > upper))


def test_approx_distinct_counts_are_within_tolerance(
    spark, data_dir, trips, both_routes
):
    result = profiling.approx_distinct_trips(spark, data_dir).collect()
    assert len(result) == trips[SOURCE_FILE].nunique()
    for file, n_rows, *estimates in result:
        file_trips, cumulative_trips = (
            trips[trips[SOURCE_FILE] == file],
            trips[trips[SOURCE_FILE] <= file],
        )
        exact = [
            len(df.drop_duplicates(list(TRIP_FIELDS)))
            for df in (file_trips, cumulative_trips)
        ]
        assert n_rows == len(file_trips) and estimates == pytest.approx(
            exact, rel=0.02, abs=3
        )


def test_approx_duration_density_matches_gaussian_kde(spark, data_dir, trips):
    minutes = (
        ((trips[DROPOFF] - trips[PICKUP]) / pd.Timedelta(minutes=1))
        .dropna()
        .groupby(trips[SOURCE_FILE])
    )
    curves = (
        profiling.approx_duration_density(spark, data_dir)
        .orderBy("point")
        .toPandas()
        .groupby(SOURCE_FILE)
    )
    assert len(curves) == np.sum(minutes.nunique() > 1)
    for file, curve in curves:
        values = minutes.get_group(file).to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
        exact = (
            np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(math.tau)
        )
        assert curve.x.to_numpy() == pytest.approx(x)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=0.002 * exact.max())
