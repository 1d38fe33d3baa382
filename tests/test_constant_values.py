"""Tests that constant columns are detected across multiple files, where the merged variance is not exactly 0."""

from datetime import timedelta

import pytest

from curbpulse.plans.analyze import run_analysis
from curbpulse.queries import distributions, modelling, places, profiling, series
from curbpulse.schema import (
    DROPOFF,
    FARE,
    PICKUP,
    PICKUP_ZONE,
    ROW_SEQ,
    SERIES,
    SERIES_SCHEMA,
    SOURCE_FILE,
    TRIPS_SCHEMA,
)
from curbpulse.settings import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_SETTING
from curbpulse.sources.tables import read_table
from tests.support import ts, write_parquet_file

# Lags are computed in blocks of hours; this timestamp falls on a block boundary.
BLOCK_BOUNDARY = ts("2025-02-19 16:00")
DAILY, HOURLY = 1, 2


@pytest.fixture(scope="module")
def constant(tmp_path_factory) -> str:
    """Write a daily series at 01:00, an hourly series and hourly trips, each with 49 rows in each of two files."""
    data_dir = tmp_path_factory.mktemp("constant")
    for part, offsets in enumerate([range(-49, 0), range(49)]):
        hours = {offset: BLOCK_BOUNDARY + timedelta(hours=offset) for offset in offsets}
        rows = [
            (
                DAILY,
                ts("2025-05-01 01:00") + timedelta(days=offset),
                offset % 7 + 9 * part,
                1,
            )
            for offset in offsets
        ]
        rows += [(HOURLY, time, 1, 1) for time in hours.values()]
        write_parquet_file(
            data_dir / "hourly_series.parquet" / f"{part}.parquet", SERIES_SCHEMA, rows
        )
        base_trip = {SOURCE_FILE: "trips_2025-02.parquet", PICKUP_ZONE: 1, FARE: 0.9}
        trips = [
            base_trip | {ROW_SEQ: n, PICKUP: time, DROPOFF: time + timedelta(minutes=1)}
            for n, time in hours.items()
        ]
        write_parquet_file(
            data_dir / "trips.parquet" / f"{part}.parquet", TRIPS_SCHEMA, trips
        )
    return str(data_dir)


@pytest.fixture(params=[DEFAULT_GROUP_LIMIT, 40], ids=["whole groups", "split groups"])
def apart(spark, request):
    """Return a session with AQE partition coalescing disabled, so small partitions stay separate like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(GROUP_LIMIT_SETTING, request.param)
    return session


@pytest.mark.parametrize(
    ("query", "rows", "column", "values"),
    [
        (
            series.trend_fit,
            f"series_id = {DAILY}",
            "coalesce(slope, intercept)",
            {None},
        ),
        (series.trend_line, f"series_id = {DAILY}", "trend", {None}),
        (series.autocorrelation_full, f"series_id = {HOURLY}", "acf", {None}),
        (series.acf_bartlett, f"series_id = {HOURLY}", "coalesce(acf, band)", {None}),
        (distributions.kernel_density, f"series_id = {HOURLY}", "density", set()),
        (profiling.approx_duration_density, "true", "density", set()),
        (modelling.encode_scale_trips, "true", "fare_z", {0.0}),
        (modelling.baseline_forecast_errors, f"series_id = {HOURLY}", "r2", {None}),
        (
            modelling.select_demand_features,
            f"series_id = {HOURLY}",
            "correlation",
            {None},
        ),
        (places.zone_seasonality, "true", "acf", {None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_treat_constant_input_as_zero_variance(
    apart, constant, query, rows, column, values
):
    assert {
        row[0]
        for row in query(apart, constant).filter(rows).selectExpr(column).collect()
    } == values


def test_analysis_returns_null_trend_for_constant_hour_of_day(
    spark, constant, tmp_path
):
    summary_df = run_analysis(
        read_table(spark, constant, "hourly_series"), str(tmp_path), [SERIES]
    )
    assert summary_df.filter(f"series_id = {DAILY}").select(
        "n", "slope", "intercept"
    ).collect() == [(98, None, None)]
