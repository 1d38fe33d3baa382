"""Tests for resampling, gap filling and time grids."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbpulse.functions.clock import PERIODS
from curbpulse.operators.grid import fill_gaps, time_grid, time_ranges
from curbpulse.operators.resample import resample
from curbpulse.schema import HOURLY_SCHEMA, PASSENGER_DEMAND
from curbpulse.sources.tables import create_small_table
from tests.support import hour, make_hourly_series, collect_tuples

PANDAS_RULES = {"hour": "h", "week": "W", "month": "ME", "quarter": "QE"}
EVENTS = st.lists(
    st.tuples(
        st.datetimes(datetime(2024, 11, 1), datetime(2025, 4, 5)),
        st.none() | st.integers(-99, 99),
    ),
    min_size=3,
    max_size=12,
)


@pytest.mark.parametrize("grain", PANDAS_RULES)
@settings(max_examples=3, deadline=None, derandomize=True)
@given(EVENTS)
def test_resample_matches_pandas(spark, grain, events):
    aggregates = ["sum", "count", "median"]
    df = create_small_table(spark, events, "time timestamp_ntz, value int")
    result_df = resample(
        df,
        {agg: (agg, "value") for agg in aggregates},
        time="time",
        period=PERIODS[grain],
    )
    actual = result_df.orderBy("time").toPandas()
    times, values = zip(*events)
    expected = (
        pd.Series(values, times, dtype=float)
        .resample(PANDAS_RULES[grain])
        .agg(aggregates)
    )
    assert pd.to_datetime(actual.time).tolist() == expected.index.tolist()
    np.testing.assert_array_equal(
        actual[aggregates].to_numpy(float), expected.to_numpy(float)
    )


def test_unknown_aggregate_error_includes_name(spark):
    with pytest.raises(ValueError, match="mode"):
        resample(make_hourly_series(spark, [1]), {"most": ("mode", PASSENGER_DEMAND)})


def test_fill_gaps_preserves_nulls_and_drops_unaligned_rows(spark):
    df = spark.createDataFrame(
        [(hour(0), None, 1), (hour(1.5), 9, 9), (hour(3), 4, 2), (None, 9, 9)],
        HOURLY_SCHEMA,
    )
    assert collect_tuples(fill_gaps(df, marker="added")) == [
        (hour(0), None, 1, False),
        (hour(1), 0, 0, True),
        (hour(2), 0, 0, True),
        (hour(3), 4, 2, False),
    ]


def test_multi_decade_grid_is_balanced_across_partitions(spark):
    bounds_df = spark.createDataFrame(
        [(hour(0), 1, 1), (hour(200_000), 1, 1)], HOURLY_SCHEMA
    )
    sizes = [
        row["count"]
        for row in time_grid(time_ranges(bounds_df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 200_001
    assert max(sizes) < 200_001 / 4
