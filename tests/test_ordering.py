"""Tests for row positions, running aggregates and rolling windows, with and without group splitting."""

import collections
import math
from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbpulse.operators.groups import GroupStats
from curbpulse.operators.missing import forward_fill
from curbpulse.operators.ordering import (
    drop_positions,
    head,
    select_positions,
    sort_by_time,
    tail,
    trim_edges,
    with_position,
)
from curbpulse.operators.running import (
    greatest_seen,
    last_seen,
    running_sum,
    with_running_aggregates,
)
from curbpulse.operators.windows import BLOCK_HOURS, with_hour_lags, with_rolling_stats
from curbpulse.schema import PICKUP
from curbpulse.sources.tables import create_small_table
from tests.support import hour, make_hourly_series, get_physical_plan, collect_tuples

SCHEMA = "id int, key string, time int, value int"
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "", None]),
        st.none() | st.integers(-3, 3),
        st.none() | st.integers(-9, 9),
    ),
    min_size=12,
    max_size=60,
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(ROWS)
def test_running_aggregates_match_brute_force(spark, both_routes, rows):
    rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    expected = {}
    values_by_key = collections.defaultdict(list)
    for row_id, key, _, value in sorted(
        rows, key=lambda row: (row[2] is None, row[2], row[0])
    ):
        preceding = values_by_key[key]
        expected[row_id] = (
            (preceding[-1], max(preceding), sum(preceding))
            if preceding
            else (None, None, None)
        )
        preceding += [] if value is None else [value]

    aggregates = {
        "last": last_seen("value"),
        "greatest": greatest_seen("value"),
        "total": running_sum("value"),
    }
    result_df = with_running_aggregates(
        create_small_table(spark, rows, SCHEMA), ["key"], ["time", "id"], **aggregates
    )
    assert collect_tuples(result_df, "id") == [
        (*row, *expected[row[0]]) for row in rows
    ]


def test_skewed_key_and_timestamp_are_balanced_across_partitions(spark, limit_groups):
    limit_groups(1000)
    row_id = F.col("id")
    df = spark.range(30_000).withColumns(
        {
            "key": F.when(row_id < 20_000, -1).otherwise(row_id),
            "time": F.when(row_id % 2 == 0, row_id),
        }
    )
    result = (
        with_position(df, ["key"], ["time", "id"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result.task.value_counts().max() < 30_000 / 4
    assert result[result.key == -1].sort_values(
        ["time", "id"]
    ).position.tolist() == list(range(20_000))


def test_with_position_handles_empty_input_with_precomputed_stats(spark, limit_groups):
    limit_groups(10)
    df = spark.range(100)
    assert with_position(df.where("id > 100"), GroupStats.of(df, []), ["id"]).isEmpty()


def test_window_rejects_oversized_group(spark, limit_groups):
    limit_groups(10)
    with pytest.raises(ValueError, match="too large for one task"):
        GroupStats.of(spark.range(11), []).window()


def test_forward_fill_handles_long_gaps_and_is_idempotent(spark, both_routes):
    values = [None, math.nan, 1.5, *[None, math.nan] * 40, 2.0, None]
    filled_df = forward_fill(
        create_small_table(spark, enumerate(values), "id int, value double"),
        [],
        ["id"],
        ["value"],
    )
    assert [value for _, value in collect_tuples(filled_df)] == [
        None,
        None,
        *[1.5] * 81,
        2.0,
        2.0,
    ]
    assert collect_tuples(
        forward_fill(filled_df, [], ["id"], ["value"])
    ) == collect_tuples(filled_df)


@pytest.mark.parametrize(("null_run", "scans"), [(0, 1), (15_000, 2)])
def test_forward_fill_scans_twice_only_for_long_null_runs(
    spark, limit_groups, null_run, scans
):
    limit_groups(1000)
    row_id = F.col("id")
    has_value = (row_id % 7 > 0) & ~row_id.between(5000, 5000 + null_run)
    df = spark.range(30_000).withColumns(
        {"a": F.when(has_value, row_id), "b": F.when(row_id % 11 > 0, row_id)}
    )
    filled_df = forward_fill(df, [], ["id"], ["a", "b"])
    assert get_physical_plan(filled_df).count("Range (") == scans
    result = (
        filled_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("id", ignore_index=True)
    )
    assert result.pop("task").value_counts().max() < 30_000 / 4
    pd.testing.assert_frame_equal(result, df.toPandas().ffill())


@pytest.mark.parametrize("n", [3, 1500])
def test_head_and_tail(spark, limit_groups, n):
    limit_groups(100)
    df = spark.range(2000).withColumn("id", F.col("id") * 2)
    assert collect_tuples(head(df, [], ["id"], n)) == [
        (2 * position, position) for position in range(n)
    ]
    assert collect_tuples(tail(df, [], ["id"], n)) == [
        (2 * position, position) for position in range(2000 - n, 2000)
    ]


def test_select_and_drop_positions_order_nulls_last(spark):
    df = spark.createDataFrame([(None,), (30,), (10,), (20,)], "time int")
    assert collect_tuples(
        select_positions(df, [], ["time"], [0, 3, 9]), "position"
    ) == [(10, 0), (None, 3)]
    assert collect_tuples(drop_positions(df, [], ["time"], [0, 3, 9])) == [(20,), (30,)]


def test_trim_edges_preserves_short_series_only_with_keep_short(spark):
    df = spark.createDataFrame(
        [(size, time) for size in (1, 2, 3) for time in range(size)],
        "size int, time int",
    )
    assert collect_tuples(trim_edges(df, ["size"], ["time"])) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 1),
    ]
    assert collect_tuples(trim_edges(df, ["size"], ["time"], keep_short=False)) == [
        (3, 1)
    ]


def test_sort_by_time_orders_nulls_last(spark):
    expected = [(1, hour(0)), (1, hour(1)), (1, None), (2, hour(0))]
    df = spark.createDataFrame(expected[::-1], "key int, timestamp timestamp_ntz")
    assert sort_by_time(df, ["key"]).collect() == expected


def test_rolling_stats_require_full_window(spark, both_routes):
    series_df = make_hourly_series(spark, [*range(1, 26), None])
    stats = collect_tuples(
        with_rolling_stats(series_df).select(PICKUP, "rolling_mean", "rolling_std")
    )
    assert [row[1] for row in stats] == [None] * 23 + [12.5, 13.5, None]
    assert [row[2] for row in stats[23:25]] == pytest.approx([7.0710678] * 2)


def test_hour_lags_cross_block_boundaries(spark):
    start = datetime(1970, 1, 1) + timedelta(hours=BLOCK_HOURS - 20)
    steps = [step for step in range(50) if step != 10]
    rows = [(start + timedelta(hours=step), step) for step in steps]
    lagged_df = with_hour_lags(
        spark.createDataFrame(rows, f"{PICKUP} timestamp_ntz, step int"),
        [],
        "step",
        [1, 24],
    )
    lookup = dict(zip(steps, steps))
    assert collect_tuples(lagged_df.drop(PICKUP)) == [
        (step, lookup.get(step - 1), lookup.get(step - 24)) for step in steps
    ]
