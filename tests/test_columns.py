"""Tests for row-level transformations."""

import math

from curbpulse.operators.columns import (
    after,
    downcast,
    from_month_start,
    map_batches,
    drop_after_cutoff,
    rename_measures,
)
from curbpulse.schema import PICKUP
from curbpulse.sources.tables import create_small_table
from tests.support import hour, collect_tuples


def test_downcast_nulls_and_flags_overflow(spark):
    rows = [
        (1, 2.7, 1),
        (2, math.nan, None),
        (3, 2147483647.9, 32768),
        (4, -math.inf, -32768),
    ]
    trips_df = spark.createDataFrame(
        rows, "id int, passenger_count double, VendorID bigint"
    )
    filled_df = downcast(trips_df, fill=0)
    assert filled_df.dtypes[1:3] == [
        ("passenger_count", "int"),
        ("VendorID", "smallint"),
    ]
    assert collect_tuples(filled_df) == [
        (1, 2, 1, False),
        (2, 0, 0, False),
        (3, 2**31 - 1, None, True),
        (4, None, -32768, True),
    ]
    assert collect_tuples(downcast(trips_df))[1] == (2, None, None, False)


def test_downcast_skips_missing_columns(spark):
    assert collect_tuples(
        downcast(spark.createDataFrame([(None,)], "vendorid bigint"), fill=0)
    ) == [(0, False)]


def test_map_batches_processes_each_row_once(spark):
    numbers_df = spark.range(100, numPartitions=7)
    squared_df = map_batches(
        numbers_df,
        lambda batch: batch.assign(square=batch.id**2),
        "id long, square long",
    )
    assert collect_tuples(squared_df) == [(number, number**2) for number in range(100)]


def test_rename_measures_skips_existing_target_column(spark):
    df = spark.createDataFrame(
        [(1, 2, 3)], "passenger_count int, passenger_demand int, vendorid int"
    )
    assert rename_measures(df).columns == [
        "passenger_count",
        "passenger_demand",
        "taxi_demand",
    ]


def test_time_filters_differ_in_boundary_and_null_handling(spark):
    df = create_small_table(
        spark,
        enumerate([hour(-1), hour(0), hour(1), None]),
        f"id int, {PICKUP} timestamp_ntz",
    )
    cutoff = str(hour(0))
    filtered_dfs = [
        from_month_start(df, cutoff),
        after(df, cutoff),
        drop_after_cutoff(df, cutoff, PICKUP),
    ]
    assert [
        [row[0] for row in collect_tuples(filtered_df)] for filtered_df in filtered_dfs
    ] == [[1, 2], [2], [0, 1, 3]]


def test_map_batches_preserves_nullable_bigint_precision(spark):
    df = create_small_table(
        spark, [(None, None), (2**53 + 1, hour(0))], "number bigint, time timestamp_ntz"
    ).coalesce(1)
    assert collect_tuples(map_batches(df, lambda batch: batch)) == collect_tuples(df)
