"""Tests that the exploration job reuses counts across output tables and checks row order in files it must split."""

import math

from curbpulse.operators.demand import hourly_with_median_fare
from curbpulse.operators.profile import describe, table_info
from curbpulse.plans.explore import pickup_summary, run_explore
from curbpulse.schema import (
    FARE,
    PICKUP,
    ROW_SEQ,
    SOURCE_FILE,
    TRIP_FIELDS,
    TRIPS_SCHEMA,
)
from curbpulse.settings import GROUP_LIMIT_SETTING
from tests.support import assert_same_table, hour, collect_tuples, write_parquet_file


def write_trips(directory, trips: list[tuple]) -> str:
    rows = [dict(zip((SOURCE_FILE, ROW_SEQ, PICKUP, FARE), trip)) for trip in trips]
    write_parquet_file(directory / "raw.parquet", TRIPS_SCHEMA, rows)
    return f"{directory}/raw.parquet"


def test_exploration_avoids_redundant_scans_of_large_file(spark, tmp_path, plans_run):
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, 20)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    source = write_trips(tmp_path, [("a", i, hour(i), 1.0) for i in range(100)])
    run_explore(session, source, f"{tmp_path}/out")
    # One scan for each of the five output tables, plus one to compute the slice boundaries.
    assert sum(plan.count(source) for plan in plans_run) == 6


def test_counts_out_of_order_pickups_across_slices_and_nulls(
    spark, tmp_path, both_routes
):
    trips = [
        *(("falling", i * 10**12, hour(-i / 10)) for i in range(40)),
        *(("hollow", i, hour(-i) if i in (0, 59) else None) for i in range(60)),
        *(("twice", i // 2, hour(i // 2 % 5)) for i in range(40)),
        *(("undated", i, None) for i in range(20)),
        *((None, i, hour(i)) for i in range(20)),
        (None, None, hour(0)),
    ]
    summary_df = pickup_summary(spark.read.parquet(write_trips(tmp_path, trips[::-1])))
    assert collect_tuples(
        summary_df.select(
            SOURCE_FILE, "n_rows", "n_no_pickup", "n_empty_hours", "n_out_of_order"
        )
    ) == [
        (None, 21, 0, 0, 1),
        ("falling", 40, 0, 0, 39),
        ("hollow", 60, 58, 58, 1),
        ("twice", 40, 0, 0, 3),
        ("undated", 20, 20, 0, 0),
    ]


def test_tables_built_from_shared_counts_match_standalone_operators(
    spark, tmp_path, both_routes
):
    edge_cases = [
        ("a", 0, hour(3), math.nan),
        ("undated", 1, None, None),
        (None, 2, hour(0), 2.0),
    ] * 2
    source = write_trips(
        tmp_path, edge_cases + [("a", i, hour(0), float(i)) for i in range(3, 33)]
    )
    run_explore(spark, source, f"{tmp_path}/out")
    trips_df = spark.read.parquet(source)
    expected = {
        "columns": table_info(trips_df, TRIP_FIELDS, [SOURCE_FILE]),
        "statistics": describe(trips_df, TRIP_FIELDS, [SOURCE_FILE]),
        "hourly": hourly_with_median_fare(trips_df, [SOURCE_FILE]),
    }
    for name, expected_df in expected.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/out/{name}.parquet").toArrow(),
            expected_df.toArrow(),
        )


def test_empty_file_returns_empty_summary(spark, tmp_path):
    assert run_explore(spark, write_trips(tmp_path, []), f"{tmp_path}/out").isEmpty()
