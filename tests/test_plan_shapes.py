"""Tests that physical plans scale to large inputs: pushdown, shuffles, broadcasts and skew handling."""

import functools
import itertools
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import EPOCH, add_hours, timestamp_ntz_literal
from curbpulse.models.evaluation import weekly_model_error
from curbpulse.models.features import feature_table
from curbpulse.models.isolation import isolation_scores
from curbpulse.operators.autocorrelation import autocorrelations
from curbpulse.operators.columns import after, from_month_start
from curbpulse.operators.demand import hourly_totals
from curbpulse.operators.distribution import kernel_density
from curbpulse.operators.groups import GroupStats
from curbpulse.operators.ordering import head
from curbpulse.operators.outliers import drop_outliers, flag_outliers
from curbpulse.operators.seasonality import weekly_profile
from curbpulse.operators.sketches import approx_fences
from curbpulse.operators.trend import with_hourly_trend
from curbpulse.operators.zones import hotspots
from curbpulse.plans.intake import with_validation_status
from curbpulse.schema import (
    DISTANCE,
    FARE,
    PASSENGER_DEMAND,
    PICKUP,
    PICKUP_ZONE,
    ROW_SEQ,
    SERIES,
    SOURCE_FILE,
    TAXI_DEMAND,
)
from curbpulse.settings import GROUP_LIMIT_SETTING, HISTORY_CUTOFF
from curbpulse.sources.exports import parse_exports
from curbpulse.sources.tables import read_table, table_path
from curbpulse.sources.trips import read_trip_files
from tests.support import assert_same_table, hour, get_physical_plan, write_parquet_file


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_hourly_totals_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, small
):
    totals_df = hourly_totals(
        after(read_trip_files(spark, table_path(small, "trips")), HISTORY_CUTOFF),
        [SOURCE_FILE],
    )
    plan = get_physical_plan(totals_df)
    assert (
        "struct<source_file:string,tpep_pickup_datetime:timestamp_ntz,passenger_count:double>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(tpep_pickup_datetime", plan)
    assert (
        "partial_sum" in plan
        and "Python" not in plan
        and count_shuffles(totals_df) == 1
    )


def test_month_filter_is_pushed_down_for_single_file(spark, tmp_path):
    write_parquet_file(
        tmp_path / "trips_2025-01.parquet", f"{PICKUP} timestamp_ntz", [(hour(0),)]
    )
    plan = get_physical_plan(from_month_start(read_trip_files(spark, str(tmp_path))))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01T00:00)" in plan


@pytest.mark.parametrize(
    "operator", [drop_outliers, feature_table, autocorrelations, isolation_scores]
)
def test_short_series_are_shuffled_once(spark, small, operator):
    assert (
        count_shuffles(operator(read_table(spark, small, "hourly_series"), [SERIES]))
        == 1
    )


def test_drop_outliers_does_not_shuffle_rows_of_large_groups(
    spark, small, limit_groups
):
    limit_groups(50)
    filtered_df = drop_outliers(
        read_table(spark, small, "trips"), [PICKUP_ZONE], [DISTANCE, FARE]
    )
    union_lines = get_physical_plan(filtered_df).split("Union\n")[1].splitlines()
    small_zones_plan = "\n".join(
        itertools.takewhile(lambda line: line.lstrip().startswith(":"), union_lines)
    )
    large_zones_plan = "\n".join(
        itertools.dropwhile(lambda line: line.lstrip().startswith(":"), union_lines)
    )
    assert (
        count_shuffles(filtered_df) == 1
        and "Exchange hashpartitioning" in small_zones_plan
    )
    assert "FileScan" in large_zones_plan and not re.search(
        r"\bExchange |percentile", large_zones_plan
    )


@pytest.fixture
def cramped(spark):
    """Return a session where every table exceeds the broadcast threshold and even small partitions count as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(GROUP_LIMIT_SETTING, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


def test_joins_respect_auto_broadcast_threshold(cramped, small):
    trips, zones = (read_table(cramped, small, name) for name in ("trips", "zones"))
    assert "Broadcast" not in get_physical_plan(
        with_validation_status(trips, zones)
    ) + get_physical_plan(hotspots(trips, zones))


def make_skewed_series(spark) -> DataFrame:
    """Build about a thousand short series plus one hot key that holds a third of all rows."""
    row_id = F.col("id")
    return spark.range(60_000, numPartitions=8).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id % 997).alias(SERIES),
        add_hours(timestamp_ntz_literal(EPOCH), row_id).alias(PICKUP),
        F.xxhash64(row_id).alias(PASSENGER_DEMAND),
        F.floor(1000 / (F.pmod(F.xxhash64(row_id), F.lit(99)) + 1)).alias(TAXI_DEMAND),
    )


@pytest.mark.parametrize("operator", [flag_outliers, feature_table, weekly_profile])
def test_splitting_hot_key_among_many_short_series_preserves_results(
    spark, limit_groups, operator
):
    series_df = make_skewed_series(spark)
    limit_groups(10**6)
    expected = operator(series_df, [SERIES]).toArrow()
    limit_groups(500)
    assert GroupStats.of(series_df, [SERIES]).many_and_mixed
    assert_same_table(operator(series_df, [SERIES]).toArrow(), expected)


@pytest.mark.parametrize(
    "operator",
    [
        drop_outliers,
        with_hourly_trend,
        weekly_model_error,
        functools.partial(approx_fences, value=PASSENGER_DEMAND),
        functools.partial(kernel_density, value=PASSENGER_DEMAND, bins_per_bandwidth=8),
    ],
)
def test_uses_skew_join_when_series_stats_cannot_be_broadcast(cramped, operator):
    result_df = operator(make_skewed_series(cramped), [SERIES])
    result_df.toArrow()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_head_applies_group_limit_before_shuffle(spark, small):
    first_trips_df = head(read_table(spark, small, "trips"), [SOURCE_FILE], [ROW_SEQ])
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(first_trips_df))


def test_exports_are_parsed_without_a_shuffle(spark, small):
    assert [
        count_shuffles(df)
        for df in parse_exports(read_table(spark, small, "hourly_files"))
    ] == [0, 0]
