"""Aggregate trips into hourly demand under three null-handling policies.

* zero: count every trip and truncate its passenger count, treating missing values as 0.
* forward fill: same as zero, after filling missing passenger counts from the previous trip.
* skip: ignore missing values and truncate passenger counts after summing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import hour_start
from curbpulse.functions.values import finite_or_null, whole_count
from curbpulse.operators.columns import from_month_start
from curbpulse.operators.grid import fill_gaps, time_ranges, trim_range_edges
from curbpulse.operators.groups import GroupStats, GroupKeys
from curbpulse.operators.missing import forward_fill
from curbpulse.operators.resample import aggregate_by_bucket, resample
from curbpulse.schema import (
    FARE,
    PASSENGER_DEMAND,
    PASSENGERS,
    PICKUP,
    SOURCE_FILE,
    TAXI_DEMAND,
    TIMESTAMP,
    TRIP_ORDER,
    VENDOR,
)
from curbpulse.workspace import materialize

DEMAND_FIELDS = (PICKUP, PASSENGERS, VENDOR)


def demand_aggregates() -> list[Column]:
    """Return the aggregate expressions for the zero policy."""
    return [
        F.sum(whole_count(PASSENGERS)).alias(PASSENGER_DEMAND),
        F.count("*").alias(TAXI_DEMAND),
    ]


def hourly_totals(trips: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Aggregate demand for each hour with a pickup, treating missing passenger counts as 0. Supports streaming."""
    return (
        trips.filter(F.isnotnull(PICKUP))
        .groupBy(*by, hour_start(PICKUP).alias(PICKUP))
        .agg(*demand_aggregates())
    )


def reported_totals(trips: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Sum non-missing passenger counts and count trips with a vendor for each hour with a pickup."""
    return aggregate_by_bucket(
        trips,
        {PASSENGER_DEMAND: ("whole_sum", PASSENGERS), TAXI_DEMAND: ("count", VENDOR)},
        by,
    )


def carry_forward(trips: DataFrame, by: GroupKeys, columns: Sequence[str]) -> DataFrame:
    """Select the group keys, sort columns and ``columns``, forward-filling null and non-finite values."""
    cleaned_df = trips.select(
        *by, *TRIP_ORDER, *(finite_or_null(name).alias(name) for name in columns)
    )
    return forward_fill(cleaned_df, by, TRIP_ORDER, columns)


def fill_gaps_and_trim_edges(
    totals: DataFrame, by: GroupKeys, keep_short: bool = True
) -> DataFrame:
    """Fill gaps in materialized hourly totals and drop each series' first and last hour, which may be incomplete."""
    return fill_gaps(
        totals,
        by,
        spans=trim_range_edges(time_ranges(totals, by), keep_short=keep_short),
    )


def monthly_series(file_totals: DataFrame, start: str | None = None) -> DataFrame:
    """Apply :func:`fill_gaps_and_trim_edges` per file, from the hour ``start`` or the start of the month in its name.

    Months start on an hour boundary, so filtering the totals is equivalent to filtering the trips and avoids
    parsing the file name for every trip.
    """
    return fill_gaps_and_trim_edges(from_month_start(file_totals, start), [SOURCE_FILE])


def resample_per_file(trips: DataFrame) -> DataFrame:
    """Compute gap-filled :func:`reported_totals` over each file's time range. An hour may appear in multiple files."""
    return fill_gaps(materialize(reported_totals(trips, [SOURCE_FILE])), [SOURCE_FILE])


def hourly_with_median_fare(
    trips: DataFrame, by: GroupKeys = (), hourly_groups: GroupStats | None = None
) -> DataFrame:
    """Compute gap-filled hourly passenger totals (not truncated), exact median fares and counts of trips with a vendor.

    ``hourly_groups`` optionally provides precomputed group stats for ``by`` and pickup hour.
    """
    aggregates = {
        PASSENGER_DEMAND: ("sum", finite_or_null(PASSENGERS)),
        FARE: ("median", finite_or_null(FARE)),
        TAXI_DEMAND: ("count", VENDOR),
    }
    return resample(trips, aggregates, by, buckets=hourly_groups)


def compare_null_policies(trips: DataFrame) -> DataFrame:
    """Compute demand under all three null-handling policies, side by side, for each hour with a pickup."""
    selected_df = trips.select(
        *TRIP_ORDER, VENDOR, PASSENGERS, finite_or_null(PASSENGERS).alias("_carried")
    )
    filled_df = forward_fill(selected_df, [], TRIP_ORDER, ["_carried"])
    aggregates = {
        "passengers_zero": ("sum", whole_count(PASSENGERS)),
        "passengers_ffill": ("sum", whole_count("_carried")),
        "passengers_skip": ("whole_sum", PASSENGERS),
        "trips_all": ("count", F.lit(1)),
        "trips_with_vendor": ("count", VENDOR),
    }
    return aggregate_by_bucket(filled_df, aggregates)


def find_file_overlaps(trips: DataFrame) -> DataFrame:
    """Find hours covered by multiple files and count the trips lost by deduplicating to the first file's row."""
    grouped_by_hour = resample_per_file(trips).groupBy(F.col(PICKUP).alias(TIMESTAMP))
    coverage_df = grouped_by_hour.agg(
        F.count("*").alias("n_files"),
        F.min(SOURCE_FILE).alias("first_file"),
        F.min_by(TAXI_DEMAND, SOURCE_FILE).alias("kept_trips"),
        F.sum(TAXI_DEMAND).alias("total_trips"),
    )
    return coverage_df.filter(F.col("n_files") > 1).withColumn(
        "lost_trips", F.col("total_trips") - F.col("kept_trips")
    )
