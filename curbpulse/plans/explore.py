"""Exploratory profiling of raw trip files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import (
    hour_start,
    hours_between,
    minutes_between,
    month_start,
)
from curbpulse.functions.parsing import month_in_name
from curbpulse.operators.columns import with_trip_times
from curbpulse.operators.demand import DEMAND_FIELDS, hourly_with_median_fare
from curbpulse.operators.groups import GroupStats, GroupKeys, null_safe_join
from curbpulse.operators.profile import COLUMN_NAME, describe, table_info
from curbpulse.operators.running import slice_groups, last_seen, with_running_aggregates
from curbpulse.reporting import log_rows, step
from curbpulse.schema import DROPOFF, FARE, PICKUP, ROW_SEQ, SOURCE_FILE
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.trips import Source, TripFiles
from curbpulse.workspace import materialize


def pickup_totals(trips: DataFrame, file_keys: GroupKeys = (SOURCE_FILE,)) -> DataFrame:
    """Aggregate each file by two grouping sets: pickup ``_hour`` and ``_slice`` of consecutive trips.

    ``_slice`` is null in the hourly rows. Each pickup is compared with the previous one only within its slice.
    """
    trip_times = trips.select(
        SOURCE_FILE, ROW_SEQ, PICKUP, minutes_between(PICKUP, DROPOFF).alias("_minutes")
    )
    sliced, slice_keys = slice_groups(trip_times, file_keys, [ROW_SEQ], "_slice")
    return (
        with_running_aggregates(
            sliced, slice_keys, [ROW_SEQ], _previous=last_seen(PICKUP)
        )
        .withColumn("_hour", hour_start(PICKUP))
        .groupingSets(
            [[SOURCE_FILE, "_hour"], [SOURCE_FILE, "_slice"]],
            SOURCE_FILE,
            "_hour",
            "_slice",
        )
        .agg(
            F.count("*").alias("_trips"),
            F.min(PICKUP).alias("_first"),
            F.max(PICKUP).alias("_last"),
            F.count_if(F.col(PICKUP) < F.col("_previous")).alias("_out_of_order"),
            F.sum("_minutes").alias("_minutes"),
            F.count("_minutes").alias("_timed"),
            F.max(F.when(F.isnull("_previous"), F.col(PICKUP))).alias("_opening"),
            F.max_by(PICKUP, F.when(F.isnotnull(PICKUP), F.col(ROW_SEQ))).alias(
                "_closing"
            ),
        )
    )


def _count_out_of_order_slices(totals: DataFrame) -> DataFrame:
    """Count the slices in each file whose first pickup is earlier than the previous slice's last pickup."""
    previous_pickup = F.lag("_closing").over(
        Window.partitionBy(SOURCE_FILE).orderBy("_slice")
    )
    slices = totals.dropna(subset=["_slice", "_opening"]).withColumn(
        "_previous", previous_pickup
    )
    return slices.groupBy(SOURCE_FILE).agg(
        F.count_if(F.col("_opening") < F.col("_previous")).alias("_steps_back")
    )


def pickup_summary(
    trips: DataFrame,
    file_keys: GroupKeys = (SOURCE_FILE,),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Summarize each file's time range, empty hours, out-of-month and out-of-order pickups, and mean trip duration.

    Pass a materialized :func:`pickup_totals` result as ``totals`` to avoid recomputing it.
    """
    if totals is None:
        totals = materialize(pickup_totals(trips, file_keys))
    hourly = totals.filter(F.isnull("_slice"))
    file_month = month_start(month_in_name(SOURCE_FILE))

    def count_trips_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_trips")).otherwise(0))

    spanned_hours = hours_between(F.min("_hour"), F.max("_hour")) + 1
    summary = hourly.groupBy(SOURCE_FILE).agg(
        F.sum("_trips").alias("n_rows"),
        count_trips_where(F.isnull("_hour")).alias("n_no_pickup"),
        F.min("_first").alias("first_pickup"),
        F.max("_last").alias("last_pickup"),
        F.coalesce(spanned_hours - F.count("_hour"), F.lit(0)).alias("n_empty_hours"),
        F.when(
            file_month.isNotNull(), count_trips_where(month_start("_hour") < file_month)
        ).alias("n_before_month"),
        F.when(
            file_month.isNotNull(), count_trips_where(month_start("_hour") > file_month)
        ).alias("n_after_month"),
        F.sum("_out_of_order").alias("n_out_of_order"),
        F.try_divide(F.sum("_minutes"), F.sum("_timed")).alias("mean_duration_min"),
    )
    out_of_order_count = F.col("n_out_of_order") + F.coalesce("_steps_back", F.lit(0))
    joined = null_safe_join(summary, _count_out_of_order_slices(totals), [SOURCE_FILE])
    return joined.withColumn("n_out_of_order", out_of_order_count).drop("_steps_back")


@step("exploration")
def run_explore(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Profile every trip file, and sum each up in one row of ``summary.parquet``.

    Also stored: ``columns`` (types and fill), ``statistics``, ``hourly`` (demand and median fare) and
    ``trips`` (with duration and calendar fields).
    """
    files = TripFiles(spark, source, (*DEMAND_FIELDS, DROPOFF, FARE))
    summary = files.process(lambda trips: _explore(trips, output))
    files.report(output)
    log_rows("trip file", summary)
    return summary


def _explore(trips: DataFrame, output: str) -> DataFrame:
    data_cols = trips.drop(ROW_SEQ, SOURCE_FILE).columns
    column_info = write_parquet(
        table_info(trips, data_cols, [SOURCE_FILE]), f"{output}/columns.parquet"
    )
    row_counts = column_info.filter(F.col("position") == 0).select(
        SOURCE_FILE, F.col("n_rows").alias("count")
    )
    file_stats = GroupStats.from_counts(row_counts, [SOURCE_FILE])
    statistics, pickup_stats, _ = run_concurrently(
        trips.sparkSession,
        lambda: write_parquet(
            describe(trips, data_cols, file_stats, row_counts),
            f"{output}/statistics.parquet",
        ),
        lambda: _write_hourly_and_summarize(trips, file_stats, output),
        lambda: write_parquet(with_trip_times(trips), f"{output}/trips.parquet"),
    )
    median_fares = statistics.filter(F.col(COLUMN_NAME) == FARE).select(
        SOURCE_FILE, F.col("median").alias("median_fare")
    )
    return write_parquet(
        pickup_stats.join(median_fares, SOURCE_FILE), f"{output}/summary.parquet"
    )


def _write_hourly_and_summarize(
    trips: DataFrame, file_stats: GroupStats, output: str
) -> DataFrame:
    """Write the hourly table and return the pickup summary, reusing the same hourly trip counts for both."""
    totals = materialize(pickup_totals(trips, file_stats))
    hourly_counts = totals.filter(F.isnotnull("_hour")).withColumnRenamed(
        "_trips", "count"
    )
    hour_stats = GroupStats.from_counts(hourly_counts, [SOURCE_FILE, PICKUP])
    write_parquet(
        hourly_with_median_fare(trips, file_stats, hour_stats),
        f"{output}/hourly.parquet",
    )
    return pickup_summary(trips, file_stats, totals)
