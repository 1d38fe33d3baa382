"""Exact and approximate data profiling queries for raw trips."""

from pyspark.sql import DataFrame, SparkSession

from curbpulse.functions.clock import minutes_between
from curbpulse.operators import profile, sketches
from curbpulse.operators.distribution import kernel_density
from curbpulse.operators.drift import population_stability
from curbpulse.operators.duplicates import repeats_per_file
from curbpulse.operators.ordering import preview
from curbpulse.plans.explore import run_explore
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import (
    DISTANCE,
    DROPOFF,
    FARE,
    PASSENGERS,
    PICKUP,
    PICKUP_ZONE,
    ROW_SEQ,
    SOURCE_FILE,
    TRIP_FIELD_TYPES,
    TRIP_FIELDS,
)
from curbpulse.sources.tables import read_table, table_path
from curbpulse.workspace import new_scratch_path


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def explore_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completeness, out-of-order rows and out-of-month pickups, with one row per trip file."""
    return run_explore(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "exploration")
    )


EXPLORE_TRIP_FILES_SQL = f"""
    SELECT source_file, count(*) AS n_rows, count(*) - count(pickup) AS n_no_pickup,
           min(pickup) AS first_pickup, max(pickup) AS last_pickup,
           coalesce(date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT ts), 0) AS n_empty_hours,
           CASE WHEN own_month IS NOT NULL THEN count(*) FILTER (pickup < own_month) END AS n_before_month,
           CASE WHEN own_month IS NOT NULL THEN count(*) FILTER (pickup >= own_month + INTERVAL 1 MONTH) END
               AS n_after_month,
           count(*) FILTER (pickup < previous) AS n_out_of_order,
           avg((epoch_us(tpep_dropoff_datetime) - epoch_us(pickup)) / 6e7) AS mean_duration_min,
           median(fare_amount) FILTER (isfinite(fare_amount)) AS median_fare
    FROM (SELECT *, tpep_pickup_datetime AS pickup, {sql.PICKUP_HOUR} AS ts, {sql.FILE_MONTH} AS own_month,
                 lag(tpep_pickup_datetime IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_seq) AS previous
          FROM trips)
    GROUP BY source_file, own_month"""


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip column's data type and non-null count, with the table's row and column counts."""
    return profile.table_info(_trips(spark, data_dir), TRIP_FIELDS)


TABLE_INFO_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{dtype}' AS dtype, count({name}) AS non_null,
               count(*) AS n_rows, 20 AS n_columns FROM {sql.NORMALIZED_TRIPS}"""
    for position, (name, dtype) in enumerate(TRIP_FIELD_TYPES.items())
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per trip column and source file."""
    return profile.null_counts(_trips(spark, data_dir), TRIP_FIELDS, [SOURCE_FILE])


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT source_file, '{name}' AS column_name, count(*) - count({name}) AS n_null, count(*) AS n_rows
        FROM {sql.NORMALIZED_TRIPS} GROUP BY source_file"""
    for name in TRIP_FIELDS
)


def column_null_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of null counts per trip column, to help detect columns that are null together."""
    return profile.column_null_histogram(_trips(spark, data_dir), TRIP_FIELDS)


COLUMN_NULL_HISTOGRAM_SQL = f"""
    SELECT n_rows - non_null AS n_null, count(*) AS n_columns FROM ({TABLE_INFO_SQL}) GROUP BY n_null"""


def row_null_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of null counts per trip row."""
    return profile.row_null_histogram(_trips(spark, data_dir), TRIP_FIELDS)


ROW_NULL_HISTOGRAM_SQL = f"""
    SELECT {sql.NULL_TRIP_FIELDS} AS n_null, count(*) AS n_rows FROM {sql.NORMALIZED_TRIPS} GROUP BY n_null"""


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric and timestamp column."""
    return profile.describe(_trips(spark, data_dir), TRIP_FIELDS)


DESCRIBE_TRIPS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS n, avg(v) AS mean,
               {"NULL" if dtype == "timestamp_ntz" else "stddev_samp(v)"} AS std, min(v) AS min_value,
               quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT {f"epoch_us({name}) / 1e6" if dtype == "timestamp_ntz" else f"{name}::DOUBLE"} AS v FROM trips)
        WHERE isfinite(v)"""
    for name, dtype in TRIP_FIELD_TYPES.items()
    if dtype != "string"
)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's exact duplicates of earlier trips, both within the file and across all files."""
    return repeats_per_file(_trips(spark, data_dir), SOURCE_FILE, TRIP_FIELDS, ROW_SEQ)


DUPLICATE_ROW_COUNT_SQL = f"""
    SELECT source_file, count(*) AS n_rows, count(*) FILTER (row_seq > first_in_file) AS n_repeats_in_file,
           count(*) FILTER (row_seq > first_of_all) AS n_repeats
    FROM (SELECT *, min(row_seq) OVER (PARTITION BY source_file, {sql.TRIP_FIELD_LIST}) AS first_in_file,
                 min(row_seq) OVER (PARTITION BY {sql.TRIP_FIELD_LIST}) AS first_of_all
          FROM {sql.NORMALIZED_TRIPS})
    GROUP BY source_file"""


def preview_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five trips of each file."""
    return preview(_trips(spark, data_dir), [SOURCE_FILE], [ROW_SEQ])


PREVIEW_HEAD_TAIL_SQL = f"""
    SELECT source_file, side, position, row_seq, {sql.TRIP_FIELD_LIST}
    FROM (SELECT *, unnest(['head', 'tail']) AS side, count(*) OVER (PARTITION BY source_file) AS size,
                 row_number() OVER (PARTITION BY source_file ORDER BY row_seq) - 1 AS position
          FROM trips)
    WHERE CASE side WHEN 'head' THEN position < 5 ELSE position >= size - 5 END"""


def trip_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file's drift (PSI) in distance, fare and passenger count, using the first file as the baseline."""
    return population_stability(_trips(spark, data_dir), [DISTANCE, FARE, PASSENGERS])


TRIP_FEATURE_DRIFT_SQL = """
    WITH cells AS (
        SELECT source_file, source_file = (SELECT min(source_file) FROM trips) AS is_baseline,
               unnest(['trip_distance', 'fare_amount', 'passenger_count']) AS column_name,
               unnest([trip_distance, fare_amount, passenger_count]) AS v
        FROM trips),
    edges AS (
        SELECT column_name, list_distinct([sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)]) AS edges
        FROM (SELECT column_name, list(v ORDER BY v) AS sorted
              FROM cells WHERE is_baseline AND isfinite(v) GROUP BY 1)),
    binned AS (
        SELECT cells.*, CASE WHEN isfinite(v) THEN coalesce(len([e FOR e IN edges IF e < v]), 0) ELSE 10 END AS bin
        FROM cells LEFT JOIN edges USING (column_name)),
    shares AS (
        SELECT source_file, is_baseline, column_name, slot, sum(n)::BIGINT AS n_rows,
               greatest(sum(n) FILTER (bin = slot) / sum(n), 0.0001) AS share
        FROM (SELECT source_file, is_baseline, column_name, bin, count(*) AS n, unnest(range(11)) AS slot
              FROM binned GROUP BY 1, 2, 3, 4)
        GROUP BY ALL)
    SELECT a.source_file, column_name, a.n_rows, sum((a.share - b.share) * ln(a.share / b.share)) AS psi,
           psi > 0.1 AS drifted
    FROM shares a JOIN (FROM shares WHERE is_baseline) b USING (column_name, slot) GROUP BY 1, 2, 3"""


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of distance, fare and total amount per file, within 0.1% rank error."""
    return sketches.approx_quantiles(
        _trips(spark, data_dir), [SOURCE_FILE], [DISTANCE, FARE, "total_amount"]
    )


def approx_median_fare_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median fare per hour, week, month and quarter, within 0.5% rank error."""
    medians = sketches.approx_period_medians(_trips(spark, data_dir), PICKUP, FARE)
    return medians.withColumnRenamed("median", "median_fare")


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences on fare per pickup zone from approximate quartiles and count the outliers."""
    return sketches.approx_fences(_trips(spark, data_dir), [PICKUP_ZONE], FARE)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-file and cumulative distinct trip counts, as a cheap check for duplicate deliveries."""
    return sketches.approx_distinct_rows(
        _trips(spark, data_dir), SOURCE_FILE, TRIP_FIELDS
    )


def approx_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned kernel density estimate of trip duration for each file."""
    durations = _trips(spark, data_dir).select(
        SOURCE_FILE, minutes_between(PICKUP, DROPOFF).alias("minutes")
    )
    return kernel_density(durations, [SOURCE_FILE], "minutes", bins_per_bandwidth=64)
