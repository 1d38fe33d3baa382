"""Queries that aggregate raw trips into hourly demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.functions.values import finite_or_null
from curbpulse.operators import demand
from curbpulse.operators.columns import TRIP_CALENDAR, after, with_calendar
from curbpulse.operators.resample import resample
from curbpulse.plans.etl import run_etl
from curbpulse.plans.history import run_history, run_multi_month
from curbpulse.plans.ingest import run_export, run_extract, run_ingest
from curbpulse.plans.merge import DemandStore
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import PASSENGERS, SOURCE_FILE, VENDOR
from curbpulse.settings import HISTORY_CUTOFF
from curbpulse.sources.tables import read_table, table_path
from curbpulse.workspace import new_scratch_path

_MONTH_TRIPS = f"(FROM trips WHERE tpep_pickup_datetime >= {sql.FILE_MONTH})"
_TRIPS_AFTER_CUTOFF = f"(FROM trips WHERE {sql.AFTER_CUTOFF})"
_INGESTED = sql.trim_edge_hours(sql.hourly(_MONTH_TRIPS, "source_file"))
_HOURLY_PER_FILE = sql.hourly(_TRIPS_AFTER_CUTOFF, "source_file", sql.REPORTED_SUMS)
_FILE_HOUR_COLUMNS = (
    "grp AS source_file, ts AS tpep_pickup_datetime, passenger_demand, taxi_demand"
)


def _forward_fill_sql(trips_sql: str, partition_key: str) -> str:
    return f"""(
        SELECT source_file, tpep_pickup_datetime,
               last_value(CASE WHEN isfinite(passenger_count) THEN passenger_count END IGNORE NULLS) OVER earlier
                   AS passenger_count,
               last_value(vendorid IGNORE NULLS) OVER earlier AS vendorid
        FROM {trips_sql} WINDOW earlier AS (PARTITION BY {partition_key} ORDER BY tpep_pickup_datetime, row_seq))"""


def demand_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job, producing clean hourly passenger and trip counts for each monthly trip file."""
    return run_etl(spark, table_path(data_dir, "trips"), new_scratch_path(spark, "etl"))


DEMAND_ETL_SQL = f"""
    SELECT grp AS source_file, passenger_demand, taxi_demand, ts AS timestamp FROM {sql.filter_within_fences(_INGESTED, "grp")}"""


def ingest_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each monthly trip file into gap-filled hourly demand and trim its boundary hours."""
    return run_ingest(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "ingest")
    )


INGEST_HOURLY_DEMAND_SQL = f"SELECT {_FILE_HOUR_COLUMNS} FROM {_INGESTED}"


def extract_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly demand per file after forward-filling missing passenger counts."""
    return run_extract(
        spark,
        table_path(data_dir, "trips"),
        f"{new_scratch_path(spark, 'extract')}/hourly.parquet",
    )


EXTRACT_HOURLY_DEMAND_SQL = f"""
    SELECT {_FILE_HOUR_COLUMNS} FROM {sql.hourly(_forward_fill_sql(_MONTH_TRIPS, "source_file"), "source_file")}
    WHERE place BETWEEN 2 AND hours - 1"""


def export_hourly_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export per-file hourly totals of forward-filled trips after the history cutoff, using the source column names."""
    return run_export(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "export")
    )


EXPORT_HOURLY_MONTH_SQL = f"""
    SELECT grp AS source_file, ts AS tpep_pickup_datetime, passenger_demand AS passenger_count, taxi_demand AS vendorid
    FROM {sql.hourly(_forward_fill_sql(_TRIPS_AFTER_CUTOFF, "source_file"), "source_file", sql.REPORTED_SUMS)}"""


def resample_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each file to hourly demand over its own time range, ignoring missing values."""
    return demand.resample_per_file(
        after(read_table(spark, data_dir, "trips"), HISTORY_CUTOFF)
    )


RESAMPLE_PER_FILE_SQL = f"SELECT {_FILE_HOUR_COLUMNS} FROM {_HOURLY_PER_FILE}"


def build_multi_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the hourly demand of all files, drop the first and last rows, and write the result to CSV."""
    return run_multi_month(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "multi-month")
    )


BUILD_MULTI_MONTH_SQL = f"""
    {RESAMPLE_PER_FILE_SQL} QUALIFY row_number() OVER (ORDER BY grp, ts) BETWEEN 2 AND count(*) OVER () - 1"""


def build_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand history, deduplicated by hour, keeping the row from the first file that covers each hour."""
    return run_history(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "history")
    )


BUILD_CLEAN_HISTORY_SQL = f"""
    SELECT passenger_demand, taxi_demand, tpep_pickup_datetime AS timestamp FROM ({BUILD_MULTI_MONTH_SQL})
    WHERE tpep_pickup_datetime <= TIMESTAMP '2025-12-31 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY tpep_pickup_datetime ORDER BY source_file) = 1"""


def merge_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the older files, incrementally load the latest one, and return the merged hourly table."""
    trips = read_table(spark, data_dir, "trips")
    is_latest = F.col(SOURCE_FILE) == F.lit(
        trips.select(SOURCE_FILE).distinct().agg(F.max(SOURCE_FILE)).first()[0]
    )
    store = DemandStore(spark, new_scratch_path(spark, "store"))
    store.load(trips.filter(~is_latest))
    store.load(trips.filter(is_latest))
    return store.hourly()


MERGE_MONTHLY_DEMAND_SQL = f"""
    SELECT ts AS tpep_pickup_datetime, passenger_demand, taxi_demand, coalesce(n_files, 0) AS n_files
    FROM {sql.hourly(_TRIPS_AFTER_CUTOFF, "'all'")}
    LEFT JOIN (SELECT {sql.PICKUP_HOUR} AS ts, count(DISTINCT source_file) AS n_files FROM {_TRIPS_AFTER_CUTOFF} GROUP BY ts)
    USING (ts)"""


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the trip history to one gap-filled hourly series of passenger sums and non-null vendor ID counts."""
    trips = after(read_table(spark, data_dir, "trips"), HISTORY_CUTOFF)
    return resample(
        trips,
        {PASSENGERS: ("sum", finite_or_null(PASSENGERS)), VENDOR: ("count", VENDOR)},
    )


_RAW_AGGREGATES = """
    sum(passenger_count) FILTER (isfinite(passenger_count)) AS passenger_demand, count(vendorid) AS taxi_demand"""
RESAMPLE_HOURLY_SQL = f"""
    SELECT ts AS tpep_pickup_datetime, passenger_demand AS passenger_count, taxi_demand AS vendorid
    FROM {sql.hourly(_TRIPS_AFTER_CUTOFF, "'all'", _RAW_AGGREGATES)}"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hour, day, weekday, ISO week and month columns to the historical hourly totals."""
    return with_calendar(resample_hourly(spark, data_dir), TRIP_CALENDAR)


CALENDAR_FEATURES_SQL = f"SELECT *, {sql.TRIP_CALENDAR} FROM ({RESAMPLE_HOURLY_SQL})"


def resample_hourly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all raw trips to gap-filled hourly passenger totals, exact median fares and trip counts."""
    return demand.hourly_with_median_fare(read_table(spark, data_dir, "trips"))


RESAMPLE_HOURLY_MEDIAN_SQL = f"""
    SELECT ts AS tpep_pickup_datetime, passenger_demand, fare_amount, taxi_demand
    FROM {sql.hourly("trips", "'all'", _RAW_AGGREGATES)}
    LEFT JOIN (SELECT {sql.PICKUP_HOUR} AS ts, median(fare_amount) AS fare_amount
               FROM trips WHERE isfinite(fare_amount) GROUP BY ts) USING (ts)"""


def file_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours covered by multiple files and the number of trips lost by keeping only the first file's row."""
    return demand.find_file_overlaps(
        after(read_table(spark, data_dir, "trips"), HISTORY_CUTOFF)
    )


FILE_OVERLAP_AUDIT_SQL = f"""
    SELECT ts AS timestamp, count(*) AS n_files, min(grp) AS first_file, arg_min(taxi_demand, grp) AS kept_trips,
           sum(taxi_demand)::BIGINT AS total_trips, total_trips - kept_trips AS lost_trips
    FROM {_HOURLY_PER_FILE} GROUP BY ts HAVING count(*) > 1"""


def null_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly demand with missing values zero-filled, forward-filled and skipped."""
    return demand.compare_null_policies(
        after(read_table(spark, data_dir, "trips"), HISTORY_CUTOFF)
    )


NULL_POLICY_COMPARISON_SQL = f"""
    SELECT ts AS tpep_pickup_datetime, zeroed.passenger_demand AS passengers_zero,
           filled.passenger_demand AS passengers_ffill, skipped.passenger_demand AS passengers_skip,
           zeroed.taxi_demand AS trips_all, skipped.taxi_demand AS trips_with_vendor
    FROM {sql.hourly(_TRIPS_AFTER_CUTOFF, "'all'")} zeroed
    JOIN {sql.hourly(_forward_fill_sql(_TRIPS_AFTER_CUTOFF, "'all'"), "'all'")} filled USING (ts)
    JOIN {sql.hourly(_TRIPS_AFTER_CUTOFF, "'all'", sql.REPORTED_SUMS)} skipped USING (ts)
    WHERE zeroed.taxi_demand > 0"""
