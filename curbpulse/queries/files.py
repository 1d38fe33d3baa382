"""Queries that read and write files."""

from pyspark.sql import DataFrame, SparkSession

from curbpulse.functions.parsing import month_in_name
from curbpulse.operators import ordering
from curbpulse.operators.columns import standardize_timestamp
from curbpulse.plans.export_study import run_export_study
from curbpulse.plans.intake import run_export_load
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import LINE_SEQ, PICKUP, SERIES, SOURCE_FILE
from curbpulse.sources.exports import infer_column_types
from curbpulse.sources.sinks import write_by_suffix, write_csv, write_parquet
from curbpulse.sources.tables import read_table, table_path
from curbpulse.sources.trips import read_trip_files
from curbpulse.workspace import new_scratch_path

_CSV_LINES = r"""
    split AS (
        SELECT file_name, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines,
               [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS header
        FROM hourly_files),
    data_lines AS (
        SELECT file_name, header, line_no, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
        FROM (SELECT file_name, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
        WHERE line_no > 1 AND line <> '' AND len(string_split(line, ',')) <= len(header))"""


def load_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly CSV exports with differing headers into a single typed table."""
    return run_export_load(
        read_table(spark, data_dir, "hourly_files"), new_scratch_path(spark, "csv-load")
    )


LOAD_HOURLY_CSV_SQL = rf"""
    WITH {_CSV_LINES},
    picked AS (
        SELECT file_name, line_no,
               fields[list_position([h IN ('tpep_pickup_datetime', 'timestamp') FOR h IN header], true)]
                   AS tpep_pickup_datetime,
               fields[list_position([h IN ('passenger_demand', 'passenger_count') FOR h IN header], true)] AS p,
               fields[list_position([h IN ('taxi_demand', 'VendorID') FOR h IN header], true)] AS t
        FROM data_lines)
    SELECT file_name, line_no, {sql.PARSED_TIME} AS timestamp,
           try_cast(regexp_extract(p, '^(-?\d{{1,15}})(\.0)?$', 1) AS BIGINT) AS passenger_demand,
           try_cast(regexp_extract(t, '^(-?\d{{1,15}})(\.0)?$', 1) AS BIGINT) AS taxi_demand
    FROM picked"""


def clean_and_analyze_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and analyze each CSV export, returning the cleaned rows with their rolling mean."""
    return run_export_study(
        read_table(spark, data_dir, "hourly_files"),
        new_scratch_path(spark, "export-study"),
    )


def _header_position_sql(*names: str) -> str:
    return f"list_position([name IN {names} FOR name IN header], true)"


def _nullable_iqr_filter_sql(source: str, measure: str) -> str:
    return f"""(
        SELECT file_name, timestamp, passenger_demand, taxi_demand FROM {sql.with_fences(source, "file_name", measure)}
        WHERE coalesce({measure} BETWEEN lower - 1e-9 AND upper + 1e-9, true))"""


CLEAN_AND_ANALYZE_EXPORTS_SQL = rf"""
    WITH {_CSV_LINES},
    placed AS (
        SELECT file_name, line_no, fields[{_header_position_sql("timestamp", "tpep_pickup_datetime")}] AS time_text,
               {_header_position_sql("passenger_demand", "passenger_count")} AS passengers_at,
               {_header_position_sql("taxi_demand", "VendorID")} AS trips_at,
               [if(regexp_full_match(field, '-?\d+(\.\d+)?'), try_cast(field AS DOUBLE), NULL) FOR field IN fields]
                   AS numbers
        FROM data_lines),
    firsts AS (
        SELECT file_name, numbers[passengers_at] AS passenger_demand, numbers[trips_at] AS taxi_demand,
               CASE WHEN regexp_full_match(
                             time_text, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
                     AND NOT starts_with(time_text, '0000') THEN try_cast(time_text[:26] AS TIMESTAMP) END AS timestamp
        FROM placed
        WHERE time_text <> '' AND (passengers_at IS NULL OR isfinite(passenger_demand))
          AND (trips_at IS NULL OR isfinite(taxi_demand))
        QUALIFY row_number() OVER (PARTITION BY file_name, timestamp ORDER BY line_no) = 1)
    SELECT *, CASE WHEN timestamp IS NOT NULL AND count(passenger_demand) OVER latest = 24
                   THEN avg(passenger_demand) OVER latest END AS rolling_mean
    FROM {_nullable_iqr_filter_sql(_nullable_iqr_filter_sql("firsts", "passenger_demand"), "taxi_demand")}
    WINDOW latest AS (PARTITION BY file_name ORDER BY timestamp NULLS LAST ROWS 23 PRECEDING)"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count non-null values for each hourly CSV file.

    Helps detect schema drift, such as count columns that became floats or strings.
    """
    return infer_column_types(read_table(spark, data_dir, "hourly_files"))


INFER_CSV_SCHEMA_SQL = rf"""
    WITH {_CSV_LINES},
    names AS (
        SELECT file_name, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
        FROM split WHERE lines[1] <> ''),
    cells AS (
        SELECT names.*, line_no, nullif(fields[place], '') AS cell FROM names LEFT JOIN data_lines USING (file_name))
    SELECT file_name, (place - 1)::INT AS position, column_name,
           CASE WHEN count(line_no) = 0 THEN 'string'
                WHEN count(line_no) = count(*) FILTER (regexp_full_match(cell, '-?\d+')) THEN 'bigint'
                WHEN count(cell) = count(*) FILTER (regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
                ELSE 'string' END AS dtype,
           count(cell) AS non_null, count(line_no) AS n_rows
    FROM cells GROUP BY file_name, place, column_name"""


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips with the same reader that the jobs use."""
    return read_trip_files(spark, table_path(data_dir, "trips"))


SCAN_PARQUET_SQL = "SELECT * FROM trips"


def month_start_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the start of the month from each trip file's name."""
    files = read_table(spark, data_dir, "trips").select(SOURCE_FILE).distinct()
    return files.withColumn("month_start", month_in_name(SOURCE_FILE))


MONTH_START_FROM_PATH_SQL = (
    f"SELECT DISTINCT source_file, {sql.FILE_MONTH} AS month_start FROM trips"
)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly series to Snappy-compressed Parquet, each sorted by time, and return the written rows."""
    series = ordering.sort_by_time(
        read_table(spark, data_dir, "hourly_series"), [SERIES], PICKUP
    )
    return write_parquet(series, f"{new_scratch_path(spark, 'sink')}/series.parquet")


SINK_PARQUET_SQL = "SELECT * FROM hourly_series"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly series to CSV and return the written rows."""
    return write_csv(
        read_table(spark, data_dir, "hourly_series"),
        f"{new_scratch_path(spark, 'sink')}/series.csv",
    )


SINK_CSV_SQL = "SELECT * FROM hourly_series"


def sink_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed exports in the format given by the file extension and return the written rows."""
    parsed = standardize_timestamp(read_table(spark, data_dir, "hourly_raw"))
    return write_by_suffix(parsed, f"{new_scratch_path(spark, 'sink')}/lines.csv")


SINK_BY_EXTENSION_SQL = f"SELECT * EXCLUDE (tpep_pickup_datetime), {sql.PARSED_TIME} AS timestamp FROM hourly_raw"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw export rows and the analysis series, in that order; ``part`` identifies each row's source."""
    tables = [
        read_table(spark, data_dir, name).drop(LINE_SEQ)
        for name in ("hourly_raw", "hourly_series")
    ]
    return ordering.union_all(
        [standardize_timestamp(table) for table in tables], part="part"
    )


UNION_ALL_SQL = f"""
    SELECT series_id, passenger_demand, taxi_demand, {sql.PARSED_TIME} AS timestamp, 0 AS part FROM hourly_raw
    UNION ALL SELECT series_id, passenger_demand, taxi_demand, tpep_pickup_datetime, 1 FROM hourly_series"""
