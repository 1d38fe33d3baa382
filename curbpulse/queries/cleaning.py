"""Queries for cleaning hourly exports: the full pipeline and its individual stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.operators import columns, duplicates, missing, ordering
from curbpulse.plans.clean import build_cleaning_audit, run_clean
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import LINE_SEQ, MEASURES, PICKUP, SERIES, TIMESTAMP
from curbpulse.settings import FUTURE_CUTOFF
from curbpulse.sources.tables import read_table
from curbpulse.workspace import new_scratch_path


def _read_hourly_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_raw")


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return _read_hourly_raw(spark, data_dir).dropna()


DROP_NULL_ROWS_SQL = "SELECT * FROM hourly_raw WHERE COLUMNS(*) IS NOT NULL"

_DEDUPLICATED_ROWS = f"""(
    SELECT series_id, passenger_demand, taxi_demand, {sql.PARSED_TIME} AS timestamp FROM ({DROP_NULL_ROWS_SQL})
    QUALIFY row_number() OVER (PARTITION BY series_id, timestamp ORDER BY line_seq) = 1)"""


def clean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate rows, nulls, duplicate timestamps and outliers from each export."""
    return run_clean(
        _read_hourly_raw(spark, data_dir),
        new_scratch_path(spark, "clean"),
        [SERIES],
        LINE_SEQ,
    )


CLEAN_DEMAND_SQL = (
    f"SELECT * FROM {sql.filter_within_fences(_DEDUPLICATED_ROWS, 'series_id')}"
)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical rows in each export, keeping the first and adding an occurrence count."""
    return duplicates.distinct_rows(
        _read_hourly_raw(spark, data_dir), [SERIES, PICKUP, *MEASURES], LINE_SEQ
    )


DISTINCT_ROWS_SQL = """
    SELECT min(line_seq) AS line_seq, series_id, tpep_pickup_datetime, passenger_demand, taxi_demand,
           count(*) AS n_copies
    FROM hourly_raw GROUP BY ALL"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input and output row counts and any IQR fences for each export and cleaning stage."""
    return build_cleaning_audit(_read_hourly_raw(spark, data_dir), [SERIES], LINE_SEQ)


CLEANING_AUDIT_SQL = f"""
    WITH passengers AS {sql.with_fences(_DEDUPLICATED_ROWS, "series_id", "passenger_demand")},
    passed AS (SELECT series_id, taxi_demand FROM passengers WHERE passenger_demand BETWEEN lower AND upper),
    taxis AS {sql.with_fences("passed", "series_id", "taxi_demand")},
    entering AS (
        SELECT series_id, 1 AS step, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM hourly_raw
        UNION ALL SELECT series_id, 2, NULL, NULL FROM ({DISTINCT_ROWS_SQL})
        UNION ALL SELECT series_id, 3, NULL, NULL FROM ({DISTINCT_ROWS_SQL}) WHERE COLUMNS(*) IS NOT NULL
        UNION ALL SELECT series_id, 4, lower, upper FROM passengers
        UNION ALL SELECT series_id, 5, lower, upper FROM taxis
        UNION ALL SELECT series_id, 6, NULL, NULL FROM taxis WHERE taxi_demand BETWEEN lower AND upper)
    SELECT series_id, ['distinct', 'drop_nulls', 'dedup_time', 'passenger_demand', 'taxi_demand'][number] AS stage,
           count(*) FILTER (step = number) AS rows_in, count(*) FILTER (step = number + 1) AS rows_out,
           max(lower) FILTER (step = number) AS lower, max(upper) FILTER (step = number) AS upper
    FROM (SELECT *, unnest(range(1, 6)) AS number FROM entering) GROUP BY series_id, number"""


def standardize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw time string with a ``timestamp`` column, which is null where parsing fails."""
    return columns.standardize_timestamp(_read_hourly_raw(spark, data_dir))


STANDARDIZE_TIMESTAMP_SQL = f"SELECT * EXCLUDE (tpep_pickup_datetime), {sql.PARSED_TIME} AS timestamp FROM hourly_raw"


def try_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct time string in the exports with its row count and parsed timestamp (null if invalid)."""
    time_counts = (
        _read_hourly_raw(spark, data_dir)
        .groupBy(PICKUP)
        .agg(F.count("*").alias("n_lines"))
    )
    return time_counts.withColumn(
        TIMESTAMP, columns.parse_time_column(time_counts, PICKUP)
    )


TRY_PARSE_TIMESTAMP_SQL = f"""
    SELECT tpep_pickup_datetime, count(*) AS n_lines, {sql.PARSED_TIME} AS timestamp FROM hourly_raw GROUP BY 1"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each export by timestamp, keeping the first row and adding an occurrence count."""
    return duplicates.keep_first(
        standardize_timestamp(spark, data_dir), [SERIES, TIMESTAMP], LINE_SEQ
    )


DEDUP_KEEP_FIRST_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY series_id, timestamp) AS n_copies FROM ({STANDARDIZE_TIMESTAMP_SQL})
    QUALIFY row_number() OVER (PARTITION BY series_id, timestamp ORDER BY line_seq) = 1"""


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first occurrences and duplicates of timestamps in each export."""
    return duplicates.duplicate_key_counts(
        standardize_timestamp(spark, data_dir), [SERIES], [TIMESTAMP]
    )


DUPLICATE_KEY_COUNTS_SQL = f"""
    SELECT *, count(*) AS n
    FROM (SELECT series_id, row_number() OVER (PARTITION BY series_id, timestamp ORDER BY line_seq) > 1 AS is_duplicate
          FROM ({STANDARDIZE_TIMESTAMP_SQL}))
    GROUP BY ALL"""


def filter_not_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows dated after ``FUTURE_CUTOFF``, keeping those with a missing or unparseable timestamp."""
    return columns.drop_after_cutoff(
        standardize_timestamp(spark, data_dir), FUTURE_CUTOFF
    )


FILTER_NOT_AFTER_SQL = f"""
    SELECT * FROM ({STANDARDIZE_TIMESTAMP_SQL}) WHERE (timestamp > TIMESTAMP '2025-12-31 00:00:00') IS NOT TRUE"""


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort rows by export and then by parsed timestamp, with nulls last."""
    return ordering.sort_by_time(standardize_timestamp(spark, data_dir), [SERIES])


SORT_BY_TIME_SQL = (
    f"{STANDARDIZE_TIMESTAMP_SQL} ORDER BY series_id, timestamp NULLS LAST"
)


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag nulls in the time and measure columns and count them per row."""
    return missing.null_mask(_read_hourly_raw(spark, data_dir), [PICKUP, *MEASURES])


NULL_MASK_SQL = """
    SELECT *, tpep_pickup_datetime::INT + passenger_demand::INT + taxi_demand::INT AS n_null
    FROM (SELECT line_seq, series_id, tpep_pickup_datetime IS NULL AS tpep_pickup_datetime,
                 passenger_demand IS NULL AS passenger_demand, taxi_demand IS NULL AS taxi_demand
          FROM hourly_raw)"""
