"""Trip-level queries that return one row per trip."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from curbpulse.functions.values import finite_or_null
from curbpulse.operators import columns
from curbpulse.operators.demand import DEMAND_FIELDS
from curbpulse.operators.duplicates import distinct_rows
from curbpulse.operators.missing import forward_fill, impute, missing_count
from curbpulse.operators.ordering import POSITION
from curbpulse.operators.outliers import drop_outliers
from curbpulse.plans.intake import (
    PICKUP_MONTH,
    VALIDATION_STATUS,
    run_landing,
    run_validation,
)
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
    TRIP_FIELDS,
    TRIP_ORDER,
    VENDOR,
)
from curbpulse.settings import HISTORY_CUTOFF
from curbpulse.sources.tables import read_table, table_path
from curbpulse.workspace import new_scratch_path

IMPUTATION_STRATEGIES = {
    PASSENGERS: "median",
    FARE: "median",
    DISTANCE: "mean",
    "ratecodeid": "mode",
    "store_and_fwd_flag": "mode",
}
# Distances and fares are floating-point, so rounding error can push a value on an outlier bound just outside it.
OUTLIER_BOUND_TOLERANCE = 1e-9

_DEMAND_FIELDS = "row_seq, tpep_pickup_datetime, passenger_count, vendorid"
_DURATION_SQL = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS trip_duration_min"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips, quarantine invalid ones, and return each trip's validation status."""
    zones = read_table(spark, data_dir, "zones")
    validated_df = run_validation(
        spark,
        table_path(data_dir, "trips"),
        zones,
        new_scratch_path(spark, "validation"),
    )
    return validated_df.select(ROW_SEQ, SOURCE_FILE, VALIDATION_STATUS)


VALIDATE_TRIPS_SQL = f"""
    SELECT row_seq, source_file,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
                WHEN {sql.FILE_MONTH} IS NULL THEN 'no_month'
                WHEN tpep_pickup_datetime < {sql.FILE_MONTH} THEN 'before_month'
                WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration'
                WHEN NOT isnan(passenger_count) AND (passenger_count NOT BETWEEN 0 AND 2147483647
                     OR passenger_count <> trunc(passenger_count)) THEN 'bad_passengers'
                WHEN pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT locationid FROM zones) THEN 'unknown_zone'
                ELSE 'ok' END AS verdict
    FROM trips"""


def land_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips partitioned by actual pickup month and return each with its chronological position in the month."""
    landed_df = run_landing(
        spark, table_path(data_dir, "trips"), new_scratch_path(spark, "landing")
    )
    return landed_df.select(ROW_SEQ, SOURCE_FILE, PICKUP, PICKUP_MONTH, POSITION)


LAND_TRIPS_BY_MONTH_SQL = """
    SELECT row_seq, source_file, tpep_pickup_datetime, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           row_number() OVER (PARTITION BY pickup_month ORDER BY tpep_pickup_datetime, row_seq) - 1 AS position
    FROM trips"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``row_seq`` and the three columns used to compute demand."""
    return _trips(spark, data_dir).select(ROW_SEQ, *DEMAND_FIELDS)


SELECT_COLUMNS_SQL = f"SELECT {_DEMAND_FIELDS} FROM trips"


def filter_from_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand columns for trips picked up in or after the month in their source file name."""
    return columns.from_month_start(_trips(spark, data_dir)).select(
        ROW_SEQ, *DEMAND_FIELDS
    )


FILTER_FROM_MONTH_START_SQL = (
    f"SELECT {_DEMAND_FIELDS} FROM trips WHERE tpep_pickup_datetime >= {sql.FILE_MONTH}"
)


def filter_after_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand columns for trips picked up after the history cutoff."""
    return columns.after(select_columns(spark, data_dir), HISTORY_CUTOFF)


FILTER_AFTER_CUTOFF_SQL = f"SELECT {_DEMAND_FIELDS} FROM trips WHERE {sql.AFTER_CUTOFF}"


def downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast passenger count and vendor ID to narrow integer types, leaving missing values null."""
    return columns.downcast(select_columns(spark, data_dir))


def _build_downcast_sql(fill_value: str) -> str:
    return f"""
        SELECT row_seq, tpep_pickup_datetime, try_cast(trunc(passengers) AS INT) AS passenger_count,
               try_cast(vendor AS SMALLINT) AS vendorid,
               (passengers IS NOT NULL AND passenger_count IS NULL) OR (vendor IS NOT NULL AND vendorid IS NULL)
                   AS overflow
        FROM (SELECT row_seq, tpep_pickup_datetime, coalesce({sql.PASSENGERS_NAN_AS_NULL}, {fill_value}) AS passengers,
                     coalesce(vendorid, {fill_value}) AS vendor FROM trips)"""


DOWNCAST_SQL = _build_downcast_sql("NULL")


def fill_and_downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast passenger count and vendor ID to narrow integer types, filling missing values with 0."""
    return columns.downcast(select_columns(spark, data_dir), fill=0)


FILL_AND_DOWNCAST_SQL = _build_downcast_sql("0")


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill and truncate passenger counts in pandas, as an example of reusing row-wise pandas code."""

    def truncate_passenger_counts(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(**{PASSENGERS: np.trunc(batch[PASSENGERS].fillna(0))})

    return columns.map_batches(
        _trips(spark, data_dir).select(ROW_SEQ, PASSENGERS), truncate_passenger_counts
    )


MAP_BATCHES_SQL = f"SELECT row_seq, trunc(coalesce({sql.PASSENGERS_NAN_AS_NULL}, 0)) AS passenger_count FROM trips"


def forward_fill_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing passenger counts and vendor IDs across all trips in global pickup order."""
    return forward_fill(
        select_columns(spark, data_dir), [], TRIP_ORDER, [PASSENGERS, VENDOR]
    )


FORWARD_FILL_TRIPS_SQL = f"""
    SELECT row_seq, tpep_pickup_datetime,
           last_value({sql.PASSENGERS_NAN_AS_NULL} IGNORE NULLS) OVER earlier AS passenger_count,
           last_value(vendorid IGNORE NULLS) OVER earlier AS vendorid
    FROM trips WINDOW earlier AS (ORDER BY tpep_pickup_datetime NULLS LAST, row_seq)"""


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips within and across files, keeping the first occurrence and the occurrence count."""
    return distinct_rows(_trips(spark, data_dir), TRIP_FIELDS, ROW_SEQ)


DISTINCT_TRIPS_SQL = f"""
    SELECT *, count(*) OVER copies AS n_copies FROM {sql.NORMALIZED_TRIPS}
    WINDOW copies AS (PARTITION BY {sql.TRIP_FIELD_LIST}) QUALIFY row_seq = min(row_seq) OVER copies"""


def impute_missing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the median or mean, and missing categorical values with the mode."""
    return impute(
        _trips(spark, data_dir).select(ROW_SEQ, *IMPUTATION_STRATEGIES),
        IMPUTATION_STRATEGIES,
    )


_FINITE_COLUMNS_SQL = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in (PASSENGERS, FARE, DISTANCE, "ratecodeid")
)
IMPUTE_MISSING_TRIPS_SQL = f"""
    WITH known AS (SELECT row_seq, {_FINITE_COLUMNS_SQL}, store_and_fwd_flag AS flag FROM trips)
    SELECT row_seq,
           coalesce(passenger_count, (SELECT median(passenger_count) FROM known)) AS passenger_count,
           coalesce(fare_amount, (SELECT median(fare_amount) FROM known)) AS fare_amount,
           coalesce(trip_distance, (SELECT avg(trip_distance) FROM known)) AS trip_distance,
           coalesce(ratecodeid, (SELECT ratecodeid FROM known GROUP BY 1 ORDER BY count(ratecodeid) DESC, 1 LIMIT 1))
               AS ratecodeid,
           coalesce(flag, (SELECT flag FROM known GROUP BY 1 ORDER BY count(flag) DESC, 1 LIMIT 1))
               AS store_and_fwd_flag,
           (4 - list_count([k.passenger_count, k.fare_amount, k.trip_distance, k.ratecodeid])
              + (flag IS NULL)::INT)::INT AS n_missing
    FROM known k"""


def filter_trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep trips within their pickup zone's outlier bounds, filtering on distance first and then on fare."""
    measures = [DISTANCE, FARE]
    trips = _trips(spark, data_dir).select(
        ROW_SEQ, PICKUP_ZONE, *(finite_or_null(name).alias(name) for name in measures)
    )
    return drop_outliers(
        trips.dropna(subset=measures),
        [PICKUP_ZONE],
        measures,
        tolerance=OUTLIER_BOUND_TOLERANCE,
    )


_FINITE_TRIPS_SQL = (
    "(FROM trips WHERE isfinite(trip_distance) AND isfinite(fare_amount))"
)
FILTER_TRIP_OUTLIERS_SQL = f"""
    SELECT row_seq, pulocationid, trip_distance, fare_amount
    FROM {sql.filter_within_fences(_FINITE_TRIPS_SQL, "pulocationid", ("trip_distance", "fare_amount"), tolerance=1e-9)}"""


def row_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing fields in each trip."""
    trips = _trips(spark, data_dir)
    return trips.select(ROW_SEQ, missing_count(trips, TRIP_FIELDS).alias("n_null"))


ROW_NULL_COUNT_SQL = (
    f"SELECT row_seq, {sql.NULL_TRIP_FIELDS} AS n_null FROM {sql.NORMALIZED_TRIPS}"
)


def trip_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time, drop-off time and duration in minutes, including negative durations."""
    return columns.with_trip_times(_trips(spark, data_dir)).select(
        ROW_SEQ, PICKUP, DROPOFF, "trip_duration_min"
    )


TRIP_DURATION_MINUTES_SQL = f"SELECT row_seq, tpep_pickup_datetime, tpep_dropoff_datetime, {_DURATION_SQL} FROM trips"


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration and calendar features for each trip."""
    features_df = columns.with_trip_times(_trips(spark, data_dir))
    return features_df.select(
        ROW_SEQ,
        PICKUP,
        DISTANCE,
        "total_amount",
        "trip_duration_min",
        *columns.TRIP_CALENDAR,
    )


TRIP_TIME_FEATURES_SQL = f"""
    SELECT row_seq, tpep_pickup_datetime, trip_distance, total_amount, {_DURATION_SQL}, {sql.TRIP_CALENDAR} FROM trips"""
