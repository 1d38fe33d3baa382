"""Streaming queries that run until all available input in a data directory has been processed."""

from pyspark.sql import DataFrame, SparkSession

from curbpulse.queries import sql_fragments as sql
from curbpulse.queries.demand import DEMAND_ETL_SQL
from curbpulse.schema import LINES_SCHEMA, ROW_SEQ, SERIES_SCHEMA, TRIPS_SCHEMA
from curbpulse.sources.tables import read_table, table_path
from curbpulse.streaming.arrivals import FileStream, read_file_stream
from curbpulse.streaming.cleaning import (
    DistinctTripStream,
    HourlyLineStream,
    OutlierAlertStream,
)
from curbpulse.streaming.demand import (
    DemandEtlStream,
    HourlyDemandStream,
    RollingDemandStream,
    ZoneHotspotStream,
)
from curbpulse.streaming.forecasts import NextHourForecastStream
from curbpulse.streaming.job import replay_in_order
from curbpulse.streaming.ordered import (
    RunningAggregateStream,
    ForwardFillStream,
    LateTripStream,
)
from curbpulse.workspace import new_scratch_path


def _read_trip_stream(spark: SparkSession, data_dir: str) -> FileStream:
    return read_file_stream(spark, table_path(data_dir, "trips"), TRIPS_SCHEMA)


def _replay_trips(job: RunningAggregateStream, data_dir: str) -> DataFrame:
    trips = read_table(job.spark, data_dir, "trips").select(ROW_SEQ, job.key, job.value)
    return replay_in_order(job, trips, f"{job.folder}/inbox")


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the trip stream into hourly passenger and trip totals."""
    return HourlyDemandStream(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


STREAM_HOURLY_DEMAND_SQL = f"""
    SELECT {sql.PICKUP_HOUR} AS tpep_pickup_datetime, {sql.DEMAND_SUMS} FROM trips
    WHERE tpep_pickup_datetime >= coalesce({sql.FILE_MONTH}, tpep_pickup_datetime) GROUP BY 1"""


def stream_demand_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each month's cleaned hourly series as new trips for that month arrive."""
    return DemandEtlStream(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


STREAM_DEMAND_ETL_SQL = DEMAND_ETL_SQL


def stream_zone_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's three busiest pickup zones, kept current from the trip stream."""
    job = ZoneHotspotStream(
        spark, new_scratch_path(spark, "stream"), read_table(spark, data_dir, "zones")
    )
    return job.catch_up(_read_trip_stream(spark, data_dir))


STREAM_ZONE_HOTSPOTS_SQL = """
    SELECT tpep_pickup_datetime::DATE AS pickup_date,
           row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, locationid)::INT AS zone_rank,
           locationid, zone_name, count(*) AS taxi_demand
    FROM trips JOIN zones ON pulocationid = locationid WHERE pickup_date IS NOT NULL
    GROUP BY pickup_date, locationid, zone_name QUALIFY zone_rank <= 3"""


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand per borough from the trip stream over a 24-hour window that slides hourly."""
    job = RollingDemandStream(
        spark, new_scratch_path(spark, "stream"), read_table(spark, data_dir, "zones")
    )
    return job.catch_up(_read_trip_stream(spark, data_dir))


STREAM_ROLLING_DEMAND_SQL = f"""
    SELECT borough, period_end, taxi_demand, passenger_demand, passenger_demand / 24 AS rolling_mean
    FROM (SELECT borough, {sql.PICKUP_HOUR} + to_hours(ahead) AS period_end, {sql.DEMAND_SUMS}
          FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM trips LEFT JOIN zones ON pulocationid = locationid)
          WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)"""


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream and aggregate it into hourly demand."""
    return DistinctTripStream(spark, new_scratch_path(spark, "stream")).catch_up(
        _read_trip_stream(spark, data_dir)
    )


STREAM_DEDUP_TRIPS_SQL = f"""
    SELECT {sql.PICKUP_HOUR} AS tpep_pickup_datetime, {sql.DEMAND_SUMS}
    FROM (SELECT DISTINCT {sql.TRIP_FIELD_LIST} FROM {sql.NORMALIZED_TRIPS}) GROUP BY 1"""


def stream_clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw hourly stream, keeping the first valid line per series and timestamp."""
    lines = read_file_stream(spark, table_path(data_dir, "hourly_raw"), LINES_SCHEMA)
    return HourlyLineStream(spark, new_scratch_path(spark, "stream")).catch_up(lines)


STREAM_CLEAN_HOURLY_SQL = f"""
    SELECT *, count(*) OVER same_time AS n_lines
    FROM (SELECT series_id, {sql.PARSED_TIME} AS timestamp, line_seq, passenger_demand, taxi_demand FROM hourly_raw)
    WHERE timestamp IS NOT NULL AND passenger_demand IS NOT NULL AND taxi_demand IS NOT NULL
    WINDOW same_time AS (PARTITION BY series_id, timestamp) QUALIFY line_seq = min(line_seq) OVER same_time"""


def stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing passenger counts in the trip stream within each source file."""
    return _replay_trips(
        ForwardFillStream(spark, new_scratch_path(spark, "stream")), data_dir
    )


STREAM_FORWARD_FILL_SQL = f"""
    SELECT row_seq, source_file, filled AS passenger_count, reported IS NULL AND filled IS NOT NULL AS was_filled
    FROM (SELECT row_seq, source_file, {sql.PASSENGERS_NAN_AS_NULL} AS reported,
                 last_value(reported IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_seq) AS filled
          FROM trips)"""


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips arriving over an hour behind their zone's latest pickup, which revise already published hours."""
    return _replay_trips(
        LateTripStream(spark, new_scratch_path(spark, "stream")), data_dir
    )


STREAM_LATE_TRIPS_SQL = """
    SELECT *, (epoch_us(newest_pickup) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes_late
    FROM (SELECT row_seq, pulocationid, tpep_pickup_datetime,
                 max(tpep_pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY row_seq) AS newest_pickup
          FROM trips)
    WHERE minutes_late > 60"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for incoming hourly values outside the outlier bounds calibrated on their series' first week."""
    job = OutlierAlertStream(spark, new_scratch_path(spark, "stream"))
    job.calibrate(read_table(spark, data_dir, "hourly_series"))
    return job.catch_up(
        read_file_stream(spark, table_path(data_dir, "hourly_series"), SERIES_SCHEMA)
    )


STREAM_OUTLIER_ALERTS_SQL = f"""
    WITH dated AS (
        FROM {sql.UNPIVOTED_SERIES}
        JOIN (SELECT series_id, min(tpep_pickup_datetime) + INTERVAL 168 HOUR AS week_end FROM hourly_series GROUP BY 1)
        USING (series_id)),
    fences AS (
        SELECT DISTINCT series_id, measure, lower, upper
        FROM {sql.with_fences("(FROM dated WHERE tpep_pickup_datetime < week_end)", "series_id, measure", "demand")})
    SELECT series_id, tpep_pickup_datetime, measure, demand, lower, upper
    FROM dated JOIN fences USING (series_id, measure)
    WHERE tpep_pickup_datetime >= week_end AND demand NOT BETWEEN lower AND upper"""


def stream_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with a saved model, returning next-hour forecasts and actuals per series from 2025 onward."""
    job = NextHourForecastStream(spark, new_scratch_path(spark, "stream"))
    job.train(read_table(spark, data_dir, "hourly_series"))
    return job.catch_up(
        read_file_stream(spark, table_path(data_dir, "hourly_series"), SERIES_SCHEMA)
    )
