"""Demand queries by zone, borough and weather."""

from pyspark.sql import DataFrame, SparkSession

from curbpulse.operators import weather, zones
from curbpulse.operators.autocorrelation import sparse_autocorrelations
from curbpulse.operators.columns import after
from curbpulse.operators.demand import hourly_totals
from curbpulse.operators.resample import resample
from curbpulse.plans.etl import run_borough_etl
from curbpulse.plans.zone_demand import run_zone_demand
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import PASSENGER_DEMAND, PICKUP, PICKUP_ZONE, TAXI_DEMAND
from curbpulse.settings import HISTORY_CUTOFF
from curbpulse.sources.tables import read_table, table_path
from curbpulse.workspace import materialize, new_scratch_path

_TRIPS_WITH_ZONES = "(FROM trips JOIN zones ON pulocationid = locationid WHERE tpep_pickup_datetime IS NOT NULL)"


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled hourly demand over the full history for each zone in the lookup table."""
    zone_lookup = read_table(spark, data_dir, "zones")
    return run_zone_demand(
        spark,
        table_path(data_dir, "trips"),
        zone_lookup,
        new_scratch_path(spark, "zone-demand"),
    )


ZONE_HOURLY_DEMAND_SQL = f"""
    WITH totals AS (
        SELECT locationid, {sql.PICKUP_HOUR} AS ts, {sql.DEMAND_SUMS} FROM {_TRIPS_WITH_ZONES}
        WHERE {sql.AFTER_CUTOFF} GROUP BY ALL),
    grid AS (
        SELECT locationid, unnest((SELECT generate_series(min(ts), max(ts), INTERVAL 1 HOUR) FROM totals)) AS ts
        FROM zones)
    SELECT locationid, ts AS tpep_pickup_datetime, coalesce(passenger_demand, 0) AS passenger_demand,
           coalesce(taxi_demand, 0) AS taxi_demand
    FROM grid LEFT JOIN totals USING (locationid, ts)"""


def borough_demand_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned hourly demand series for each pickup borough from all trip files."""
    zone_lookup = read_table(spark, data_dir, "zones")
    return run_borough_etl(
        spark,
        table_path(data_dir, "trips"),
        zone_lookup,
        new_scratch_path(spark, "borough-etl"),
    )


_BOROUGH_TRIPS = f"(FROM trips LEFT JOIN zones ON pulocationid = locationid WHERE {sql.AFTER_CUTOFF})"
BOROUGH_DEMAND_ETL_SQL = f"""
    SELECT grp AS borough, passenger_demand, taxi_demand, ts AS timestamp
    FROM {sql.filter_within_fences(sql.trim_edge_hours(sql.hourly(_BOROUGH_TRIPS, "borough")), "grp")}"""


def demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup zones for each weekday and hour."""
    return zones.hotspots(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )


DEMAND_HOTSPOTS_SQL = f"""
    SELECT dayofweek, hour,
           row_number() OVER (PARTITION BY dayofweek, hour ORDER BY taxi_demand DESC, locationid)::INT AS zone_rank,
           locationid, zone_name, borough, taxi_demand, passenger_demand,
           taxi_demand / sum(taxi_demand) OVER (PARTITION BY dayofweek, hour) AS share
    FROM (SELECT {sql.WEEKDAY} AS dayofweek, hour(tpep_pickup_datetime)::INT AS hour, locationid, zone_name, borough,
                 {sql.DEMAND_SUMS}
          FROM {_TRIPS_WITH_ZONES} GROUP BY ALL)
    QUALIFY zone_rank <= 5"""


def hotspot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's trip count and hotspot rank month over month."""
    return zones.hotspot_trends(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )


HOTSPOT_TRENDS_SQL = f"""
    WITH ranked AS (
        SELECT *, taxi_demand / sum(taxi_demand) OVER (PARTITION BY month_end) AS share,
               rank() OVER (PARTITION BY month_end ORDER BY taxi_demand DESC)::INT AS zone_rank
        FROM (SELECT locationid, last_day(tpep_pickup_datetime) AS month_end, count(*) AS taxi_demand
              FROM {_TRIPS_WITH_ZONES} GROUP BY ALL))
    SELECT this.*, coalesce(previous.taxi_demand, 0) AS previous_demand, previous.zone_rank AS previous_rank
    FROM ranked this LEFT JOIN ranked previous
    ON this.locationid = previous.locationid AND this.month_end = last_day(previous.month_end + 1)"""


def zone_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup zone's autocorrelation at lags of 1, 24 and 168 hours as a measure of predictability."""
    trips = after(read_table(spark, data_dir, "trips"), HISTORY_CUTOFF).dropna(
        subset=[PICKUP_ZONE]
    )
    hourly_counts = materialize(
        hourly_totals(trips, [PICKUP_ZONE]).drop(PASSENGER_DEMAND)
    )
    return sparse_autocorrelations(
        hourly_counts, [PICKUP_ZONE], TAXI_DEMAND, lags=(1, 24, 168)
    )


ZONE_SEASONALITY_SQL = f"""
    WITH totals AS (
        SELECT pulocationid, {sql.PICKUP_HOUR} AS ts, count(*) AS y FROM trips
        WHERE {sql.AFTER_CUTOFF} AND pulocationid IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT pulocationid, unnest((SELECT generate_series(min(ts), max(ts), INTERVAL 1 HOUR) FROM totals)) AS ts
        FROM (SELECT DISTINCT pulocationid FROM totals)),
    centred AS (
        SELECT pulocationid, ts, avg(coalesce(y, 0)) OVER (PARTITION BY pulocationid) AS mean,
               coalesce(y, 0) - mean AS d
        FROM grid LEFT JOIN totals USING (pulocationid, ts))
    SELECT a.pulocationid, lag, count(*) AS n, max(a.mean) AS mean_demand,
           coalesce(sum(a.d * b.d), 0) / nullif(sum(a.d * a.d), 0) AS acf
    FROM (SELECT *, unnest([1, 24, 168]) AS lag FROM centred) a
    LEFT JOIN centred b ON a.pulocationid = b.pulocationid AND b.ts = a.ts + to_hours(lag)
    GROUP BY ALL"""


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly trip counts by hour of day and weather condition (wet, dry or unknown)."""
    hourly_counts = resample(
        after(read_table(spark, data_dir, "trips"), HISTORY_CUTOFF),
        {TAXI_DEMAND: ("count", PICKUP)},
    )
    return weather.demand_by_weather(
        hourly_counts, read_table(spark, data_dir, "weather_obs")
    )


DEMAND_BY_WEATHER_SQL = f"""
    SELECT hour(ts)::INT AS hour,
           CASE WHEN precip_mm IS NULL THEN 'unknown' WHEN precip_mm > 0 THEN 'wet' ELSE 'dry' END AS weather,
           count(*) AS n_hours, sum(taxi_demand)::BIGINT AS taxi_demand, avg(taxi_demand) AS mean_demand,
           avg(temp_c) AS mean_temp_c
    FROM (FROM {sql.hourly(f"(FROM trips WHERE {sql.AFTER_CUTOFF})", "'all'")}
          LEFT JOIN (FROM weather_obs WHERE isfinite(temp_c) AND isfinite(precip_mm))
          ON observed_at BETWEEN ts - INTERVAL 6 HOUR AND ts
          QUALIFY row_number() OVER (PARTITION BY ts ORDER BY observed_at DESC, precip_mm DESC, temp_c DESC) = 1)
    GROUP BY ALL"""
