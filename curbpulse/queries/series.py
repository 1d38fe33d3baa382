"""Time-series analysis queries over multiple hourly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.operators import missing, ordering, seasonality, stationarity, trend
from curbpulse.operators.autocorrelation import (
    autocorrelations,
    max_correlogram_lag,
    with_bartlett_band,
    with_white_noise_bands,
)
from curbpulse.operators.columns import (
    SERIES_CALENDAR,
    unpivot_measures_with_groups,
    with_calendar,
)
from curbpulse.operators.grid import fill_gaps
from curbpulse.operators.resample import roll_up
from curbpulse.operators.windows import with_rolling_stats
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import MEASURES, PASSENGER_DEMAND, PICKUP, SERIES, TAXI_DEMAND
from curbpulse.sources.tables import read_table

SERIES_KEYS = (SERIES,)

_NUMBERED_ROWS = """(
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY tpep_pickup_datetime NULLS LAST) - 1 AS position,
           count(*) OVER (PARTITION BY series_id) AS size
    FROM hourly_series)"""


def _read_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_series")


def _timed(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return (
        _read_hourly_series(spark, data_dir)
        .select(SERIES, PICKUP, measure)
        .dropna(subset=[PICKUP])
    )


def fill_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a zero-demand row for each missing hour in each series."""
    return fill_gaps(
        _read_hourly_series(spark, data_dir), SERIES_KEYS, marker="was_missing"
    )


FILL_TIME_GAPS_SQL = """
    SELECT series_id, tpep_pickup_datetime, if(found, passenger_demand, 0) AS passenger_demand,
           if(found, taxi_demand, 0) AS taxi_demand, found IS NULL AS was_missing
    FROM (SELECT series_id,
                 unnest(generate_series(min(tpep_pickup_datetime), max(tpep_pickup_datetime), INTERVAL 1 HOUR))
                     AS tpep_pickup_datetime
          FROM hourly_series GROUP BY series_id)
    LEFT JOIN (SELECT *, true AS found FROM hourly_series) USING (series_id, tpep_pickup_datetime)"""


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each series, where row-based lags and rolling windows no longer correspond to hours."""
    return seasonality.gap_report(
        _read_hourly_series(spark, data_dir).dropna(subset=MEASURES), SERIES_KEYS
    )


SERIES_GAP_REPORT_SQL = f"""
    SELECT series_id, ts + INTERVAL 1 HOUR AS gap_start, next - INTERVAL 1 HOUR AS gap_end,
           date_diff('hour', ts, next) - 1 AS n_hours
    FROM (SELECT series_id, {sql.PICKUP_HOUR} AS ts, lead(ts) OVER (PARTITION BY series_id ORDER BY ts) AS next
          FROM (FROM hourly_series WHERE COLUMNS(*) IS NOT NULL))
    WHERE n_hours > 0"""


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null measures with the last non-null value in each series."""
    return missing.forward_fill(
        _read_hourly_series(spark, data_dir), SERIES_KEYS, [PICKUP], MEASURES
    )


FORWARD_FILL_SQL = """
    SELECT series_id, tpep_pickup_datetime, last_value(passenger_demand IGNORE NULLS) OVER earlier AS passenger_demand,
           last_value(taxi_demand IGNORE NULLS) OVER earlier AS taxi_demand
    FROM hourly_series WINDOW earlier AS (PARTITION BY series_id ORDER BY tpep_pickup_datetime NULLS LAST)"""


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each series."""
    return ordering.head(_read_hourly_series(spark, data_dir), SERIES_KEYS, [PICKUP])


HEAD_SQL = f"SELECT * EXCLUDE (size) FROM {_NUMBERED_ROWS} WHERE position < 5"


def tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five rows of each series."""
    return ordering.tail(_read_hourly_series(spark, data_dir), SERIES_KEYS, [PICKUP])


TAIL_SQL = f"SELECT * EXCLUDE (size) FROM {_NUMBERED_ROWS} WHERE position >= size - 5"


def row_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows at positions 0, 24 and 168 of each series, with day of week and day of year."""
    selected_rows = ordering.select_positions(
        _read_hourly_series(spark, data_dir), SERIES_KEYS, [PICKUP], (0, 24, 168)
    )
    return with_calendar(
        selected_rows.select(SERIES, ordering.POSITION, PICKUP, *MEASURES),
        ("dayofweek", "dayofyear"),
    )


ROW_AT_POSITION_SQL = f"""
    SELECT series_id, position, tpep_pickup_datetime, passenger_demand, taxi_demand, {sql.WEEKDAY} AS dayofweek,
           dayofyear(tpep_pickup_datetime)::INT AS dayofyear
    FROM {_NUMBERED_ROWS} WHERE position IN (0, 24, 168)"""


def drop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows selected by :func:`row_at_position` from each series."""
    return ordering.drop_positions(
        _read_hourly_series(spark, data_dir), SERIES_KEYS, [PICKUP], (0, 24, 168)
    )


DROP_POSITIONS_SQL = f"SELECT * EXCLUDE (position, size) FROM {_NUMBERED_ROWS} WHERE position NOT IN (0, 24, 168)"


def trim_edge_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first and last buckets, which may be incomplete, from each series with more than two rows."""
    return ordering.trim_edges(
        _read_hourly_series(spark, data_dir), SERIES_KEYS, [PICKUP]
    )


TRIM_EDGE_BUCKETS_SQL = f"""
    SELECT * EXCLUDE (position, size) FROM {_NUMBERED_ROWS} WHERE size <= 2 OR position BETWEEN 1 AND size - 2"""


def series_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hour, day, month, day-of-week and day-of-year columns."""
    return with_calendar(
        _read_hourly_series(spark, data_dir), (*SERIES_CALENDAR, "dayofyear")
    )


SERIES_CALENDAR_FEATURES_SQL = f"""
    SELECT *, hour(tpep_pickup_datetime)::INT AS hour, day(tpep_pickup_datetime)::INT AS day,
           month(tpep_pickup_datetime)::INT AS month, {sql.WEEKDAY} AS dayofweek,
           dayofyear(tpep_pickup_datetime)::INT AS dayofyear
    FROM hourly_series"""


def day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' earliest timestamp and its day of year."""
    return with_calendar(
        _read_hourly_series(spark, data_dir)
        .groupBy(SERIES)
        .agg(F.min(PICKUP).alias(PICKUP)),
        ["dayofyear"],
    )


DAY_OF_YEAR_SQL = """
    SELECT *, dayofyear(tpep_pickup_datetime)::INT AS dayofyear
    FROM (SELECT series_id, min(tpep_pickup_datetime) AS tpep_pickup_datetime FROM hourly_series GROUP BY series_id)"""


def _rollup_sql(grain: str, interval: str) -> str:
    return f"""
        WITH dated AS (SELECT *, date_trunc('{grain}', tpep_pickup_datetime)::TIMESTAMP AS start FROM hourly_series)
        SELECT series_id, (start + INTERVAL {interval} - INTERVAL 1 DAY)::DATE AS {grain}_end,
               coalesce(sum(passenger_demand), 0)::BIGINT AS passenger_demand, count(taxi_demand) AS taxi_demand,
               coalesce(sum(taxi_demand), 0)::BIGINT AS taxi_total
        FROM (SELECT series_id, unnest(generate_series(min(start), max(start), INTERVAL {interval})) AS start
              FROM dated GROUP BY series_id)
        LEFT JOIN dated USING (series_id, start) GROUP BY series_id, start"""


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each series by week (Monday to Sunday)."""
    return roll_up(_read_hourly_series(spark, data_dir), "week", SERIES_KEYS)


RESAMPLE_WEEKLY_SQL = _rollup_sql("week", "7 DAY")


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each series by month."""
    return roll_up(_read_hourly_series(spark, data_dir), "month", SERIES_KEYS)


RESAMPLE_MONTHLY_SQL = _rollup_sql("month", "1 MONTH")


def resample_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each series by quarter."""
    return roll_up(_read_hourly_series(spark, data_dir), "quarter", SERIES_KEYS)


RESAMPLE_QUARTERLY_SQL = _rollup_sql("quarter", "3 MONTH")


def _rolling_stats_sql(value: str, **aggregates: str) -> str:
    stat_exprs = ", ".join(
        f"CASE WHEN count({value}) OVER day = 24 THEN {aggregate}({value}) OVER day END AS {alias}"
        for alias, aggregate in aggregates.items()
    )
    return f"""
        SELECT series_id, tpep_pickup_datetime, {value}, {stat_exprs} FROM {sql.TIMESTAMPED_SERIES}
        WINDOW day AS (PARTITION BY series_id ORDER BY tpep_pickup_datetime ROWS 23 PRECEDING)"""


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-row rolling mean and standard deviation of passenger demand."""
    return with_rolling_stats(_timed(spark, data_dir, PASSENGER_DEMAND), SERIES_KEYS)


ROLLING_MEAN_STD_SQL = _rolling_stats_sql(
    "passenger_demand", rolling_mean="avg", rolling_std="stddev"
)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-row rolling mean of trip demand."""
    return with_rolling_stats(
        _timed(spark, data_dir, TAXI_DEMAND), SERIES_KEYS, TAXI_DEMAND
    ).drop("rolling_std")


ROLLING_MEAN_SQL = _rolling_stats_sql("taxi_demand", rolling_mean="avg")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-row rolling standard deviation of trip demand."""
    return with_rolling_stats(
        _timed(spark, data_dir, TAXI_DEMAND), SERIES_KEYS, TAXI_DEMAND
    ).drop("rolling_mean")


ROLLING_STD_SQL = _rolling_stats_sql("taxi_demand", rolling_std="stddev")


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of passenger demand on hour of day for each series."""
    return trend.fit_hourly_trend(_read_hourly_series(spark, data_dir), SERIES_KEYS)


TREND_FIT_SQL = """
    SELECT series_id, CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(passenger_demand, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(passenger_demand, x) END AS intercept, count(x) AS n
    FROM (SELECT *, CASE WHEN passenger_demand IS NOT NULL THEN hour(tpep_pickup_datetime) END AS x FROM hourly_series)
    GROUP BY series_id"""


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add fitted values and residuals from each series' hour-of-day regression."""
    return trend.with_hourly_trend(
        _timed(spark, data_dir, PASSENGER_DEMAND), SERIES_KEYS
    )


TREND_LINE_SQL = f"""
    SELECT series_id, tpep_pickup_datetime, passenger_demand, intercept + slope * hour(tpep_pickup_datetime) AS trend,
           passenger_demand - trend AS residual
    FROM {sql.TIMESTAMPED_SERIES} JOIN ({TREND_FIT_SQL}) USING (series_id)"""


def long_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' passenger demand growth per day, controlling for daily seasonality."""
    return trend.fit_growth(_read_hourly_series(spark, data_dir), SERIES_KEYS)


LONG_TERM_TREND_SQL = f"""
    WITH centred AS (
        SELECT series_id, passenger_demand AS y, y - avg(y) OVER same_hour AS dy,
               epoch_us(tpep_pickup_datetime) / 864e8 AS x, x - avg(x) OVER same_hour AS dx
        FROM {sql.TIMESTAMPED_SERIES} WHERE passenger_demand IS NOT NULL
        WINDOW same_hour AS (PARTITION BY series_id, hour(tpep_pickup_datetime)))
    SELECT series_id, count(y) AS n, sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope_per_day, avg(y) AS mean_demand
    FROM (SELECT DISTINCT series_id FROM hourly_series) LEFT JOIN centred USING (series_id) GROUP BY series_id"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose passenger demand into a moving-average trend, daily seasonality and a residual."""
    return seasonality.decompose(_read_hourly_series(spark, data_dir), SERIES_KEYS)


SEASONAL_DECOMPOSITION_SQL = f"""
    WITH known AS (
        SELECT series_id, tpep_pickup_datetime AS ts, hour(ts) AS hour, passenger_demand AS y
        FROM {sql.TIMESTAMPED_SERIES} WHERE y IS NOT NULL),
    smoothed AS (
        SELECT a.series_id, a.ts, a.hour, a.y,
               CASE WHEN count(*) = 25 THEN sum(b.y / if(abs(shift) = 12, 48, 24)) END AS trend
        FROM (SELECT *, unnest(range(-12, 13)) AS shift FROM known) a
        JOIN known b ON a.series_id = b.series_id AND b.ts = a.ts + to_hours(shift) GROUP BY ALL),
    effects AS (
        SELECT series_id, hour,
               CASE WHEN count(effect) OVER series = 24 THEN effect - avg(effect) OVER series END AS seasonal
        FROM (SELECT series_id, hour, avg(y - trend) AS effect FROM smoothed GROUP BY ALL)
        WINDOW series AS (PARTITION BY series_id))
    SELECT series_id, ts AS tpep_pickup_datetime, y AS passenger_demand, trend, seasonal,
           y - trend - seasonal AS residual
    FROM smoothed JOIN effects USING (series_id, hour)"""


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and median trip demand by day of week and hour, ranked by median."""
    return seasonality.weekly_profile(_read_hourly_series(spark, data_dir), SERIES_KEYS)


WEEKLY_HOUR_PROFILE_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY median_demand DESC, dayofweek, hour)::INT AS peak_rank
    FROM (SELECT series_id, {sql.WEEKDAY} AS dayofweek, hour(tpep_pickup_datetime)::INT AS hour, count(*) AS n,
                 avg(taxi_demand) AS mean_demand, median(taxi_demand::DOUBLE) AS median_demand
          FROM {sql.TIMESTAMPED_SERIES} WHERE taxi_demand IS NOT NULL GROUP BY ALL)"""


def _lagged_pairs_sql(measures: str, max_lag: str) -> str:
    return f"""(
        WITH centred AS (
            SELECT series_id, measure, count(*) OVER series AS n, demand - avg(demand) OVER series AS d,
                   row_number() OVER (series ORDER BY tpep_pickup_datetime) AS t
            FROM {sql.UNPIVOTED_SERIES} WHERE tpep_pickup_datetime IS NOT NULL AND measure IN ({measures})
            WINDOW series AS (PARTITION BY series_id, measure))
        SELECT a.series_id, a.measure, a.n, lag::INT AS lag,
               coalesce(sum(a.d * b.d), 0) / nullif(sum(a.d * a.d), 0) AS acf
        FROM (SELECT *, unnest(generate_series(0, ({max_lag})::BIGINT)) AS lag FROM centred) a
        LEFT JOIN centred b ON a.series_id = b.series_id AND a.measure = b.measure AND b.t = a.t + lag
        GROUP BY ALL)"""


def autocorrelation_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger demand autocorrelation at all lags, with 95% and 99% white-noise confidence bands."""
    return with_white_noise_bands(
        autocorrelations(_read_hourly_series(spark, data_dir), SERIES_KEYS)
    )


AUTOCORRELATION_FULL_SQL = f"""
    SELECT series_id, lag, acf, 1.959964 / sqrt(n) AS band95, 2.575829 / sqrt(n) AS band99
    FROM {_lagged_pairs_sql("'passenger_demand'", "n")} WHERE lag > 0"""


def acf_bartlett(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short-lag autocorrelation for both measures, with a 95% confidence band from Bartlett's formula."""
    unpivoted, group_cols = unpivot_measures_with_groups(
        _read_hourly_series(spark, data_dir), SERIES_KEYS
    )
    return with_bartlett_band(
        autocorrelations(
            unpivoted, group_cols, "demand", max_lag=max_correlogram_lag()
        ),
        group_cols,
    )


ACF_BARTLETT_SQL = f"""
    SELECT series_id, measure, lag, acf,
           CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0
                ELSE 1.959964 * sqrt((1 + 2 * sum(if(lag > 0, acf * acf, 0)) OVER shorter) / n) END AS band
    FROM {_lagged_pairs_sql("'passenger_demand', 'taxi_demand'", "least(ceil(10 * log10(n)), n - 1)")}
    WINDOW shorter AS (PARTITION BY series_id, measure ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series' passenger demand."""
    return stationarity.adf_test(_read_hourly_series(spark, data_dir), SERIES_KEYS)


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the differencing order that makes each series stationary according to the unit-root test."""
    return stationarity.differencing_order(
        _read_hourly_series(spark, data_dir), SERIES_KEYS
    )
