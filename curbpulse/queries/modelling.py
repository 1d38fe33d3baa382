"""Feature engineering, demand model training and evaluation queries."""

from pyspark.sql import DataFrame, SparkSession

from curbpulse.models.daily_profiles import run_clustering, run_pca
from curbpulse.models.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoder,
)
from curbpulse.models.evaluation import baseline_errors, weekly_model_error
from curbpulse.models.features import rank_features, run_feature_table
from curbpulse.models.next_day import run_forecast
from curbpulse.models.next_hour import run_training, run_tuning
from curbpulse.models.retraining import SETTINGS, run_retraining
from curbpulse.models.zone_model import run_zone_training
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import ROW_SEQ, SERIES
from curbpulse.sources.tables import read_table, table_path
from curbpulse.workspace import new_scratch_path

BY = (SERIES,)

_OBSERVED = f"(SELECT * EXCLUDE (passenger_demand) FROM {sql.TIMESTAMPED_SERIES} WHERE taxi_demand IS NOT NULL)"


def _read_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_series")


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar, lag and rolling features for hourly trip demand, without look-ahead leakage."""
    return run_feature_table(
        _read_hourly_series(spark, data_dir), new_scratch_path(spark, "features"), BY
    )


_LAG_JOINS = " ".join(
    f"""LEFT JOIN (SELECT series_id, tpep_pickup_datetime + INTERVAL {hours} HOUR AS tpep_pickup_datetime,
                          taxi_demand AS lag_{hours} FROM {_OBSERVED}) USING (series_id, tpep_pickup_datetime)"""
    for hours in (1, 24, 168)
)
DEMAND_FEATURE_TABLE_SQL = f"""
    SELECT series_id, tpep_pickup_datetime, taxi_demand, hour(tpep_pickup_datetime)::INT AS hour,
           day(tpep_pickup_datetime)::INT AS day, month(tpep_pickup_datetime)::INT AS month, {sql.WEEKDAY} AS dayofweek,
           lag_1, lag_24, lag_168,
           CASE WHEN count(*) OVER earlier = 24 THEN avg(taxi_demand) OVER earlier END AS rolling_mean,
           CASE WHEN count(*) OVER earlier = 24 THEN stddev(taxi_demand) OVER earlier END AS rolling_std
    FROM {_OBSERVED} {_LAG_JOINS}
    WINDOW earlier AS (
        PARTITION BY series_id ORDER BY tpep_pickup_datetime ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"""


def select_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' calendar and lag features by absolute correlation with trip demand."""
    return rank_features(_read_hourly_series(spark, data_dir), BY)


SELECT_DEMAND_FEATURES_SQL = f"""
    SELECT *, row_number() OVER (
        PARTITION BY series_id ORDER BY round(abs(correlation), 6) DESC NULLS LAST, feature)::INT AS feature_rank
    FROM (SELECT series_id, feature, count(x) AS n, nullif(corr(x, taxi_demand), 'NaN') AS correlation
          FROM ({DEMAND_FEATURE_TABLE_SQL})
          UNPIVOT INCLUDE NULLS (x FOR feature IN ("hour", "day", "month", dayofweek, lag_1, lag_24, lag_168))
          GROUP BY ALL)"""


def encode_scale_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index categorical and standardize numeric trip features, using a fitted, saved and reloaded encoder."""
    trips = read_table(spark, data_dir, "trips")
    encoded = (
        FeatureEncoder(new_scratch_path(spark, "encoder")).fit(trips).transform(trips)
    )
    return encoded.select(
        ROW_SEQ, *CATEGORICAL_FEATURES.values(), *NUMERIC_FEATURES.values()
    )


_CODES = ", ".join(
    f"coalesce({index_col}, (SELECT count(DISTINCT {name}) FROM trips))::INT AS {index_col}"
    for name, index_col in CATEGORICAL_FEATURES.items()
)
_CODE_JOINS = " ".join(
    f"""LEFT JOIN (SELECT {name}, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS {index_col}
                   FROM trips WHERE {name} IS NOT NULL GROUP BY {name}) USING ({name})"""
    for name, index_col in CATEGORICAL_FEATURES.items()
)
_SCORES = ", ".join(
    f"""CASE WHEN isfinite({name}) THEN coalesce(({name} - (SELECT avg({name}) FROM trips WHERE isfinite({name})))
        / (SELECT nullif(stddev_pop({name}), 0) FROM trips WHERE isfinite({name})), 0) END AS {scaled_col}"""
    for name, scaled_col in NUMERIC_FEATURES.items()
)
ENCODE_SCALE_TRIPS_SQL = f"SELECT row_seq, {_CODES}, {_SCORES} FROM trips {_CODE_JOINS}"


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive forecasts at lags of 1, 24 and 168 hours, the baselines that a model must beat."""
    return baseline_errors(_read_hourly_series(spark, data_dir), BY)


BASELINE_FORECAST_ERRORS_SQL = f"""
    SELECT series_id, lag_hours, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           1 - avg(miss * miss) / nullif(var_pop(taxi_demand) FILTER (miss IS NOT NULL), 0) AS r2
    FROM (SELECT series_id, taxi_demand, unnest([1, 24, 168]) AS lag_hours,
                 unnest([lag_1, lag_24, lag_168])::DOUBLE - taxi_demand AS miss
          FROM ({DEMAND_FEATURE_TABLE_SQL}))
    GROUP BY ALL"""


def monitor_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly post-training error of each series' hour-of-day mean model and flag drift."""
    return weekly_model_error(_read_hourly_series(spark, data_dir), BY)


MONITOR_MODEL_ERROR_SQL = f"""
    WITH dated AS (
        SELECT *, tpep_pickup_datetime < min(tpep_pickup_datetime) OVER (PARTITION BY series_id) + INTERVAL 336 HOUR
                      AS trains
        FROM {_OBSERVED}),
    missed AS (
        SELECT *, avg(taxi_demand) FILTER (trains) OVER (PARTITION BY series_id, hour(tpep_pickup_datetime))
                      - taxi_demand AS miss
        FROM dated)
    SELECT series_id, {sql.WEEK_END} AS week_end, count(*) AS n, avg(miss) AS bias, sqrt(avg(miss * miss)) AS rmse,
           train_rmse, rmse - 2 * train_rmse > 1e-9 AS drifted
    FROM missed
    JOIN (SELECT series_id, sqrt(avg(miss * miss)) AS train_rmse FROM missed WHERE trains GROUP BY 1) USING (series_id)
    WHERE NOT trains AND miss IS NOT NULL GROUP BY series_id, week_end, train_rmse"""


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the daily demand profiles of all series into four clusters."""
    return run_clustering(
        _read_hourly_series(spark, data_dir), new_scratch_path(spark, "clusters"), BY
    )


def daily_profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the daily profiles (24 hourly demand shares)."""
    return run_pca(
        _read_hourly_series(spark, data_dir), new_scratch_path(spark, "pca"), BY
    ).drop("mean_share")


def train_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return next-hour predictions on a holdout of each series' latest hours."""
    return run_training(
        _read_hourly_series(spark, data_dir), new_scratch_path(spark, "forest"), BY
    )


def tune_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forests and gradient-boosted trees at two depths on a holdout set and flag the best model."""
    return run_tuning(
        _read_hourly_series(spark, data_dir), new_scratch_path(spark, "tuning"), BY
    ).drop("trees", "step_size")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model version for each quarter and promote it if it outperforms the production model."""
    return run_retraining(
        _read_hourly_series(spark, data_dir), new_scratch_path(spark, "registry"), BY
    ).drop(*SETTINGS)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next 24 hours with a saved model and backtest on its last 24 hours."""
    return run_forecast(
        _read_hourly_series(spark, data_dir), new_scratch_path(spark, "forecast"), BY
    ).drop("origin")


def train_zone_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hourly demand per zone for September 2025 with gradient-boosted trees trained on earlier months."""
    zones, weather = (
        read_table(spark, data_dir, name) for name in ("zones", "weather_obs")
    )
    return run_zone_training(
        spark,
        table_path(data_dir, "trips"),
        zones,
        weather,
        new_scratch_path(spark, "zone-model"),
    )
