"""Forecasts for the 24 hours after a forecast origin, using one global model for all series and horizons.

Days are numbered relative to each series' latest row. Day 1 is the live forecast, day 0 is the backtest, and
earlier days are training examples of the same form. Each hour's features use only data available at the start
of its day, so forecasting is direct rather than recursive and all horizons are predicted in one pass.

The model learns a correction to a naive baseline: the median of the same hour over the past week, or the last
value for a series without daily seasonality. A series' first day has no such baseline and is never predicted.
It is scaled by its own mean instead, so the model can still learn the daily profile from it.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from curbpulse.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    MICROS_PER_DAY,
    add_hours,
    epoch_micros,
    hours_between,
)
from curbpulse.models.evaluation import ACTUAL, PREDICTION, score
from curbpulse.models.features import select_observed_demand
from curbpulse.models.trees import (
    LABEL,
    SCALE,
    MISSING_FEATURE_VALUE,
    EnsembleConfig,
    ModelVersions,
    quantize,
    predict,
    to_relative_log_scale,
    time_of_week_features,
    build_training_set,
)
from curbpulse.operators.groups import GroupStats, null_safe_join
from curbpulse.operators.running import last_seen, with_running_aggregates
from curbpulse.operators.windows import lag_by_hours, with_hourly_windows
from curbpulse.reporting import log_rows, step
from curbpulse.schema import PICKUP, TAXI_DEMAND
from curbpulse.sources.batch_table import BatchTable, upsert_by
from curbpulse.workspace import materialize

DAY = "day_number"
LIVE_DAY, BACKTEST_DAY = 1, 0

# A day whose coefficient of variation is below this threshold is treated as having no daily seasonality.
FLAT_VARIATION_THRESHOLD = 0.2

FEATURES = (
    "hour",
    "is_weekend",
    "staleness",
    "last_value",
    "last_mean",
    "week_before",
    "usual_at_hour",
)
MODEL = EnsembleConfig("forest", max_depth=8, trees=12)

_FORECAST_SCHEMA = "run_kind string, origin timestamp_ntz, horizon int, target_time timestamp_ntz, actual bigint, prediction double"


def examples(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the features and ``day_number`` for every observed hour and every hour of the two forecast days."""
    demand_df = select_observed_demand(series, by)
    latest_df = materialize(
        demand_df.groupBy(*by)
        .agg(F.max(PICKUP).alias("_latest"))
        .dropna(subset=["_latest"])
    )
    day = F.ceil((epoch_micros(PICKUP) - epoch_micros("_latest")) / MICROS_PER_DAY)
    hour_offsets = F.explode(F.sequence(F.lit(1 - HOURS_PER_DAY), F.lit(HOURS_PER_DAY)))
    targets_df = latest_df.withColumn("_step", hour_offsets).withColumn(
        PICKUP, add_hours("_latest", F.col("_step"))
    )
    hourly_df = (
        null_safe_join(demand_df, latest_df, by)
        .unionByName(targets_df, allowMissingColumns=True)
        .withColumn(DAY, day)
    )

    lagged_df = with_hourly_windows(
        hourly_df, by, PICKUP, _same_hour_lags, back=HOURS_PER_WEEK
    )
    is_example = F.isnotnull("_step") | (F.col(DAY) < BACKTEST_DAY)
    is_flat = F.col("_dawn.spread") < FLAT_VARIATION_THRESHOLD * F.col("_dawn.mean")
    baseline = F.coalesce(
        F.when(is_flat, F.col("_dawn.value")), "_usual", "_dawn.mean", "_own_mean"
    )
    history_features = {
        "last_value": F.col("_dawn.value"),
        "last_mean": F.col("_dawn.mean"),
        "week_before": F.element_at("_same_hour", -1),
        "usual_at_hour": F.col("_usual"),
    }
    return (
        null_safe_join(
            lagged_df.filter(is_example),
            _get_start_of_day_state(hourly_df, GroupStats.of(series, by)),
            [*by, DAY],
        )
        .withColumn("_usual", _array_median(F.col("_same_hour")))
        .withColumn(SCALE, F.greatest(baseline, F.lit(1.0)))
        .select(
            *by,
            PICKUP,
            DAY,
            (F.pmod(F.col("_step") - 1, F.lit(HOURS_PER_DAY)) + 1).alias("horizon"),
            ACTUAL,
            F.isnotnull("_dawn").alias("has_history"),
            to_relative_log_scale(ACTUAL).alias(LABEL),
            SCALE,
            *time_of_week_features(PICKUP),
            F.coalesce(
                F.floor(F.log(hours_between("_dawn.time", PICKUP))),
                F.lit(MISSING_FEATURE_VALUE),
            ).alias("staleness"),
            *(
                quantize(to_relative_log_scale(value)).alias(name)
                for name, value in history_features.items()
            ),
        )
    )


def _same_hour_lags(window: WindowSpec) -> dict[str, Column]:
    lag_hours = range(HOURS_PER_DAY, HOURS_PER_WEEK + 1, HOURS_PER_DAY)
    return {
        ACTUAL: lag_by_hours(TAXI_DEMAND, 0, window),
        "_same_hour": F.array(
            *(lag_by_hours(TAXI_DEMAND, hours, window) for hours in lag_hours)
        ),
    }


def _array_median(values: Column) -> Column:
    """Return the median of an array's non-null values."""
    sorted_values = F.sort_array(F.array_compact(values))
    middle = (F.size(sorted_values) - 1) / 2
    return (
        F.get(sorted_values, F.floor(middle).cast("int")) / 2
        + F.get(sorted_values, F.ceil(middle).cast("int")) / 2
    )


def _get_start_of_day_state(hourly_df: DataFrame, groups: GroupStats) -> DataFrame:
    """Return the previous observed day's last value, last timestamp, mean and standard deviation per series and day."""
    observed_at = F.when(F.isnotnull(TAXI_DEMAND), F.col(PICKUP))
    day_stats = F.struct(
        F.max_by(TAXI_DEMAND, observed_at).alias("value"),
        F.max(observed_at).alias("time"),
        F.avg(TAXI_DEMAND).alias("mean"),
        F.stddev_pop(TAXI_DEMAND).alias("spread"),
    )
    daily_df = hourly_df.groupBy(*groups, DAY).agg(
        F.when(F.count(TAXI_DEMAND) > 0, day_stats).alias("_close")
    )
    return with_running_aggregates(
        daily_df, groups, [DAY], _dawn=last_seen("_close")
    ).select(*groups, DAY, "_dawn", F.col("_close.mean").alias("_own_mean"))


def forecast(
    model: PipelineModel | None, examples_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Predict the live and backtest rows of :func:`examples`. Rows with no history get a null prediction."""
    return predict(model, examples_df.filter(F.col(DAY) >= BACKTEST_DAY)).select(
        *by,
        F.when(F.col(DAY) == LIVE_DAY, "live").otherwise("backtest").alias("run_kind"),
        add_hours(PICKUP, -F.col("horizon")).alias("origin"),
        "horizon",
        F.col(PICKUP).alias("target_time"),
        ACTUAL,
        F.when(F.col("has_history"), F.col(PREDICTION)).alias(PREDICTION),
    )


def get_forecast_table(
    series: DataFrame, output: str, by: Sequence[str] = ()
) -> BatchTable:
    """Return the table of forecasts from all runs, upserted by series keys, run kind and origin."""
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in series.select(*by).dtypes),
            _FORECAST_SCHEMA,
        ]
    )
    return BatchTable(
        series.sparkSession,
        f"{output}/forecasts",
        schema,
        upsert_by(*by, "run_kind", "origin"),
    )


@step("next-day forecast")
def run_forecast(
    series: DataFrame, output: str, by: Sequence[str] = (), retrain: bool = True
) -> DataFrame:
    """Write ``forecasts`` using the latest model under ``models``, training a new one first if ``retrain`` is set."""
    spark = series.sparkSession
    examples_df = materialize(examples(series, by))
    versions = ModelVersions(spark, f"{output}/models")
    has_model = _train(examples_df, by, versions) if retrain else True
    forecasts_df = forecast(versions.load() if has_model else None, examples_df, by)

    table = get_forecast_table(series, output, by)
    written_df = table.write(table.next_batch_id(), forecasts_df)
    log_rows("back-test scores", score(written_df))
    return written_df


def _train(examples_df: DataFrame, by: Sequence[str], versions: ModelVersions) -> bool:
    """Train and save a model on the days before the backtest. Return whether there was any training data."""
    training_df = build_training_set(
        examples_df.filter(F.col(DAY) < BACKTEST_DAY), FEATURES, F.sqrt(SCALE)
    )
    if training_df is not None:
        versions.save(MODEL.fit(training_df, FEATURES))
    return training_df is not None
