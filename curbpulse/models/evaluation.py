"""Forecast evaluation: regression metrics, naive baselines and drift monitoring of a simple model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.clock import HOURS_PER_WEEK, add_hours, week_end
from curbpulse.functions.values import alias_columns, has_multiple_values
from curbpulse.models.features import LAG_HOURS, select_observed_demand
from curbpulse.operators.groups import GroupKeys, null_safe_join
from curbpulse.operators.windows import with_hour_lags
from curbpulse.reporting import log_rows
from curbpulse.schema import PICKUP, TAXI_DEMAND
from curbpulse.sources.sinks import write_parquet
from curbpulse.workspace import materialize

ACTUAL = "actual"
PREDICTION = "prediction"

MONITOR_TRAINING_HOURS = 2 * HOURS_PER_WEEK
DRIFT_FACTOR = 2
DRIFT_TOLERANCE = 1e-9


def regression_metrics(
    actual_col: str = ACTUAL, prediction_col: str = PREDICTION
) -> dict[str, Column]:
    """Return the aggregates ``n``, ``rmse``, ``mae`` and ``r2`` over rows with a prediction and an actual value."""
    error = F.col(prediction_col).cast("double") - F.col(actual_col)
    mse = F.avg(error * error)
    scored_actual = F.when(error.isNotNull(), F.col(actual_col))
    return {
        "n": F.count(error),
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": F.when(
            has_multiple_values(scored_actual),
            1 - F.try_divide(mse, F.var_pop(scored_actual)),
        ),
    }


def score(predictions: DataFrame) -> DataFrame:
    """Aggregate the predictions into a single row of :func:`regression_metrics`."""
    return predictions.agg(*alias_columns(regression_metrics()))


def store_predictions(predictions: DataFrame, output: str) -> DataFrame:
    """Write held-out ``predictions`` and their ``scores``, and log the scores."""
    written_df = write_parquet(predictions, f"{output}/predictions.parquet")
    log_rows(
        "held-out scores", write_parquet(score(written_df), f"{output}/scores.parquet")
    )
    return written_df


def baseline_errors(series: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Compute per-series error metrics for naive forecasts with lags of one hour, one day and one week."""
    lag_metrics = [
        F.struct(
            F.lit(hours).alias("lag_hours"),
            *alias_columns(regression_metrics(TAXI_DEMAND, f"lag_{hours}")),
        )
        for hours in LAG_HOURS
    ]
    lagged_df = with_hour_lags(
        select_observed_demand(series, by), by, TAXI_DEMAND, LAG_HOURS
    )
    return (
        lagged_df.groupBy(*by)
        .agg(F.array(*lag_metrics).alias("_scores"))
        .select(*by, F.inline("_scores"))
    )


def weekly_model_error(
    series: DataFrame, by: GroupKeys = (), training_hours: int = MONITOR_TRAINING_HOURS
) -> DataFrame:
    """Compute the weekly errors of an hour-of-day mean model fitted on each series' first ``training_hours``.

    A week is flagged as ``drifted`` if its RMSE is more than twice the training RMSE.
    """
    demand_df = select_observed_demand(series, by)
    cutoffs_df = materialize(
        demand_df.groupBy(*by).agg(
            add_hours(F.min(PICKUP), training_hours).alias("_training_end")
        )
    )
    hourly_df = null_safe_join(demand_df, cutoffs_df, by).withColumn(
        "_hour", F.hour(PICKUP)
    )
    is_training = F.col(PICKUP) < F.col("_training_end")

    series_window = Window.partitionBy(*by)
    train_rmse = F.sqrt(
        F.sum(F.col("_n") * F.col("_variance")).over(series_window)
        / F.sum("_n").over(series_window)
    )
    model_df = (
        hourly_df.filter(is_training)
        .groupBy(*by, "_hour")
        .agg(
            F.count("*").alias("_n"),
            F.avg(TAXI_DEMAND).alias(PREDICTION),
            F.var_pop(TAXI_DEMAND).alias("_variance"),
        )
        .select(*by, "_hour", PREDICTION, train_rmse.alias("train_rmse"))
    )
    metrics = regression_metrics(TAXI_DEMAND)
    weekly_df = (
        null_safe_join(
            hourly_df.filter(~is_training), model_df, [*by, "_hour"], "inner"
        )
        .groupBy(*by, week_end(PICKUP).alias("week_end"))
        .agg(
            metrics["n"].alias("n"),
            F.avg(F.col(PREDICTION) - F.col(TAXI_DEMAND)).alias("bias"),
            metrics["rmse"].alias("rmse"),
            F.max("train_rmse").alias("train_rmse"),
        )
    )
    return weekly_df.withColumn(
        "drifted", F.col("rmse") - DRIFT_FACTOR * F.col("train_rmse") > DRIFT_TOLERANCE
    )
