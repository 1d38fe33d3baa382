"""Global model that predicts hourly trip counts for all series from the preceding hours.

The last 20% of each series is held out, so validation data is always later than that series' training data.
"""

import dataclasses
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, hours_between
from curbpulse.models.evaluation import (
    ACTUAL,
    PREDICTION,
    regression_metrics,
    score,
    store_predictions,
)
from curbpulse.models.features import select_observed_demand
from curbpulse.models.trees import (
    LABEL,
    SCALE,
    EnsembleConfig,
    ModelVersions,
    quantize,
    predict,
    to_relative_log_scale,
    time_of_week_features,
    build_training_set,
)
from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    large_groups_apart,
    with_group_aggregates,
)
from curbpulse.operators.ordering import POSITION, with_position
from curbpulse.operators.windows import ROLLING_ROWS, with_hour_lags, with_row_frames
from curbpulse.reporting import step
from curbpulse.schema import PICKUP, TAXI_DEMAND
from curbpulse.sources.tables import create_small_table
from curbpulse.workspace import materialize

HELD_OUT = "is_held_out"
HOLD_OUT_ONE_IN = 5

SEASONAL_LAGS = (HOURS_PER_DAY, HOURS_PER_WEEK)
DEMAND_LAG_FEATURES = ("previous", *(f"lag_{hours}" for hours in SEASONAL_LAGS))
FEATURES = ("hour", "is_weekend", "follows_hole", *DEMAND_LAG_FEATURES)

FOREST = EnsembleConfig("forest", max_depth=8, trees=12)
CANDIDATE_MODELS = (
    EnsembleConfig("forest", max_depth=3, trees=12),
    EnsembleConfig("forest", max_depth=6, trees=12),
    EnsembleConfig("boosted", max_depth=3, trees=8),
    EnsembleConfig("boosted", max_depth=6, trees=8),
)
_SCORES_SCHEMA = (
    "family string, max_depth int, trees int, step_size double, n_train bigint, n_valid bigint, "
    "rmse double, mae double, r2 double, baseline_mae double, is_best boolean"
)


@large_groups_apart
def examples(series: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Build the features and label for each observed hour, scaling demand by the mean of up to 24 preceding rows."""

    def lookback_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag(TAXI_DEMAND).over(window),
            "_previous_time": F.lag(PICKUP).over(window),
            "_recent": F.sum(F.col(TAXI_DEMAND).cast("double")).over(
                window.rowsBetween(-ROLLING_ROWS, -1)
            ),
        }

    observed_df = select_observed_demand(series, by)
    groups = GroupStats.of(series, by)
    indexed_df = with_position(
        with_group_aggregates(observed_df, groups, _size=F.count("*")), groups, [PICKUP]
    )
    rolling_mean = F.try_divide("_recent", F.least(POSITION, F.lit(ROLLING_ROWS)))
    windowed_df = with_row_frames(
        indexed_df, groups, [PICKUP], lookback_columns, ROLLING_ROWS, position=POSITION
    )
    scaled_df = windowed_df.withColumn(SCALE, F.greatest(rolling_mean, F.lit(1.0)))
    return with_hour_lags(scaled_df, by, TAXI_DEMAND, SEASONAL_LAGS).select(
        *by,
        PICKUP,
        F.col(TAXI_DEMAND).alias(ACTUAL),
        (
            F.col(POSITION)
            >= F.col("_size") - F.floor(F.col("_size") / HOLD_OUT_ONE_IN)
        ).alias(HELD_OUT),
        to_relative_log_scale(TAXI_DEMAND).alias(LABEL),
        SCALE,
        *time_of_week_features(PICKUP),
        F.coalesce(hours_between("_previous_time", PICKUP) > 1, F.lit(True)).alias(
            "follows_hole"
        ),
        *(
            quantize(to_relative_log_scale(name)).alias(name)
            for name in DEMAND_LAG_FEATURES
        ),
    )


def _split_train_holdout(
    series: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the examples into training and holdout sets."""
    examples_df = materialize(examples(series, by))
    return examples_df.filter(~F.col(HELD_OUT)), examples_df.filter(HELD_OUT)


@step("forest training")
def run_training(
    series: DataFrame,
    output: str,
    by: Sequence[str] = (),
    ensemble: EnsembleConfig = FOREST,
) -> DataFrame:
    """Train a model, save it under ``models``, and write its holdout ``predictions`` and ``scores``."""
    train_df, holdout_df = _split_train_holdout(series, by)
    training_set = build_training_set(train_df, FEATURES, F.sqrt(SCALE))
    model = None
    if training_set is not None:
        model = ensemble.fit(training_set, FEATURES)
        ModelVersions(series.sparkSession, f"{output}/models").save(model)
    return store_predictions(
        predict(model, holdout_df).select(*by, PICKUP, ACTUAL, PREDICTION), output
    )


@step("tuning")
def run_tuning(
    series: DataFrame,
    output: str,
    by: Sequence[str] = (),
    candidates: Sequence[EnsembleConfig] = CANDIDATE_MODELS,
) -> DataFrame:
    """Evaluate each candidate on the holdout set and save the best as a new version under ``models``.

    The hyperparameters and metrics of all candidates are saved with that version. ``baseline_mae`` is the MAE of
    predicting each series' training mean. RMSE ties go to the shallower model.
    """
    spark = series.sparkSession
    train_df, holdout_df = _split_train_holdout(series, by)
    training_set, n_train, n_valid = run_concurrently(
        spark,
        lambda: build_training_set(train_df, FEATURES, F.sqrt(SCALE)),
        train_df.count,
        holdout_df.count,
    )
    if n_valid == 0:
        return create_small_table(spark, [], _SCORES_SCHEMA)

    def run_trial(candidate: EnsembleConfig) -> tuple:
        model = candidate.fit(training_set, FEATURES)
        return candidate, model, score(predict(model, holdout_df)).first()

    def compute_baseline_mae() -> float:
        means_df = materialize(
            train_df.groupBy(*by).agg(F.avg(ACTUAL).alias(PREDICTION))
        )
        return (
            null_safe_join(holdout_df, means_df, by)
            .agg(regression_metrics()["mae"])
            .first()[0]
        )

    baseline_mae, *trials = run_concurrently(
        spark,
        compute_baseline_mae,
        *(functools.partial(run_trial, config) for config in candidates),
    )
    best_config, best_model, _ = min(
        trials, key=lambda trial: (trial[2].rmse, trial[0].max_depth, trial[0].family)
    )
    rows = [
        (
            *dataclasses.astuple(config),
            n_train,
            n_valid,
            metrics.rmse,
            metrics.mae,
            metrics.r2,
            baseline_mae,
            config is best_config,
        )
        for config, _, metrics in trials
    ]
    versions = ModelVersions(spark, f"{output}/models")
    version = versions.save(
        best_model, candidates=create_small_table(spark, rows, _SCORES_SCHEMA)
    )
    return versions.table("candidates", version)
