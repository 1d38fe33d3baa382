"""Serve next-hour forecasts as their inputs arrive, regardless of arrival order."""

import functools

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import add_hours, timestamp_ntz_literal
from curbpulse.models.evaluation import ACTUAL, PREDICTION
from curbpulse.models.features import LAG_FEATURES, LAG_HOURS, select_observed_demand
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
from curbpulse.reporting import log, step
from curbpulse.schema import PICKUP, SERIES, SERIES_SCHEMA, TAXI_DEMAND
from curbpulse.sources.batch_table import upsert_by
from curbpulse.sources.dated_table import DatePartitionedTable
from curbpulse.streaming.job import StreamJob
from curbpulse.workspace import materialize

TARGET_TIME = "target_time"
SERVING_START = "2025-01-01 00:00:00"

FEATURES = (
    "hour",
    "is_weekend",
    "size",
    *(f"relative_{name}" for name in LAG_FEATURES),
)
MODEL = EnsembleConfig("forest", max_depth=8, trees=12)

_TARGET = [SERIES, TARGET_TIME]
_HOUR_OFFSETS = dict(zip((*LAG_FEATURES, ACTUAL), (*LAG_HOURS, 0)))


def _explode_to_targets(df: DataFrame) -> DataFrame:
    """Explode each observation into one row per target hour that uses it as a lag feature or as the actual."""
    exploded_df = df.withColumn(
        "_hours", F.explode(F.lit(list(_HOUR_OFFSETS.values())))
    )
    return exploded_df.withColumn(TARGET_TIME, add_hours(PICKUP, F.col("_hours")))


def _build_target_features(exploded_df: DataFrame) -> DataFrame:
    """Build features for the target hours that have all their lags, using the median lag value as the scale."""
    aggs = (
        F.max(F.when(F.col("_hours") == n, F.col(TAXI_DEMAND))).alias(name)
        for name, n in _HOUR_OFFSETS.items()
    )
    complete_df = (
        exploded_df.groupBy(_TARGET).agg(*aggs).dropna(subset=list(LAG_FEATURES))
    )
    scaled_df = complete_df.withColumn(
        SCALE, F.greatest(F.sort_array(F.array(*LAG_FEATURES))[1], F.lit(1.0))
    )
    lags = (
        quantize(to_relative_log_scale(name)).alias(f"relative_{name}")
        for name in LAG_FEATURES
    )
    return scaled_df.select(
        "*",
        *time_of_week_features(TARGET_TIME),
        F.floor(F.log(SCALE)).alias("size"),
        *lags,
    )


class NextHourForecastStream(StreamJob):
    """Forecast each hour from ``start`` onward once its one-hour, one-day and one-week demand lags are available.

    Call :meth:`train` first. A forecast is written immediately, then upserted with its ``actual`` when that arrives.
    Each batch reads only the history partitions within a week of its own dates.
    """

    input_schema = SERIES_SCHEMA
    needed = (SERIES, PICKUP, TAXI_DEMAND)

    def __init__(self, spark: SparkSession, folder: str, start: str = SERVING_START):
        super().__init__(spark, folder)
        self.is_served = F.col(TARGET_TIME) >= timestamp_ntz_literal(start)
        self.versions = ModelVersions(spark, f"{folder}/models")
        history_schema = (
            f"{SERIES} bigint, {PICKUP} timestamp_ntz, {TAXI_DEMAND} bigint"
        )
        self.history = DatePartitionedTable(
            spark, f"{folder}/history", history_schema, PICKUP
        )
        demand_fields = ", ".join(f"{name} bigint" for name in _HOUR_OFFSETS)
        forecast_schema = f"{SERIES} bigint, {TARGET_TIME} timestamp_ntz, {demand_fields}, {PREDICTION} double"
        self.forecasts = self.table("forecasts", forecast_schema, upsert_by(*_TARGET))

    @step("serving model training")
    def train(self, series: DataFrame) -> int | None:
        """Train and save a model on the hours before ``start``. Return its version, or None without training data."""
        examples = _build_target_features(
            _explode_to_targets(select_observed_demand(series, [SERIES])).filter(
                ~self.is_served
            )
        ).dropna(subset=[ACTUAL])
        training_set = build_training_set(
            examples.withColumn(LABEL, to_relative_log_scale(ACTUAL)),
            FEATURES,
            F.sqrt(SCALE),
        )
        return (
            None
            if training_set is None
            else self.versions.save(MODEL.fit(training_set, FEATURES))
        )

    @functools.cached_property
    def _model(self) -> PipelineModel | None:
        if self.versions.numbers():
            return self.versions.load()
        log.warning(
            "no model has been saved in %s, so the forecasts will be null",
            self.versions.folder,
        )
        return None

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_demand = select_observed_demand(batch, [SERIES]).withColumn(
            TARGET_TIME, add_hours(PICKUP, max(LAG_HOURS))
        )
        new_demand = new_demand.filter(self.is_served).drop(TARGET_TIME)
        affected_targets = materialize(
            _explode_to_targets(new_demand)
            .filter(self.is_served)
            .select(_TARGET)
            .distinct()
        )
        input_times = F.explode(
            F.array(
                *(add_hours(TARGET_TIME, -hours) for hours in _HOUR_OFFSETS.values())
            )
        )
        dates = self.history.dates_of(
            affected_targets.select(input_times.alias(PICKUP))
        )
        observed_demand = self.history.read(dates, before=batch_id).unionByName(
            new_demand
        )
        features_df = _build_target_features(
            _explode_to_targets(observed_demand).join(
                affected_targets, _TARGET, "left_semi"
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.forecasts.write(batch_id, predict(self._model, features_df)),
            lambda: self.history.append(batch_id, new_demand, dates),
        )

    def result(self) -> DataFrame:
        return self.forecasts.read()
