"""Quarterly retraining of the next-hour model, with a champion/challenger model registry."""

import dataclasses
import functools
from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import quarter_end
from curbpulse.models.evaluation import ACTUAL, PREDICTION, score, store_predictions
from curbpulse.models.next_hour import FEATURES, FOREST, examples
from curbpulse.models.trees import (
    LABEL,
    SCALE,
    WEIGHT,
    EnsembleConfig,
    ModelVersions,
    predict,
    build_training_set,
)
from curbpulse.operators.groups import GroupStats
from curbpulse.operators.running import running_sum, with_running_aggregates
from curbpulse.reporting import log_rows, step
from curbpulse.schema import PICKUP
from curbpulse.sources.batch_table import BatchTable
from curbpulse.sources.tables import create_small_table
from curbpulse.workspace import materialize

QUARTER = "quarter_end"
SETTINGS = ("family", "max_depth", "trees", "step_size", "saved_as")

_REGISTRY_SCHEMA = (
    f"{QUARTER} date, version int, n_train bigint, n_valid bigint, rmse double, mae double, baseline_mae double, "
    "champion_version int, champion_rmse double, promoted boolean, "
    "family string, max_depth int, trees int, step_size double, saved_as int"
)


class ModelRegistry:
    """Stores each version's hyperparameters and metrics in the ``registry`` table and its model under ``models``.

    A version is registered only once its row is written. The most recently promoted version is the champion.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(spark, f"{folder}/registry", _REGISTRY_SCHEMA)
        self._models = ModelVersions(spark, f"{folder}/models")
        self._load = functools.lru_cache(maxsize=1)(self._models.load)
        self.versions: list[Row] = sorted(self.table.read().collect())

    @property
    def champion(self) -> Row | None:
        """The registry row of the most recently promoted version, if any."""
        return next((row for row in reversed(self.versions) if row.promoted), None)

    def serving_model(self) -> PipelineModel:
        """Load the saved champion model."""
        if self.champion is None:
            raise FileNotFoundError(
                f"No version has been promoted in {self.table.path}."
            )
        return self._load(self.champion.saved_as)

    def add(self, model: PipelineModel, ensemble: EnsembleConfig, **results) -> None:
        """Save and register the next version. ``results`` supplies the remaining registry columns."""
        batch_id = len(self.versions)
        saved_as = self._models.save(model)
        values = {
            "version": batch_id + 1,
            "saved_as": saved_as,
            **dataclasses.asdict(ensemble),
            **results,
        }
        row = Row(**{name: values[name] for name in self.table.fields.names})
        self.table.write(
            batch_id, create_small_table(self.table.spark, [row], _REGISTRY_SCHEMA)
        )
        self.versions.append(row)


def _compute_quarterly_baselines(df: DataFrame, groups: GroupStats) -> list[Row]:
    """Return each quarter's row count and the MAE of a per-series running mean baseline, sorted by quarter."""
    aggregates = {
        "_sum": running_sum(F.col(ACTUAL).cast("double")),
        "_count": running_sum(F.lit(1)),
    }
    running_df = with_running_aggregates(
        df.select(*groups, PICKUP, QUARTER, ACTUAL), groups, [PICKUP], **aggregates
    )
    abs_error = F.abs(
        F.coalesce(F.col("_sum") / F.col("_count"), F.lit(0.0)) - F.col(ACTUAL)
    )
    baselines_df = running_df.groupBy(QUARTER).agg(
        F.count("*").alias("n_valid"), F.avg(abs_error).alias("baseline_mae")
    )
    return sorted(baselines_df.collect())


@step("retraining")
def run_retraining(
    series: DataFrame,
    output: str,
    by: Sequence[str] = (),
    ensemble: EnsembleConfig = FOREST,
) -> DataFrame:
    """Train a challenger for each quarter on all earlier data and promote it if it outperforms the champion.

    The models are compared by RMSE on that quarter, which is out of sample for both. The first version is always
    promoted. Subsequent runs process only quarters after the last registered one. Returns the full registry.
    """
    spark = series.sparkSession
    groups = GroupStats.of(series, by)
    registry = ModelRegistry(spark, output)
    examples_df = materialize(
        examples(series, groups).withColumn(QUARTER, quarter_end(PICKUP))
    )
    quarters, aggregated_df = run_concurrently(
        spark,
        lambda: _compute_quarterly_baselines(examples_df, groups),
        lambda: build_training_set(examples_df, [QUARTER, *FEATURES], F.sqrt(SCALE)),
    )
    pending_quarters = [
        row
        for row in quarters[1:]
        if all(row[QUARTER] > version[QUARTER] for version in registry.versions)
    ]

    def evaluate_model(model: PipelineModel, quarter: date) -> Row:
        return score(
            predict(model, examples_df.filter(F.col(QUARTER) == quarter))
        ).first()

    def train_challenger(quarter: date) -> tuple[PipelineModel, Row]:
        train_df = aggregated_df.filter(F.col(QUARTER) < quarter).select(
            *FEATURES, LABEL, F.col(WEIGHT).alias("_weight")
        )
        model = ensemble.fit(
            build_training_set(train_df, FEATURES, F.col("_weight")), FEATURES
        )
        return model, evaluate_model(model, quarter)

    challengers = run_concurrently(
        spark,
        *(
            functools.partial(train_challenger, row[QUARTER])
            for row in pending_quarters
        ),
    )
    for quarter, (model, metrics) in zip(pending_quarters, challengers):
        champion = registry.champion
        champion_rmse = (
            evaluate_model(registry.serving_model(), quarter[QUARTER]).rmse
            if champion
            else None
        )
        registry.add(
            model,
            ensemble,
            **quarter.asDict(),
            n_train=sum(
                row.n_valid for row in quarters if row[QUARTER] < quarter[QUARTER]
            ),
            rmse=metrics.rmse,
            mae=metrics.mae,
            champion_version=champion and champion.version,
            champion_rmse=champion_rmse,
            promoted=champion is None or metrics.rmse < champion_rmse,
        )
    log_rows("registry", registry.table.read())
    return registry.table.read()


@step("prediction")
def run_prediction(series: DataFrame, output: str, by: Sequence[str] = ()) -> DataFrame:
    """Predict each hour from the preceding hours with the champion model and write ``predictions`` and ``scores``."""
    model = ModelRegistry(series.sparkSession, output).serving_model()
    return store_predictions(
        predict(model, examples(series, by)).select(*by, PICKUP, ACTUAL, PREDICTION),
        output,
    )
