"""Shared feature engineering, training and versioning utilities for the tree models."""

import calendar
import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.values import ColumnLike, as_column
from curbpulse.models.evaluation import PREDICTION
from curbpulse.reporting import log
from curbpulse.settings import get_shuffle_partition_count
from curbpulse.sources.folders import list_folder_numbers, literally, mark_complete
from curbpulse.workspace import materialize

LABEL = "label"
WEIGHT = "weight"
SCALE = "scale"
SEED = 7
ROWS_PER_TRAINING_TASK = 10_000

# Spark ML trees do not accept nulls, so missing features use a sentinel below all valid values.
MISSING_FEATURE_VALUE = -1.0
LOG_STEP = 0.05


def to_relative_log_scale(value: ColumnLike) -> Column:
    """Transform demand to ``log1p(value / scale)``. :func:`predict` applies the inverse.

    Scaling lets one model handle both high- and low-volume series, and the log keeps spikes from dominating the
    squared loss without capping predictions. Negative demand is clipped to zero.
    """
    ratio = as_column(value) / F.col(SCALE)
    return F.when(ratio.isNull(), MISSING_FEATURE_VALUE).otherwise(
        F.log1p(F.greatest(ratio, F.lit(0.0)))
    )


def quantize(column: Column, step: float = LOG_STEP) -> Column:
    """Round values to integer bin indices with bin width ``step`` to reduce cardinality."""
    return F.rint(column / step).cast("int")


def time_of_week_features(time: ColumnLike) -> list[Column]:
    """Return the ``hour`` and ``is_weekend`` feature columns."""
    return [
        F.hour(time).alias("hour"),
        (F.weekday(time) >= calendar.SATURDAY.value).alias("is_weekend"),
    ]


def build_training_set(
    df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame | None:
    """Aggregate rows by ``keys`` into a weighted mean label and a total weight. Return None for empty input.

    This is equivalent under squared loss. With low-cardinality features, it bounds the size of the dataset that
    Spark ML scans dozens of times, regardless of input size. Spark ML samples by row position, so the result is
    partitioned and sorted by its keys alone: the same rows produce the same model regardless of input layout.
    """
    # Round to float precision so that order-dependent summation error cannot break ties between splits.
    aggregates = {
        LABEL: F.sum(weight * F.col(LABEL)) / F.sum(weight),
        WEIGHT: F.sum(weight),
    }
    rounded_aggregates = (
        value.cast("float").cast("double").alias(name)
        for name, value in aggregates.items()
    )
    aggregated_df = materialize(df.groupBy(*keys).agg(*rounded_aggregates))
    num_partitions = min(
        get_shuffle_partition_count(df.sparkSession),
        math.ceil(aggregated_df.count() / ROWS_PER_TRAINING_TASK),
    )
    return (
        aggregated_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        if num_partitions
        else None
    )


@dataclass(frozen=True)
class EnsembleConfig:
    """Hyperparameters for a random forest (``forest``) or gradient-boosted trees (``boosted``)."""

    family: str
    max_depth: int
    trees: int
    step_size: float = 0.5

    def fit(self, training_set: DataFrame, features: Sequence[str]) -> PipelineModel:
        """Fit a model on the output of :func:`build_training_set` using the given feature columns."""
        common_params = {
            "maxDepth": self.max_depth,
            "maxBins": 64,
            "seed": SEED,
            "weightCol": WEIGHT,
        }
        if self.family == "forest":
            # Bootstrapping would drop all samples in an aggregated row at once. Feature subsampling still varies the trees.
            forest_params = {
                "numTrees": self.trees,
                "featureSubsetStrategy": "0.5",
                "bootstrap": False,
            }
            regressor = RandomForestRegressor(**forest_params, **common_params)
        elif self.family == "boosted":
            # Halve the step size because Spark fits each subsequent tree to twice the residual.
            regressor = GBTRegressor(
                maxIter=self.trees, stepSize=self.step_size / 2, **common_params
            )
        else:
            raise ValueError(
                f"Unknown model family {self.family!r}; use forest or boosted."
            )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return Pipeline(stages=[assembler, regressor]).fit(training_set)


def predict(
    model: PipelineModel | None,
    df: DataFrame,
    output_col: str = PREDICTION,
    logarithmic: bool = True,
) -> DataFrame:
    """Add the predicted demand, clipped at zero, or a null column if ``model`` is None.

    Set ``logarithmic`` if the labels came from :func:`to_relative_log_scale`; otherwise they are multiples of ``scale``.
    """
    if model is None:
        return df.withColumn(output_col, F.lit(None).cast("double"))
    ratio = F.expm1(PREDICTION) if logarithmic else F.col(PREDICTION)
    return model.transform(df).select(
        *df.columns, F.greatest(ratio * F.col(SCALE), F.lit(0.0)).alias(output_col)
    )


class ModelVersions:
    """Versioned model storage under ``folder``. Saving never modifies an existing version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(self, model: PipelineModel, **tables: DataFrame) -> int:
        """Save the model and any associated tables as a new version and return the version number."""
        version = (
            max(
                list_folder_numbers(
                    self.spark, self.folder, "version", complete_only=False
                ),
                default=0,
            )
            + 1
        )
        path = f"{self.folder}/version-{version}"
        writes = [
            functools.partial(table.write.parquet, f"{path}/{name}.parquet")
            for name, table in tables.items()
        ]
        run_concurrently(self.spark, lambda: model.save(f"{path}/model"), *writes)
        mark_complete(self.spark, path)
        log.info("saved the model as %s", path)
        return version

    def numbers(self) -> list[int]:
        """Return the numbers of all fully written versions, oldest first."""
        return list_folder_numbers(self.spark, self.folder, "version")

    def latest(self) -> int:
        """Return the number of the latest fully written version."""
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"No model has been saved in {self.folder}.")
        return versions[-1]

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a model version, defaulting to the latest."""
        return PipelineModel.load(
            f"{self.folder}/version-{version or self.latest()}/model"
        )

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table saved with a model version, defaulting to the latest."""
        return self.spark.read.parquet(
            literally(
                f"{self.folder}/version-{version or self.latest()}/{name}.parquet"
            )
        )
