"""Frequency-ranked encoding of categorical features and z-score standardization of numeric features."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.values import finite_or_null, has_multiple_values
from curbpulse.operators.groups import null_safe_join
from curbpulse.operators.ordering import with_position
from curbpulse.reporting import step
from curbpulse.schema import DISTANCE, FARE, PASSENGERS, PICKUP_ZONE, ROW_SEQ
from curbpulse.sources.folders import literally
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.trips import Source, read_trip_files
from curbpulse.workspace import materialize

# Input column -> output column.
CATEGORICAL_FEATURES = {
    PICKUP_ZONE: "zone_code",
    "payment_type": "payment_code",
    "store_and_fwd_flag": "flag_code",
}
NUMERIC_FEATURES = {PASSENGERS: "passengers_z", DISTANCE: "distance_z", FARE: "fare_z"}


@dataclass(frozen=True)
class FeatureEncoder:
    """A categorical encoder and standard scaler persisted in ``folder``.

    Codes are applied by joining lookup tables, which supports columns of any cardinality.
    ``StringIndexer`` would instead hold every distinct value in a single process.
    """

    folder: str
    categories: Mapping[str, str] = field(default_factory=CATEGORICAL_FEATURES.copy)
    numbers: Mapping[str, str] = field(default_factory=NUMERIC_FEATURES.copy)

    @step("encoder fit")
    def fit(self, df: DataFrame) -> FeatureEncoder:
        """Fit and save the category codes and each numeric column's mean and standard deviation (null if constant)."""
        finite_columns = {name: finite_or_null(name) for name in self.numbers}
        scaler_stats = [
            F.struct(
                F.avg(value).alias("mean"),
                F.when(has_multiple_values(value), F.stddev_pop(value)).alias("std"),
            ).alias(name)
            for name, value in finite_columns.items()
        ]
        run_concurrently(
            df.sparkSession,
            lambda: write_parquet(
                df.agg(F.count("*").alias("n_rows"), *scaler_stats),
                self._path("scaler"),
            ),
            *(functools.partial(self._fit_codes, df, name) for name in self.categories),
        )
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add category codes and z-scores using the saved encoder. Unseen categories get the same code as null."""
        spark = df.sparkSession

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(literally(self._path(name)))

        for name, code_col in self.categories.items():
            lookup_df = read_table(code_col)
            null_code = lookup_df.filter(F.isnull(name)).select(code_col).scalar()
            df = null_safe_join(df, lookup_df, [name]).withColumn(
                code_col, F.coalesce(code_col, null_code)
            )
        scaler = read_table("scaler").first()
        for name, z_score_col in self.numbers.items():
            mean, std = scaler[name]
            z_score = (F.col(name) - mean) / std if std else F.lit(0.0)
            df = df.withColumn(
                z_score_col, F.when(finite_or_null(name).isNotNull(), z_score)
            )
        return df

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _fit_codes(self, df: DataFrame, name: str) -> None:
        """Assign codes by descending frequency, breaking ties by ascending value, with null last."""
        code_col = self.categories[name]
        counts_df = (
            df.dropna(subset=[name]).groupBy(name).agg((-F.count("*")).alias("_rarity"))
        )
        null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
        categories_df = materialize(
            counts_df.unionByName(null_row_df, allowMissingColumns=True)
        )
        ranked_df = with_position(categories_df, [], ["_rarity", name], code_col)
        write_parquet(
            ranked_df.select(name, F.col(code_col).cast("int")), self._path(code_col)
        )


@step("encoding")
def run_encoding(
    spark: SparkSession, source: Source, output: str, retrain: bool = True
) -> DataFrame:
    """Write the trips' category codes and z-scores to ``encoded.parquet``, using the encoder under ``encoder``."""
    encoder = FeatureEncoder(f"{output}/encoder")
    trips_df = read_trip_files(
        spark, source, [*encoder.categories, *encoder.numbers], strict=True
    )
    if retrain:
        encoder.fit(trips_df)
    encoded_df = encoder.transform(trips_df).select(
        ROW_SEQ, *encoder.categories.values(), *encoder.numbers.values()
    )
    return write_parquet(encoded_df, f"{output}/encoded.parquet")
