"""Deduplication and duplicate counts.

Deduplication uses aggregation, so duplicates are combined map-side and a heavily duplicated row does not
skew the shuffle. Grouping by all columns would make each task buffer its entire input, so rows are first
counted by fingerprint (hash), and only those that share a fingerprint are compared in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.values import normalize_nan_and_zero
from curbpulse.operators.groups import GroupKeys, null_safe_join
from curbpulse.workspace import materialize

DUPLICATE_COUNT = "n_copies"


def normalize_floats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize NaN to null and -0.0 to 0.0 in the given columns."""
    return df.withColumns(
        {name: normalize_nan_and_zero(df.schema[name]) for name in columns}
    )


def _split_by_fingerprint(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into unique rows and candidate duplicates, based on a hash of ``columns``."""
    # Spark skips skew join optimization if a later aggregate reuses the join's partitioning. The salt prevents reuse.
    fingerprint = F.xxhash64(F.lit("fingerprint"), *columns)
    counts_df = df.groupBy(fingerprint.alias("_shared")).count()
    duplicate_hashes_df = materialize(
        counts_df.filter(F.col("count") > 1).drop("count")
    )
    join_condition = fingerprint == F.col("_shared")
    return df.join(duplicate_hashes_df, join_condition, "left_anti"), df.join(
        duplicate_hashes_df, join_condition, "left_semi"
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | None,
    count_col: str = DUPLICATE_COUNT,
) -> DataFrame:
    """Return the first row for each key, with the key's row count in ``count_col``.

    ``order_by`` must be non-null and unique within a key. If it is None, the row with the smallest values is kept.
    """
    non_key_columns = [name for name in df.columns if name not in keys]
    sort_key = F.struct(*non_key_columns) if order_by is None else F.col(order_by)
    # Non-key string columns force a sort-based aggregation. A leading hash key makes that sort cheap.
    deduplicated_df = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.count("*").alias(count_col),
        *(F.min_by(name, sort_key).alias(name) for name in non_key_columns)
    )
    return deduplicated_df.select(*df.columns, count_col)


def distinct_rows(
    df: DataFrame, columns: Sequence[str], order_by: str | None
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the first row and recording the occurrence count in ``n_copies``."""
    unique_df, candidates_df = _split_by_fingerprint(
        normalize_floats(df, columns), columns
    )
    return keep_first(candidates_df, columns, order_by).union(
        unique_df.select("*", F.lit(1).cast("bigint").alias(DUPLICATE_COUNT))
    )


def duplicate_key_counts(
    df: DataFrame, by: GroupKeys, keys: Sequence[str]
) -> DataFrame:
    """Count the first occurrences and duplicates of ``keys`` in each series, as ``n`` per ``is_duplicate``."""
    key_counts_df = df.groupBy(*by, *keys).agg(F.count("*").alias(DUPLICATE_COUNT))
    count_map = F.create_map(
        F.lit(False), F.count("*"), F.lit(True), F.sum(F.col(DUPLICATE_COUNT) - 1)
    )
    series_counts_df = key_counts_df.groupBy(*by).agg(count_map.alias("_tally"))
    return series_counts_df.select(
        *by, F.explode("_tally").alias("is_duplicate", "n")
    ).filter(F.col("n") > 0)


def repeats_per_file(
    df: DataFrame, file_col: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Count each file's rows that duplicate an earlier row, both within that file and across all files."""
    _, candidates_df = _split_by_fingerprint(normalize_floats(df, columns), columns)
    per_file_df = candidates_df.groupBy(*columns, file_col).agg(
        F.min(order_by).alias(order_by), F.count("*").alias(DUPLICATE_COUNT)
    )
    # Each file is already deduplicated, so a window partition holds at most one row per file.
    occurrence = F.row_number().over(
        Window.partitionBy(F.xxhash64(*columns), *columns).orderBy(order_by)
    )
    n_candidates = F.sum(DUPLICATE_COUNT)
    duplicate_counts_df = (
        per_file_df.withColumn("_appearance", occurrence)
        .groupBy(file_col)
        .agg(
            (n_candidates - F.count("*")).alias("n_repeats_in_file"),
            (n_candidates - F.count_if(F.col("_appearance") == 1)).alias("n_repeats"),
        )
    )
    row_counts_df = df.groupBy(file_col).agg(F.count("*").alias("n_rows"))
    return null_safe_join(row_counts_df, duplicate_counts_df, [file_col]).fillna(
        0, ["n_repeats_in_file", "n_repeats"]
    )
