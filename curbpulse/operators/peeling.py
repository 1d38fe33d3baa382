"""Iterative outlier removal, repeated until convergence.

The number of iterations is unbounded, so each one is kept as cheap as possible. A small group converges within
a single task. A large group is first aggregated to value counts, which are often small. Only groups that are
still large after aggregation need Spark jobs on every iteration.
"""

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    refresh_group_stats,
    dispatch_by_group_size,
)
from curbpulse.operators.outliers import IQR_MULTIPLIER, REMOVED_BY, flag_outliers
from curbpulse.schema import MEASURES
from curbpulse.workspace import materialize, materialize_result

_WEIGHT = "_copies"
REMOVED_IN_ROUND = "removed_in_round"


def flag_outliers_iteratively(
    rows: DataFrame,
    by: GroupKeys = (),
    columns: Sequence[str] = MEASURES,
    factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Repeat :func:`flag_outliers` on unflagged rows until no new outliers are found. Values must not be missing.

    Returns all rows, with the one-based iteration and the column that flagged each outlier.
    """
    flag_in_memory = functools.partial(
        _flag_small_groups, columns=columns, factor=factor
    )
    flag_distributed = functools.partial(
        _flag_large_groups, columns=columns, factor=factor
    )

    def flag_rows(small_df: DataFrame, groups: GroupStats) -> DataFrame:
        return flag_in_memory(small_df.withColumn(_WEIGHT, F.lit(1)), groups)

    def flag_by_value_counts(large_df: DataFrame, groups: GroupStats) -> DataFrame:
        counts_df = large_df.groupBy(*groups, *columns).agg(F.count("*").alias(_WEIGHT))
        flags_df = dispatch_by_group_size(
            *refresh_group_stats(counts_df, groups), flag_in_memory, flag_distributed
        )
        return null_safe_join(large_df, materialize(flags_df), [*groups, *columns])

    return dispatch_by_group_size(
        rows, GroupStats.of(rows, by), flag_rows, flag_by_value_counts
    ).drop(_WEIGHT)


def _weighted_quartiles(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the interpolated Q1 and Q3 using frequency ``weights``. ``values`` must be sorted in ascending order."""
    cum_weights = weights.cumsum()
    ranks = (cum_weights[-1] - 1) * np.array([0.25, 0.75])
    lower, upper = (
        values[cum_weights.searchsorted(rank, "right")]
        for rank in (np.floor(ranks), np.ceil(ranks))
    )
    return lower + (upper - lower) * (ranks % 1)


def _flag_small_groups(
    rows: DataFrame, groups: GroupStats, columns: Sequence[str], factor: float
) -> DataFrame:
    def flag_group(group: pa.Table) -> pa.Table:
        measures = [group[name].to_numpy().astype(float) for name in columns]
        passes = itertools.cycle([(values, values.argsort()) for values in measures])
        weights = group[_WEIGHT].to_numpy().astype(np.int64)
        removed_in_pass = np.full(len(group), -1, dtype=np.int32)
        for pass_index, (values, sort_indices) in enumerate(passes):
            q1, q3 = _weighted_quartiles(values[sort_indices], weights[sort_indices])
            outlier_mask = (values < q1 - factor * (q3 - q1)) | (
                values > q3 + factor * (q3 - q1)
            )
            removed_in_pass[outlier_mask & (weights > 0)] = pass_index
            weights[outlier_mask] = 0
            if pass_index - removed_in_pass.max() == len(columns) or not weights.any():
                return group.append_column(
                    "_pass", pa.array(removed_in_pass, mask=removed_in_pass < 0)
                )

    groups.require_small()
    flagged_df = rows.groupBy(*groups).applyInArrow(
        flag_group, rows.withColumn("_pass", F.lit(None).cast("int")).schema
    )
    return flagged_df.select(
        *rows.columns,
        (F.floor(F.col("_pass") / len(columns)) + 1)
        .cast("int")
        .alias(REMOVED_IN_ROUND),
        F.get(F.lit(list(columns)), F.col("_pass") % len(columns)).alias(REMOVED_BY),
    )


def _flag_large_groups(
    rows: DataFrame, groups: GroupStats, columns: Sequence[str], factor: float
) -> DataFrame:
    """Flag outliers across tasks, materializing all rows on each iteration so the query plan does not grow."""

    def run_iteration(rows: DataFrame, iteration: int) -> DataFrame:
        flagged_df = flag_outliers(
            rows, groups, columns, factor, weight=_WEIGHT
        ).select(rows.columns)
        return flagged_df.withColumn(
            REMOVED_IN_ROUND,
            F.coalesce(REMOVED_IN_ROUND, F.when(F.isnotnull(REMOVED_BY), iteration)),
        )

    rows = rows.withColumns(
        {
            REMOVED_IN_ROUND: F.lit(None).cast("int"),
            REMOVED_BY: F.lit(None).cast("string"),
        }
    )
    for iteration in itertools.count(1):
        rows = materialize_result(run_iteration, rows, iteration)
        if rows.filter(F.col(REMOVED_IN_ROUND) == iteration).isEmpty():
            return rows
