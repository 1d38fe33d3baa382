"""Isolation forests (Liu, Ting and Zhou, 2008), one per series.

An hour is anomalous if few random splits isolate it from the others. By design, each tree is built from a small
subsample, drawn from the whole series by row position in time order. A long series is scored in chunks. Each
chunk receives a copy of the sampled rows and builds the same forest from them, so the scores do not depend on
how the series is partitioned.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    dispatch_by_group_size,
)
from curbpulse.operators.ordering import POSITION, with_position
from curbpulse.schema import MEASURES, PICKUP
from curbpulse.workspace import materialize

TREES = 64
TREE_ROWS = 256
OUTLIER_SCORE = 0.65

_SORT_COLUMNS = (PICKUP, *MEASURES)


def isolation_scores(
    series: DataFrame,
    by: GroupKeys = (),
    threshold: float = OUTLIER_SCORE,
    seed: int = 7,
    trees: int = TREES,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Add an ``anomaly_score`` (0 to 1, where 0.5 is neutral) and an ``is_outlier`` flag to each row.

    Each series gets a forest of ``trees`` trees, each built from ``tree_rows`` sampled rows. The features are the
    log passenger count, the log trip count and their difference, so the forest also detects hours where both
    counts are normal but their ratio is not. Rows missing either count get nulls.
    """
    columns = series.columns
    schema = series.withColumn("anomaly_score", F.lit(0.0)).schema.toNullable()

    def append_scores(table: pa.Table, samples: np.ndarray) -> pa.Table:
        scores = pa.array(
            anomaly_scores(samples, _build_feature_matrix(table), seed),
            from_pandas=True,
        )
        return table.select(columns).append_column("anomaly_score", scores)

    def score_series(table: pa.Table) -> pa.Table:
        points = _build_feature_matrix(
            table.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        )
        valid_points = points[~np.isnan(points).any(axis=1)]
        return append_scores(
            table, valid_points[draw_samples(len(valid_points), trees, tree_rows, seed)]
        )

    def score_chunk(chunk: pa.Table) -> pa.Table:
        sampled = chunk.filter(chunk["_complete"].is_valid()).sort_by(POSITION)
        positions = draw_samples(
            sampled["_complete"][0].as_py() if len(sampled) else 0,
            trees,
            tree_rows,
            seed,
        )
        samples = _build_feature_matrix(sampled)[
            np.searchsorted(sampled[POSITION].to_numpy(), positions)
        ]
        return append_scores(chunk.filter(chunk["_complete"].is_null()), samples)

    @F.pandas_udf("array<bigint>")
    def sample_positions(sizes: pd.Series) -> pd.Series:
        return sizes.map(
            lambda size: np.unique(draw_samples(size, trees, tree_rows, seed))
        )

    def score_small_groups(df: DataFrame, groups: GroupStats) -> DataFrame:
        return df.groupBy(*groups).applyInArrow(score_series, schema)

    def score_large_groups(df: DataFrame, groups: GroupStats) -> DataFrame:
        flagged_df = df.withColumn(
            "_lacks", F.isnull(MEASURES[0]) | F.isnull(MEASURES[1])
        )
        indexed_df = materialize(
            with_position(flagged_df, groups, ["_lacks", *_SORT_COLUMNS])
        )
        sizes_df = indexed_df.groupBy(*groups).agg(
            F.floor(F.max(POSITION) / groups.limit).alias("_last_part"),
            F.count_if(~F.col("_lacks")).alias("_complete"),
        )
        positions_df = materialize(
            sizes_df.withColumn(POSITION, F.explode(sample_positions("_complete")))
        )
        sampled_df = null_safe_join(
            indexed_df, positions_df, [*groups, POSITION], "inner"
        )
        replicated_df = sampled_df.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), "_last_part"))
        ).drop("_last_part")
        chunked_df = indexed_df.withColumn(
            "_part", F.floor(F.col(POSITION) / groups.limit)
        )
        chunks = chunked_df.unionByName(
            replicated_df, allowMissingColumns=True
        ).groupBy(*groups, "_part")
        return chunks.applyInArrow(score_chunk, schema)

    scores_df = dispatch_by_group_size(
        series, GroupStats.of(series, by), score_small_groups, score_large_groups
    )
    return scores_df.withColumn("is_outlier", F.col("anomaly_score") > threshold)


def draw_samples(row_count: int, trees: int, tree_rows: int, seed: int) -> np.ndarray:
    """Sample each tree's row positions from ``range(row_count)`` without replacement."""
    rng = np.random.default_rng([seed, row_count])
    return np.stack(
        [
            rng.choice(row_count, min(row_count, tree_rows), replace=False)
            for _ in range(trees)
        ]
    )


def _build_feature_matrix(table: pa.Table) -> np.ndarray:
    counts = np.column_stack(
        [table[name].to_numpy().astype(float) for name in MEASURES]
    )
    log_counts = np.sign(counts) * np.log1p(np.abs(counts))
    return np.column_stack([log_counts, log_counts[:, 0] - log_counts[:, 1]])


def _average_path_lengths(max_size: int) -> np.ndarray:
    """Return the average path length needed to isolate a point, for each sample size from 0 to ``max_size``."""
    sizes = np.arange(1, max_size + 1)
    return np.concatenate([[0.0], 2 * np.cumsum(1 / sizes) - 2])


def anomaly_scores(samples: np.ndarray, points: np.ndarray, seed: int) -> np.ndarray:
    """Build a tree from each of the equal-sized ``samples`` and score ``points``. Points containing NaN score NaN.

    All trees are built together, one level at a time, and the points traverse them in the same pass. At each
    level the nodes of all trees share one index, and node ``i`` has children ``2i`` and ``2i + 1``.

    Subsamples of a long series rarely include its spikes. To compensate, a point outside a node's range is isolated
    there with the probability that the split would have separated it from the samples, had it been sampled too.
    """
    has_nan = np.isnan(points).any(axis=1)
    trees, sample_size, _ = samples.shape
    if sample_size < 2:
        return np.where(has_nan, np.nan, 0.5)
    rng = np.random.default_rng(seed)
    samples = np.concatenate(samples)
    sample_nodes = np.repeat(np.arange(trees), sample_size)
    point_nodes = np.repeat(np.arange(trees)[:, None], len(points), axis=1)
    path_lengths = np.zeros(point_nodes.shape)
    survival_prob = np.ones(point_nodes.shape)
    for level in range(math.ceil(math.log2(sample_size))):
        axes, low, splits, high = _draw_random_splits(
            samples, sample_nodes, trees << level, rng
        )
        values = _get_split_axis_values(points, point_nodes, axes)
        path_lengths += survival_prob * np.isfinite(splits).take(point_nodes)
        low = low.take(point_nodes)
        high = high.take(point_nodes)
        survival_prob *= (high - low) / (
            np.maximum(high, values) - np.minimum(low, values)
        )
        point_nodes = 2 * point_nodes + (values > splits.take(point_nodes))
        sample_nodes = 2 * sample_nodes + (
            _get_split_axis_values(samples, sample_nodes, axes)
            > splits.take(sample_nodes)
        )

    avg_lengths = _average_path_lengths(sample_size)
    path_lengths += survival_prob * avg_lengths[
        np.bincount(sample_nodes, minlength=2 * len(splits))
    ].take(point_nodes)
    return np.where(
        has_nan, np.nan, 0.5 ** (path_lengths.mean(axis=0) / avg_lengths[sample_size])
    )


def _draw_random_splits(
    samples: np.ndarray, nodes: np.ndarray, node_count: int, rng: np.random.Generator
) -> tuple:
    """Return a random non-constant axis for each node, with the sample minimum, split value and maximum on it.

    A leaf's split value is infinite, and its range covers every point.
    """
    mins, maxs = (
        np.full((samples.shape[1], node_count), bound) for bound in (np.inf, -np.inf)
    )
    for axis, values in enumerate(samples.T):
        np.minimum.at(mins[axis], nodes, values)
        np.maximum.at(maxs[axis], nodes, values)
    can_split = maxs > mins
    internal = np.flatnonzero(can_split.any(axis=0))
    axes, (low, splits, high) = np.zeros(node_count, int), np.repeat(
        [[-1e300], [np.inf], [1e300]], node_count, axis=1
    )
    axes[internal] = (
        can_split[:, internal] * rng.uniform(1, 2, (len(mins), len(internal)))
    ).argmax(axis=0)
    low[internal], high[internal] = (
        mins[axes[internal], internal],
        maxs[axes[internal], internal],
    )
    splits[internal] = rng.uniform(low[internal], high[internal])
    return axes, low, splits, high


def _get_split_axis_values(
    points: np.ndarray, nodes: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """Return each point's value on its node's split axis. The last dimension of ``nodes`` indexes the points."""
    return points.take(axes.take(nodes) + np.arange(len(points)) * points.shape[1])
