"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. When a group is too large for that, the table is
range-partitioned into roughly equal slices using boundaries sampled from the sort order. Each slice of a split
group is prefixed with a seed row that aggregates the group's preceding slices, so a window over the slice gives
the same result as a window over the whole group. The data rows are shuffled only once.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from curbpulse.functions.values import ColumnLike, as_column
from curbpulse.operators.groups import GroupStats, GroupKeys
from curbpulse.settings import get_shuffle_partition_count

ROWS_PER_SLICE = 4_000_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression and an associative aggregate function that ignores nulls.

    Order-dependent aggregates also need ``summarize``, which computes the same result from unordered
    values and the names of their sort columns.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Sequence[str]], Column] | None = None

    def summary(self, value: Column, order: Sequence[str]) -> Column:
        """Return the expression that aggregates an entire slice."""
        return self.summarize(value, order) if self.summarize else self.aggregate(value)


def last_seen(value: ColumnLike) -> RunningAggregate:
    """Return a running aggregate for the last non-null value."""
    return RunningAggregate(
        as_column(value),
        lambda column: F.last(column, ignorenulls=True),
        _last_in_order,
    )


def _last_in_order(value: Column, order: Sequence[str]) -> Column:
    if len(order) > 1:
        return F.max_by(value, F.when(value.isNotNull(), sort_key(order)))
    # Avoiding a struct key lets Spark use hash aggregation instead of sort aggregation.
    key = F.col(order[0])
    return F.coalesce(
        F.max(F.when(key.isNull(), value)),
        F.max_by(value, F.when(value.isNotNull(), key)),
    )


def greatest_seen(value: ColumnLike) -> RunningAggregate:
    """Return a running aggregate for the maximum value."""
    return RunningAggregate(as_column(value), F.max)


def running_sum(value: ColumnLike) -> RunningAggregate:
    """Return a running aggregate for the cumulative sum."""
    return RunningAggregate(as_column(value), F.sum)


def ascending(order: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for ``order``, with nulls last."""
    return [F.asc_nulls_last(name) for name in order]


def sort_key(order: Sequence[str]) -> Column:
    """Build a struct sort key with the same ordering as :func:`ascending`."""
    fields = [field for name in order for field in (F.isnull(name), F.col(name))]
    return F.struct(
        *(field.alias(f"part{index}") for index, field in enumerate(fields))
    )


def with_running_aggregates(
    df: DataFrame,
    by: GroupKeys,
    order: Sequence[str],
    is_reset: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the group's strictly preceding rows (null if there are none).

    ``is_reset`` optionally flags rows that do not need their own result and make all preceding rows irrelevant,
    such as non-null values in a forward fill. Slices start at these rows where possible, so they need no seed row.
    """
    groups = GroupStats.of(df, by)
    df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if groups.all_small:
        return df.withColumns(
            _aggregate_preceding_rows(
                aggregates, groups.window().orderBy(*ascending(order))
            )
        )

    slice_count = _slice_count(df.sparkSession, groups)
    sliced_df, split_group_hashes = _assign_slice_ids(
        df, _slicing_key(groups, order, is_reset), slice_count, groups.total_rows
    )
    window_input_df = sliced_df.drop("_key").withColumn("_is_row", F.lit(True))
    if split_group_hashes:
        seed_df = (
            sliced_df.filter(F.col("_key.group").isin(split_group_hashes))
            .groupBy("_slice", *groups)
            .agg(
                *(
                    agg.summary(F.col(name), order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumns(
                _aggregate_preceding_rows(
                    aggregates, Window.partitionBy(*groups).orderBy("_slice")
                )
            )
        )
        window_input_df = window_input_df.unionByName(
            seed_df.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
    slice_window = Window.partitionBy("_slice", *groups).orderBy(
        "_is_row", *ascending(order)
    )
    return (
        window_input_df.repartitionById(slice_count, "_slice")
        .withColumns(_aggregate_preceding_rows(aggregates, slice_window))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def slice_groups(
    df: DataFrame, by: GroupKeys, order: Sequence[str], slice_column: str
) -> tuple[DataFrame, GroupStats]:
    """Split groups into slices that each fit in one task, numbered in sort order in ``slice_column``.

    Also returns group stats that treat each slice as a group. Callers that combine results across slices
    themselves can pass these to :func:`with_running_aggregates` to skip the scan that computes seed rows.
    """
    groups = GroupStats.of(df, by)
    if groups.all_small:
        return df.withColumn(slice_column, F.lit(0)), groups.subdivided(slice_column)
    slice_count = _slice_count(df.sparkSession, groups)
    sliced_df, _ = _assign_slice_ids(
        df, _slicing_key(groups, order), slice_count, groups.total_rows
    )
    repartitioned_df = (
        sliced_df.drop("_key")
        .withColumnRenamed("_slice", slice_column)
        .repartitionById(slice_count, slice_column)
    )
    return repartitioned_df, replace(
        groups.subdivided(slice_column), limit=groups.largest
    )


def _slicing_key(
    groups: GroupStats, order: Sequence[str], is_reset: Column | None = None
) -> Column:
    return F.struct(
        F.xxhash64(F.lit(0), *groups).alias("group"),
        sort_key(order).alias("place"),
        (F.lit(False) if is_reset is None else is_reset).alias("restarts"),
    )


def _aggregate_preceding_rows(
    aggregates: dict[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg.aggregate(F.col(name)).over(preceding_frame)
        for name, agg in aggregates.items()
    }


def _slice_count(spark: SparkSession, groups: GroupStats) -> int:
    """Choose a slice count that uses the available parallelism and keeps each sort in memory, avoiding tiny slices."""
    parallelism = min(
        get_shuffle_partition_count(spark),
        math.ceil(4 * groups.total_rows / groups.limit),
    )
    return min(
        max(parallelism, math.ceil(groups.total_rows / ROWS_PER_SLICE)), MAX_SLICES
    )


def _assign_slice_ids(
    df: DataFrame, key: Column, slice_count: int, total_rows: int
) -> tuple[DataFrame, list[int]]:
    """Assign a ``_slice`` ID by ``key`` range, and also return the hashes of the groups that need seed rows.

    Sampling only affects slice balance: any boundaries give the same result. The boundaries, one per slice,
    are collected to the driver so they stay fixed across passes and task retries, which ``repartitionByRange``
    does not guarantee.
    """

    def select_boundary(slice_id: Column) -> Column:
        candidates = F.slice(
            "keys",
            (slice_id / slice_count * F.size("keys")).cast("int") + 1,
            SAMPLES_PER_SLICE // 4,
        )
        return F.get(
            F.concat(
                F.filter(candidates, lambda candidate: candidate["restarts"]),
                candidates,
            ),
            0,
        )

    fraction = min(1.0, SAMPLES_PER_SLICE * slice_count / total_rows)
    sample_df = df.sample(fraction, seed=0).agg(
        F.sort_array(F.collect_list(key)).alias("keys")
    )
    boundary_keys = F.transform(
        F.sequence(F.lit(1), F.lit(slice_count)), select_boundary
    )
    boundaries_df = sample_df.select(F.array_compact(boundary_keys).alias("keys"))
    boundaries_table = boundaries_df.toArrow()
    boundaries = df.sparkSession.createDataFrame(
        boundaries_table, boundaries_df.schema
    ).scalar()

    # Binary search for the number of boundaries at or below the key, one projection per step.
    sliced_df = df.withColumns({"_key": key, "_slice": F.lit(0)})
    for power in reversed(range((slice_count - 1).bit_length())):
        candidate_id = F.col("_slice") + 2**power
        reaches_boundary = F.get(boundaries, candidate_id - 1) <= F.col("_key")
        sliced_df = sliced_df.withColumn(
            "_slice", F.when(reaches_boundary, candidate_id).otherwise(F.col("_slice"))
        )
    start_keys = boundaries_table["keys"][0].values
    return (
        sliced_df,
        start_keys.field("group")
        .filter(pc.invert(start_keys.field("restarts")))
        .unique()
        .to_pylist(),
    )
