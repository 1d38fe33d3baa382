"""Row ordering: sorting, row numbering, previews, trimming and unions."""

import functools
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    with_group_aggregates,
)
from curbpulse.operators.running import (
    ascending,
    sort_key,
    running_sum,
    with_running_aggregates,
)
from curbpulse.schema import TIMESTAMP
from curbpulse.workspace import materialize

POSITION = "position"


def sort_by_time(
    df: DataFrame, by: GroupKeys = (), time_col: str = TIMESTAMP
) -> DataFrame:
    """Sort by the series keys and then by time, with null timestamps last."""
    return df.orderBy(*ascending([*by, time_col]))


def with_position(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], output_col: str = POSITION
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    numbered_df = with_running_aggregates(
        df, by, order_by, **{output_col: running_sum(F.lit(1))}
    )
    return numbered_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def _can_push_down_limit(df: DataFrame, n: int) -> bool:
    """Return whether Spark can apply a window group limit of ``n`` rows before the shuffle."""
    return n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_n_per_group(
    df: DataFrame, by: GroupKeys, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return each group's top ``n`` rows by ``order_by``, with a one-based row number in ``output_col``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def head(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return each group's first ``n`` rows with their zero-based positions."""
    if not _can_push_down_limit(df, n):
        return with_position(df, by, order_by).filter(F.col(POSITION) < n)
    head_df = top_n_per_group(df, by, ascending(order_by), n, POSITION)
    return head_df.withColumn(POSITION, F.col(POSITION).cast("bigint") - 1)


def tail(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return each group's last ``n`` rows with their zero-based positions from the start of the group."""
    if not _can_push_down_limit(df, n):
        groups = GroupStats.of(df, by)
        numbered_df = with_position(
            with_group_aggregates(df, groups, _size=F.count("*")), groups, order_by
        )
        return numbered_df.filter(F.col(POSITION) >= F.col("_size") - n).drop("_size")
    tail_df = top_n_per_group(
        df, by, [F.desc_nulls_first(name) for name in order_by], n, POSITION
    )
    sized_df = null_safe_join(
        tail_df, df.groupBy(*by).agg(F.count("*").alias("_size")), by
    )
    return sized_df.withColumn(POSITION, F.col("_size") - F.col(POSITION)).drop("_size")


def preview(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return each group's first and last ``n`` rows, labelled in ``side``. Only the key columns are sorted."""
    keys_df = df.select(*by, *order_by)
    head_df = head(keys_df, by, order_by, n).withColumn("side", F.lit("head"))
    tail_df = tail(keys_df, by, order_by, n).withColumn("side", F.lit("tail"))
    preview_df = null_safe_join(
        df, materialize(head_df.unionByName(tail_df)), keys_df.columns, "inner"
    )
    return preview_df.select(*by, "side", POSITION, *df.drop(*by).columns)


def select_positions(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], positions: Collection[int]
) -> DataFrame:
    """Select the rows at the given zero-based positions in each group."""
    return head(df, by, order_by, max(positions, default=0) + 1).filter(
        F.col(POSITION).isin(list(positions))
    )


def drop_positions(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], positions: Collection[int]
) -> DataFrame:
    """Drop the rows at the given zero-based positions in each group."""
    keys_df = df.select(*by, *order_by)
    excluded_keys_df = select_positions(keys_df, by, order_by, positions).drop(POSITION)
    return null_safe_join(
        df, materialize(excluded_keys_df), keys_df.columns, "left_anti"
    )


def trim_edges(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], keep_short: bool = True
) -> DataFrame:
    """Drop each group's first and last row. With ``keep_short``, groups of one or two rows are unchanged."""
    key = sort_key(order_by)
    bounds_df = df.groupBy(*by).agg(
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
        F.count("*").alias("_size"),
    )
    is_interior = (key > F.col("_first")) & (key < F.col("_last"))
    skip_trim = F.lit(keep_short) & (F.col("_size") <= 2)
    return (
        null_safe_join(df, bounds_df, by)
        .filter(is_interior | skip_trim)
        .select(df.columns)
    )


def union_all(dfs: Sequence[DataFrame], part: str | None = None) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. The optional ``part`` column holds each input's index."""
    if part is not None:
        dfs = [df.withColumn(part, F.lit(index)) for index, df in enumerate(dfs)]
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
