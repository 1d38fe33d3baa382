"""Packing series into arrays of bounded length, as input for NumPy kernels."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbpulse.functions.values import ColumnLike, as_column
from curbpulse.operators.groups import GroupStats, GroupKeys, with_group_aggregates
from curbpulse.operators.ordering import POSITION, with_position
from curbpulse.operators.windows import (
    BLOCK,
    IS_PRIMARY_BLOCK,
    assign_overlapping_blocks,
)


def collect_ordered(item: ColumnLike, order_by: str) -> Column:
    """Collect a group's items into an array sorted by ``order_by``. The caller must bound the group size."""
    return F.sort_array(
        F.collect_list(F.struct(order_by, as_column(item).alias("item")))
    )["item"]


def select_valid_values(
    df: DataFrame, groups: GroupStats, value: str, time_col: str
) -> DataFrame:
    """Select the keys, ``time_col`` and ``value`` (cast to double), dropping rows with a missing time or value."""
    return df.select(
        *groups, time_col, F.col(value).cast("double").alias(value)
    ).dropna(subset=[time_col, value])


def pack_series(
    df: DataFrame, groups: GroupStats, value: str, time_col: str
) -> DataFrame:
    """Collect each series into one row with a time-ordered ``values`` array of length ``n``. Requires small groups."""
    groups.require_small()
    packed_df = df.groupBy(*groups).agg(
        F.count("*").alias("n"), collect_ordered(value, time_col).alias("values")
    )
    return packed_df.where(F.col("n") > 0)


def pack_blocks(
    df: DataFrame,
    groups: GroupStats,
    value: str,
    time_col: str,
    block_size: int,
    lookback: int,
) -> DataFrame:
    """Collect each series into one row per block of ``block_size`` consecutive ``values``; ``n`` is the series length.

    Each block is prefixed with up to ``lookback`` values from the previous block; ``borrowed`` is the overlap length.
    """
    numbered_df = with_position(
        with_group_aggregates(df, groups, n=F.count("*")), groups, [time_col]
    )
    return (
        assign_overlapping_blocks(numbered_df, POSITION, block_size, lookback)
        .groupBy(*groups, "n", BLOCK)
        .agg(
            F.count_if(~F.col(IS_PRIMARY_BLOCK)).alias("borrowed"),
            collect_ordered(value, POSITION).alias("values"),
        )
        .where(F.size("values") > F.col("borrowed"))
    )


def apply_kernel(
    packed_df: DataFrame,
    by: GroupKeys,
    kernel: Callable,
    input_columns: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each row's ``input_columns``, replacing the first input column with the result.

    ``result_ddl`` gives the new column's name and type. A scalar UDF would receive thousands of arrays per batch.
    With a grouped map, a worker holds only one key's rows, so its memory use is independent of the table size.
    No extra shuffle is needed if ``by`` matches the keys the rows were packed by.
    """
    passthrough_columns = [
        name for name in packed_df.columns if name != input_columns[0]
    ]
    schema = StructType(
        [
            *(packed_df.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(result_ddl),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        results = list(map(kernel, *(group[name].to_numpy() for name in input_columns)))
        result_array = pa.array(results, arrow_schema.types[-1], from_pandas=True)
        return pa.table(
            [*(group[name] for name in passthrough_columns), result_array],
            schema=arrow_schema,
        )

    return packed_df.groupBy(*by).applyInArrow(apply_to_group, schema)
