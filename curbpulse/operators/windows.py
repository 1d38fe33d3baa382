"""Rolling windows and lags, measured in rows or in wall-clock hours.

A window frame only spans a few preceding or following rows. A long series is therefore partitioned into
overlapping blocks, and the replicated boundary rows are dropped once the window columns are computed.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbpulse.functions.clock import MICROS_PER_HOUR, epoch_micros
from curbpulse.functions.values import ColumnLike, nan_to_null
from curbpulse.operators.groups import GroupStats, GroupKeys, large_groups_apart
from curbpulse.operators.ordering import with_position
from curbpulse.operators.running import ascending
from curbpulse.schema import PASSENGER_DEMAND, PICKUP

# Rolling statistics cover a day's worth of rows.
ROLLING_ROWS = 24
BLOCK_HOURS = 8192

BLOCK = "_block"
IS_PRIMARY_BLOCK = "_is_own"

WindowColumnsFn = Callable[[WindowSpec], dict[str, Column]]


def assign_overlapping_blocks(
    rows: DataFrame, index_col: str, size: int, back: int, ahead: int = 0
) -> DataFrame:
    """Assign each row to a block by its integer ``index_col``, and replicate it to blocks whose frames include it."""
    index = F.col(index_col)
    block_ids = F.sequence(
        F.floor((index - ahead) / size), F.floor((index + back) / size)
    )
    return rows.withColumn(BLOCK, F.explode(block_ids)).withColumn(
        IS_PRIMARY_BLOCK, F.col(BLOCK) == F.floor(index / size)
    )


@large_groups_apart
def with_row_frames(
    rows: DataFrame,
    by: GroupKeys,
    order: Sequence[str],
    frames: WindowColumnsFn,
    back: int,
    position: str | None = None,
) -> DataFrame:
    """Add window columns over at most ``back`` preceding rows. ``frames`` builds them from an ordered window.

    Pass an existing row number column as ``position`` to avoid recomputing it.
    """
    group_stats = GroupStats.of(rows, by)
    if group_stats.all_small:
        return rows.withColumns(frames(group_stats.window().orderBy(*ascending(order))))
    numbered = (
        rows.withColumn("_row", F.col(position))
        if position
        else with_position(rows, group_stats, order, "_row")
    )
    return (
        assign_overlapping_blocks(
            numbered, "_row", max(group_stats.limit // 4, back, 1), back
        )
        .withColumns(frames(Window.partitionBy(*group_stats, BLOCK).orderBy("_row")))
        .filter(IS_PRIMARY_BLOCK)
        .drop("_row", BLOCK, IS_PRIMARY_BLOCK)
    )


def with_hourly_windows(
    series: DataFrame,
    by: GroupKeys,
    time: str,
    frames: WindowColumnsFn,
    back: int,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns over rows at whole-hour offsets, up to ``back`` hours before and ``ahead`` hours after.

    ``frames`` receives a window ordered by hour number, for use with ``rangeBetween``. Timestamps must be
    non-null and unique within a series. Rows are also partitioned by their offset within the hour, so a window
    partition holds at most one row for each hour of its block.
    """
    micros = epoch_micros(time)
    offset_micros = F.pmod(micros, F.lit(MICROS_PER_HOUR))
    numbered = series.withColumns(
        {
            "_hour": F.rint((micros - offset_micros) / MICROS_PER_HOUR).cast("bigint"),
            "_phase": offset_micros,
        }
    )
    return (
        assign_overlapping_blocks(
            numbered, "_hour", max(BLOCK_HOURS, back + ahead), back, ahead
        )
        .withColumns(frames(Window.partitionBy(*by, BLOCK, "_phase").orderBy("_hour")))
        .filter(IS_PRIMARY_BLOCK)
        .drop("_hour", "_phase", BLOCK, IS_PRIMARY_BLOCK)
    )


def lag_by_hours(value: ColumnLike, hours: int, window: WindowSpec) -> Column:
    """Return the value exactly ``hours`` earlier in a :func:`with_hourly_windows` window, or null if absent."""
    return F.max(value).over(window.rangeBetween(-hours, -hours))


def with_hour_lags(
    series: DataFrame,
    by: GroupKeys,
    value: str,
    lags: Sequence[int],
    time: str = PICKUP,
) -> DataFrame:
    """Add ``lag_<n>`` for each lag: the series' value exactly that many hours earlier, null if absent."""
    return with_hourly_windows(
        series,
        by,
        time,
        lambda window: {f"lag_{lag}": lag_by_hours(value, lag, window) for lag in lags},
        max(lags),
    )


def with_rolling_stats(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
    size: int = ROLLING_ROWS,
    skip: int = 0,
) -> DataFrame:
    """Add the rolling mean and sample standard deviation over ``size`` rows, ending ``skip`` rows before each row.

    Both are null unless the frame is full and has no nulls. Frames are row-based, so they can span time gaps.
    """
    lookback = size - 1 + skip

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-lookback, -skip)
        return {
            "_is_full": F.row_number().over(window) > lookback,
            "rolling_mean": F.sum("_number").over(frame) / size,
            "rolling_std": F.stddev_samp("_number").over(frame),
        }

    # Replace nulls with NaN so they propagate through the aggregates, which is cheaper than counting them per frame.
    nan_filled = series.withColumn(
        "_number", F.coalesce(F.col(value).cast("double"), F.lit(math.nan))
    )
    masked_stats = {
        name: F.when(F.col("_is_full"), nan_to_null(name))
        for name in ("rolling_mean", "rolling_std")
    }
    return (
        with_row_frames(nan_filled, by, [time], build_rolling_columns, lookback)
        .withColumns(masked_stats)
        .drop("_number", "_is_full")
    )
