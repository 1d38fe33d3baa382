"""Regular time grids and gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import HOUR, Period
from curbpulse.operators.groups import GroupKeys, null_safe_join
from curbpulse.schema import MEASURES, PICKUP
from curbpulse.settings import get_shuffle_partition_count

RANGE_START = "span_start"
RANGE_END = "span_end"
STEPS_PER_CHUNK = 1024


def time_ranges(df: DataFrame, by: GroupKeys = (), time_col: str = PICKUP) -> DataFrame:
    """Return the earliest and latest timestamp of each series."""
    return df.groupBy(*by).agg(
        F.min(time_col).alias(RANGE_START), F.max(time_col).alias(RANGE_END)
    )


def trim_range_edges(
    spans: DataFrame, period: Period = HOUR, keep_short: bool = True
) -> DataFrame:
    """Trim each range's first and last period. With ``keep_short``, ranges of one or two periods are unchanged."""
    skip_trim = F.lit(keep_short) & (period.steps_between(RANGE_START, RANGE_END) < 2)
    trim_steps = F.when(skip_trim, 0).otherwise(1)
    return spans.withColumns(
        {
            RANGE_START: period.advance(RANGE_START, trim_steps),
            RANGE_END: period.advance(RANGE_END, -trim_steps),
        }
    )


def time_grid(
    spans: DataFrame, time_col: str = PICKUP, period: Period = HOUR
) -> DataFrame:
    """Explode each time range into one row per period, preserving its other columns.

    Ranges are chunked and repartitioned, so an outlier date that extends a range by centuries causes
    neither a huge array nor a straggler task.
    """
    last_step = F.col("_last_step")
    chunk_start = F.col("_chunk")
    return (
        spans.withColumn("_last_step", period.steps_between(RANGE_START, RANGE_END))
        .filter(last_step >= 0)
        .withColumn(
            "_chunk", F.explode(F.sequence(F.lit(0), last_step, F.lit(STEPS_PER_CHUNK)))
        )
        .repartition(
            get_shuffle_partition_count(spans.sparkSession), *spans.columns, "_chunk"
        )
        .withColumn(
            "_step",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (STEPS_PER_CHUNK - 1), last_step)
                )
            ),
        )
        .withColumn(time_col, period.advance(RANGE_START, F.col("_step")))
        .drop(RANGE_START, RANGE_END, "_last_step", "_chunk", "_step")
    )


def fill_gaps(
    df: DataFrame,
    by: GroupKeys = (),
    time_col: str = PICKUP,
    zeros: Sequence[str] = MEASURES,
    period: Period = HOUR,
    spans: DataFrame | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Reindex each series to a regular time grid over ``spans`` (by default, its first to last timestamp).

    Inserted rows have 0 in the ``zeros`` columns and null in the others, and are flagged in the ``marker``
    column if one is given. Existing nulls are preserved, and rows not on the grid are dropped. ``df`` is read
    twice, so materialize it first if it is expensive to compute.
    """
    if spans is None:
        spans = time_ranges(df, by, time_col)
    joined_df = null_safe_join(
        time_grid(spans, time_col, period),
        df.withColumn("_exists", F.lit(True)),
        [*by, time_col],
    )
    is_gap = F.isnull("_exists")
    updates = {name: F.when(is_gap, 0).otherwise(F.col(name)) for name in zeros}
    if marker is not None:
        updates[marker] = is_gap
    return joined_df.withColumns(updates).drop("_exists")
