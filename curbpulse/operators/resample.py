"""Resampling to gap-free hourly, weekly, monthly or quarterly time buckets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import HOUR, PERIODS, Period
from curbpulse.functions.values import ColumnLike, alias_columns, whole_total
from curbpulse.operators.grid import fill_gaps
from curbpulse.operators.groups import GroupStats, GroupKeys, null_safe_join
from curbpulse.operators.quantiles import quantiles
from curbpulse.schema import PASSENGER_DEMAND, PICKUP, TAXI_DEMAND
from curbpulse.workspace import materialize

# Output column -> ("sum", "whole_sum", "count" or "median", input column). "whole_sum" truncates to an integer.
Aggregates = Mapping[str, tuple[str, ColumnLike]]

_ADDITIVE_AGGREGATES = {
    "sum": lambda value: F.coalesce(F.sum(value), F.lit(0)),
    "whole_sum": whole_total,
    "count": F.count,
}

# In a roll-up, taxi_demand is the number of hours with a non-null value and taxi_total is the total trip count.
ROLLUP_AGGREGATES: Aggregates = {
    PASSENGER_DEMAND: ("sum", PASSENGER_DEMAND),
    TAXI_DEMAND: ("count", TAXI_DEMAND),
    "taxi_total": ("sum", TAXI_DEMAND),
}


def aggregate_by_bucket(
    df: DataFrame,
    aggregates: Aggregates,
    by: GroupKeys = (),
    time: str = PICKUP,
    period: Period = HOUR,
    buckets: GroupStats | None = None,
) -> DataFrame:
    """Aggregate to one row per series and non-empty bucket, labelled in ``time``. Null timestamps are dropped.

    Sums and counts also support streaming DataFrames. Medians compute bucket sizes first, unless ``buckets`` is given.
    """
    unknown_kinds = {kind for kind, _ in aggregates.values()} - {
        *_ADDITIVE_AGGREGATES,
        "median",
    }
    if unknown_kinds:
        raise ValueError(
            f"Unknown aggregates {sorted(unknown_kinds)}; use sum, whole_sum, count or median."
        )
    additive_aggs = {
        name: _ADDITIVE_AGGREGATES[kind](value)
        for name, (kind, value) in aggregates.items()
        if kind in _ADDITIVE_AGGREGATES
    }
    medians = [
        (name, value) for name, (kind, value) in aggregates.items() if kind == "median"
    ]
    bucketed_df = df.filter(F.isnotnull(time)).withColumn(time, period.label(time))
    if not medians:
        return bucketed_df.groupBy(*by, time).agg(*alias_columns(additive_aggs))

    buckets = GroupStats.of(bucketed_df, buckets or [*by, time])
    (name, value), *remaining_medians = medians
    aggregated_df = quantiles(bucketed_df, buckets, value, {name: 0.5}, **additive_aggs)
    for name, value in remaining_medians:
        aggregated_df = null_safe_join(
            aggregated_df, quantiles(bucketed_df, buckets, value, {name: 0.5}), buckets
        )
    return aggregated_df.select(*buckets, *aggregates)


def resample(
    df: DataFrame,
    aggregates: Aggregates,
    by: GroupKeys = (),
    time: str = PICKUP,
    period: Period = HOUR,
    buckets: GroupStats | None = None,
) -> DataFrame:
    """Aggregate each series by bucket and fill interior gaps with zero sums and counts and null medians."""
    aggregated_df = materialize(
        aggregate_by_bucket(df, aggregates, by, time, period, buckets)
    )
    zero_fill_columns = [
        name for name, (kind, _) in aggregates.items() if kind in _ADDITIVE_AGGREGATES
    ]
    return fill_gaps(aggregated_df, by, time, zero_fill_columns, period)


def roll_up(
    series: DataFrame,
    grain: str,
    by: GroupKeys = (),
    time: str = PICKUP,
    aggregates: Aggregates = ROLLUP_AGGREGATES,
) -> DataFrame:
    """Roll up hourly series by ``week``, ``month`` or ``quarter``, with each period's last day in ``<grain>_end``."""
    return resample(series, aggregates, by, time, PERIODS[grain]).withColumnRenamed(
        time, f"{grain}_end"
    )
