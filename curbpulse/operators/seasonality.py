"""Daily and weekly seasonality and gap detection for hourly series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbpulse.functions.clock import (
    HOURS_PER_DAY,
    add_hours,
    calendar_fields,
    hour_start,
    hours_between,
)
from curbpulse.operators.groups import GroupStats, GroupKeys, null_safe_join
from curbpulse.operators.quantiles import quantiles
from curbpulse.operators.running import greatest_seen, with_running_aggregates
from curbpulse.operators.windows import lag_by_hours, with_hourly_windows
from curbpulse.schema import PASSENGER_DEMAND, PICKUP, TAXI_DEMAND
from curbpulse.workspace import materialize

HALF_DAY = HOURS_PER_DAY // 2


def decompose(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
) -> DataFrame:
    """Decompose each non-missing value into ``trend``, daily ``seasonal`` and ``residual`` components.

    The trend is the centred 24-hour moving average, and is null within 12 hours of a gap. The seasonal
    effects sum to zero over the day, and are null for a series if any hour of day has no trend value.
    """

    def build_centred_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(-HALF_DAY, HALF_DAY)
        return {
            "_hours": F.count(value).over(frame),
            "_total": F.sum(F.col(value).cast("double")).over(frame),
            "_ends": lag_by_hours(value, HALF_DAY, window) / 2
            + lag_by_hours(value, -HALF_DAY, window) / 2,
        }

    valid_df = series.select(*by, time, value).dropna(subset=[time, value])
    trend = F.when(
        F.col("_hours") == HOURS_PER_DAY + 1,
        (F.col("_total") - F.col("_ends")) / HOURS_PER_DAY,
    )
    windowed_df = with_hourly_windows(
        valid_df, by, time, build_centred_window_columns, back=HALF_DAY, ahead=HALF_DAY
    )
    trend_df = materialize(
        windowed_df.select(*valid_df.columns, trend.alias("trend"))
    ).withColumn("_hour", F.hour(time))

    detrended = F.col(value) - F.col("trend")
    series_window = Window.partitionBy(*by)
    has_all_hours = F.count("_effect").over(series_window) == HOURS_PER_DAY
    seasonal = F.when(
        has_all_hours, F.col("_effect") - F.avg("_effect").over(series_window)
    )
    effects_df = (
        trend_df.groupBy(*by, "_hour")
        .agg(F.avg(detrended).alias("_effect"))
        .withColumn("seasonal", seasonal)
    )
    return null_safe_join(trend_df, effects_df, [*by, "_hour"]).select(
        *valid_df.columns,
        "trend",
        "seasonal",
        (detrended - F.col("seasonal")).alias("residual")
    )


def weekly_profile(
    series: DataFrame, by: GroupKeys = (), value: str = TAXI_DEMAND, time: str = PICKUP
) -> DataFrame:
    """Compute the mean and median per series and hour of the week, ranked by descending median."""
    groups = GroupStats.of(series, by)
    hour_of_week_groups = groups.subdivided("dayofweek", "hour")
    valid_df = groups.gathered(series.dropna(subset=[time, value])).withColumns(
        calendar_fields(time, "dayofweek", "hour")
    )
    profile_df = quantiles(
        valid_df,
        hour_of_week_groups,
        value,
        {"median_demand": 0.5},
        n=F.count("*"),
        mean_demand=F.avg(value),
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.desc("median_demand"), "dayofweek", "hour"
    )
    return profile_df.withColumn("peak_rank", F.row_number().over(rank_window))


def gap_report(series: DataFrame, by: GroupKeys = (), time: str = PICKUP) -> DataFrame:
    """Return one row per run of consecutive missing hours between two observed hours of a series."""
    hours_df = series.select(*by, time, hour_start(time).alias("_hour")).dropna(
        subset=[time]
    )
    return (
        with_running_aggregates(hours_df, by, [time], _previous=greatest_seen("_hour"))
        .withColumn("n_hours", hours_between("_previous", "_hour") - 1)
        .filter(F.col("n_hours") > 0)
        .select(
            *by,
            add_hours("_previous", 1).alias("gap_start"),
            add_hours("_hour", -1).alias("gap_end"),
            "n_hours"
        )
    )
