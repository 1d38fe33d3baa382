"""Least-squares trends, using regression functions that support partial aggregation before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import MICROS_PER_DAY, epoch_micros
from curbpulse.functions.values import has_multiple_values
from curbpulse.operators.groups import GroupKeys, null_safe_join
from curbpulse.schema import PASSENGER_DEMAND, PICKUP
from curbpulse.workspace import materialize


def fit_hourly_trend(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
) -> DataFrame:
    """Regress ``value`` on hour of day over each series' ``n`` points. The fit is null without two distinct hours."""
    hour = F.when(F.isnotnull(value), F.hour(time))
    return series.groupBy(*by).agg(
        F.when(has_multiple_values(hour), F.regr_slope(value, hour)).alias("slope"),
        F.when(has_multiple_values(hour), F.regr_intercept(value, hour)).alias(
            "intercept"
        ),
        F.regr_count(value, hour).alias("n"),
    )


def with_hourly_trend(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
    fit: DataFrame | None = None,
) -> DataFrame:
    """Add ``trend`` and ``residual`` columns from each series' linear fit, which is computed unless ``fit`` is given."""
    if fit is None:
        fit = materialize(fit_hourly_trend(series, by, value, time))
    trend = F.col("intercept") + F.col("slope") * F.hour(time)
    joined_df = null_safe_join(series, fit.select(*by, "slope", "intercept"), by)
    return joined_df.select(
        *series.columns, trend.alias("trend"), (F.col(value) - trend).alias("residual")
    )


def fit_growth(
    series: DataFrame,
    by: GroupKeys = (),
    value: str = PASSENGER_DEMAND,
    time: str = PICKUP,
) -> DataFrame:
    """Estimate each series' growth per day, with hour-of-day fixed effects to control for daily seasonality.

    The shared slope is the ratio of the co-moments pooled across hours: sum(Sxy) / sum(Sxx).
    """
    epoch_days = F.when(F.isnotnull(value), epoch_micros(time) / MICROS_PER_DAY)
    hourly_stats_df = series.groupBy(*by, F.hour(time)).agg(
        F.regr_count(value, epoch_days).alias("_n"),
        F.regr_avgy(value, epoch_days).alias("_mean"),
        F.when(has_multiple_values(epoch_days), F.regr_sxy(value, epoch_days)).alias(
            "_sxy"
        ),
        F.when(has_multiple_values(epoch_days), F.regr_sxx(value, epoch_days)).alias(
            "_sxx"
        ),
    )
    return hourly_stats_df.groupBy(*by).agg(
        F.sum("_n").alias("n"),
        F.try_divide(F.sum("_sxy"), F.sum("_sxx")).alias("slope_per_day"),
        F.try_divide(F.sum(F.col("_n") * F.col("_mean")), F.sum("_n")).alias(
            "mean_demand"
        ),
    )
