"""Time-series analysis of hourly demand, for any number of series at once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import HOURS_PER_DAY, week_end
from curbpulse.operators.autocorrelation import autocorrelations, with_bartlett_band
from curbpulse.operators.columns import unpivot_measures, with_calendar
from curbpulse.operators.groups import GroupStats, null_safe_join
from curbpulse.operators.ordering import top_n_per_group
from curbpulse.operators.profile import describe
from curbpulse.operators.resample import roll_up
from curbpulse.operators.stationarity import adf_test
from curbpulse.operators.trend import fit_hourly_trend, with_hourly_trend
from curbpulse.operators.windows import ROLLING_ROWS, with_rolling_stats
from curbpulse.reporting import log_rows, step
from curbpulse.schema import MEASURES, PASSENGER_DEMAND, PICKUP
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.tables import require_columns
from curbpulse.workspace import materialize


@step("analysis")
def run_analysis(series: DataFrame, output: str, by: Sequence[str] = ()) -> DataFrame:
    """Study every series, and sum up its passenger demand in one row of ``summary.parquet``.

    Also stored: ``statistics``, ``features`` (calendar fields and trend line), the roll-ups ``week``,
    ``month`` and ``quarter``, ``stationarity``, ``rolling``, ``autocorrelation`` (every lag) and
    ``correlogram`` (short lags with Bartlett's band).
    """
    require_columns(
        series, {PICKUP: "timestamp_ntz", **dict.fromkeys(MEASURES, "bigint")}
    )
    series = materialize(series.select(*by, PICKUP, *MEASURES))
    timestamped = series.dropna(subset=[PICKUP])
    spark = series.sparkSession
    group_stats, trend_fit = run_concurrently(
        spark,
        lambda: GroupStats.of(series, by),
        lambda: materialize(fit_hourly_trend(series, by)),
    )
    measure_groups = group_stats.subdivided("measure")

    def make_write_task(
        name: str, build_fn: Callable[..., DataFrame], *args, **kwargs
    ) -> Callable[[], DataFrame]:
        return lambda: write_parquet(
            build_fn(*args, **kwargs), f"{output}/{name}.parquet"
        )

    correlations, stationarity, *_ = run_concurrently(
        spark,
        make_write_task(
            "autocorrelation",
            autocorrelations,
            unpivot_measures(timestamped, [*by, PICKUP]),
            measure_groups,
            "demand",
        ),
        make_write_task("stationarity", adf_test, series, group_stats),
        make_write_task("rolling", with_rolling_stats, timestamped, group_stats),
        *(
            make_write_task(grain, roll_up, series, grain, by)
            for grain in ("week", "month", "quarter")
        ),
        make_write_task("statistics", describe, series, MEASURES, group_stats),
        make_write_task(
            "features", with_hourly_trend, with_calendar(series), by, fit=trend_fit
        ),
    )
    metric_dfs = (
        _peak_week(timestamped, by),
        _latest_rolling_stats(timestamped, by),
        _daily_autocorrelation(correlations, by),
        stationarity.select(*by, F.col("stat").alias("adf_stat")),
    )
    summary, _ = run_concurrently(
        spark,
        make_write_task(
            "summary",
            _join_metrics,
            trend_fit.select(*by, "n", "slope", "intercept"),
            metric_dfs,
            by,
        ),
        make_write_task(
            "correlogram", with_bartlett_band, correlations, measure_groups
        ),
    )
    log_rows("stationarity", stationarity)
    return summary


def _join_metrics(
    summary: DataFrame, findings: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    for metric_df in findings:
        summary = null_safe_join(summary, metric_df, by)
    return summary


def _peak_week(series: DataFrame, by: Sequence[str]) -> DataFrame:
    by_week = series.dropna(subset=[PASSENGER_DEMAND]).groupBy(
        *by, week_end(PICKUP).alias("_week")
    )
    weekly_totals = by_week.agg(F.sum(PASSENGER_DEMAND).alias("_total"))
    return weekly_totals.groupBy(*by).agg(
        F.min_by("_week", F.struct(-F.col("_total"), "_week")).alias("peak_week")
    )


def _latest_rolling_stats(series: DataFrame, by: Sequence[str]) -> DataFrame:
    latest_rows = top_n_per_group(
        series.dropna(subset=[PASSENGER_DEMAND]),
        by,
        [F.desc(PICKUP)],
        ROLLING_ROWS,
        "_age",
    )
    stats = latest_rows.groupBy(*by).agg(
        F.count("*").alias("_size"),
        F.avg(PASSENGER_DEMAND).alias("last_mean"),
        F.stddev_samp(PASSENGER_DEMAND).alias("last_std"),
    )
    return stats.filter(F.col("_size") == ROLLING_ROWS).drop("_size")


def _daily_autocorrelation(correlations: DataFrame, by: Sequence[str]) -> DataFrame:
    is_daily_lag = (F.col("lag") == HOURS_PER_DAY) & (F.col("n") > HOURS_PER_DAY)
    daily_acf = correlations.filter(
        is_daily_lag & (F.col("measure") == PASSENGER_DEMAND)
    )
    return daily_acf.select(*by, F.col("acf").alias("acf_24"))
