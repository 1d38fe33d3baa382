"""Features for hourly trip demand. To avoid target leakage, none uses demand from the current or a later hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK
from curbpulse.functions.values import has_multiple_values
from curbpulse.operators.columns import SERIES_CALENDAR, with_calendar
from curbpulse.operators.groups import GroupKeys, large_groups_apart
from curbpulse.operators.windows import with_hour_lags, with_rolling_stats
from curbpulse.reporting import step
from curbpulse.schema import PICKUP, TAXI_DEMAND
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.tables import require_columns

LAG_HOURS = (1, HOURS_PER_DAY, HOURS_PER_WEEK)
LAG_FEATURES = tuple(f"lag_{hours}" for hours in LAG_HOURS)


def select_observed_demand(series: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Validate the schema and select the keys, timestamp and demand, dropping rows with a null timestamp or demand."""
    require_columns(series, {PICKUP: "timestamp_ntz", TAXI_DEMAND: "bigint"})
    return series.select(*by, PICKUP, TAXI_DEMAND).dropna(subset=[PICKUP, TAXI_DEMAND])


@large_groups_apart
def feature_table(series: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Return hourly demand with calendar features, one-hour, one-day and one-week lags, and rolling statistics."""
    rolling_df = with_rolling_stats(
        select_observed_demand(series, by), by, TAXI_DEMAND, skip=1
    )
    return with_calendar(with_hour_lags(rolling_df, by, TAXI_DEMAND, LAG_HOURS)).select(
        *by,
        PICKUP,
        TAXI_DEMAND,
        *SERIES_CALENDAR,
        *LAG_FEATURES,
        "rolling_mean",
        "rolling_std",
    )


@step("feature table")
def run_feature_table(
    series: DataFrame, output: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write each hour's calendar features, lags and rolling statistics to ``features.parquet``."""
    return write_parquet(feature_table(series, by), f"{output}/features.parquet")


def rank_features(series: DataFrame, by: GroupKeys = ()) -> DataFrame:
    """Rank each series' calendar and lag features by their absolute correlation with trip demand."""

    def score_feature(feature: str) -> Column:
        both_vary = has_multiple_values(feature) & has_multiple_values(
            F.when(F.isnotnull(feature), F.col(TAXI_DEMAND))
        )
        denominator = F.when(
            both_vary,
            F.sqrt(F.regr_sxx(TAXI_DEMAND, feature) * F.regr_syy(TAXI_DEMAND, feature)),
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count(feature).alias("n"),
            F.try_divide(F.regr_sxy(TAXI_DEMAND, feature), denominator).alias(
                "correlation"
            ),
        )

    features_df = with_calendar(
        with_hour_lags(select_observed_demand(series, by), by, TAXI_DEMAND, LAG_HOURS)
    )
    scores_df = features_df.groupBy(*by).agg(
        F.array(*map(score_feature, (*SERIES_CALENDAR, *LAG_FEATURES))).alias("_scores")
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.round(F.abs("correlation"), 6).desc_nulls_last(), "feature"
    )
    return scores_df.select(*by, F.inline("_scores")).withColumn(
        "feature_rank", F.row_number().over(rank_window)
    )
