"""Queries for distribution statistics and outlier detection on the hourly measures."""

from pyspark.sql import DataFrame, SparkSession

from curbpulse.models.isolation import isolation_scores
from curbpulse.operators import distribution, outliers, profile
from curbpulse.operators.columns import unpivot_measures_with_groups
from curbpulse.operators.peeling import flag_outliers_iteratively
from curbpulse.queries import sql_fragments as sql
from curbpulse.schema import MEASURES, PICKUP, SERIES
from curbpulse.sources.tables import read_table

_VALUES_WITH_FENCES = sql.with_fences(
    sql.UNPIVOTED_SERIES, "series_id, measure", "demand"
)


def _read_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_series")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each series and measure."""
    return profile.describe(_read_hourly_series(spark, data_dir), MEASURES, [SERIES])


DESCRIBE_SQL = """
    SELECT series_id, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM (SELECT series_id, unnest(['passenger_demand', 'taxi_demand']) AS column_name,
                 unnest([passenger_demand, taxi_demand])::DOUBLE AS v
          FROM hourly_series)
    GROUP BY ALL"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles and IQR outlier fences for each series and measure."""
    unpivoted, group_cols = unpivot_measures_with_groups(
        _read_hourly_series(spark, data_dir), [SERIES]
    )
    return outliers.iqr_fences(unpivoted, group_cols, "demand")


IQR_FENCES_SQL = f"SELECT DISTINCT series_id, measure, q1, q3, iqr, lower, upper FROM {_VALUES_WITH_FENCES}"


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each series and measure."""
    unpivoted, group_cols = unpivot_measures_with_groups(
        _read_hourly_series(spark, data_dir), [SERIES]
    )
    return distribution.box_summary(unpivoted, group_cols, "demand")


BOX_SUMMARY_SQL = f"""
    SELECT series_id, measure, count(*) AS n, q1, median, q3, iqr, lower, upper,
           least(min(demand) FILTER (demand >= lower), q1) AS whisker_low,
           greatest(max(demand) FILTER (demand <= upper), q3) AS whisker_high,
           count(*) FILTER (demand NOT BETWEEN lower AND upper) AS n_outliers
    FROM {_VALUES_WITH_FENCES} GROUP BY series_id, measure, q1, median, q3, iqr, lower, upper"""


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nested tail quantiles for a letter-value plot of each series and measure."""
    unpivoted, group_cols = unpivot_measures_with_groups(
        _read_hourly_series(spark, data_dir), [SERIES]
    )
    return distribution.letter_values(unpivoted, group_cols, "demand")


def _interpolated_quantile_sql(probability: str) -> str:
    rank = f"(({probability}) * (len(sorted) - 1))"
    lower = f"sorted[floor({rank})::BIGINT + 1]"
    upper = f"sorted[ceil({rank})::BIGINT + 1]"
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"


LETTER_VALUES_SQL = f"""
    SELECT series_id, measure, level::INT AS level, {_interpolated_quantile_sql("pow(0.5, level + 1)")} AS lower,
           {_interpolated_quantile_sql("1 - pow(0.5, level + 1)")} AS upper
    FROM (SELECT series_id, measure, list(demand::DOUBLE ORDER BY demand) AS sorted,
                 unnest(generate_series(1, greatest(floor(log2(count(*)))::INT - 3, 1))) AS level
          FROM {sql.UNPIVOTED_SERIES} GROUP BY series_id, measure)"""


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gaussian kernel density estimate for a violin plot of each series and measure."""
    unpivoted, group_cols = unpivot_measures_with_groups(
        _read_hourly_series(spark, data_dir), [SERIES]
    )
    return distribution.kernel_density(unpivoted, group_cols, "demand")


KERNEL_DENSITY_SQL = f"""
    WITH shapes AS (
        SELECT series_id, measure, stddev(demand) * pow(count(*), -0.2) AS h, min(demand) - 2 * h AS low,
               max(demand) + 2 * h AS high
        FROM {sql.UNPIVOTED_SERIES} GROUP BY series_id, measure HAVING count(DISTINCT demand) > 1),
    points AS (
        SELECT *, low + (high - low) * point / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes))
    SELECT series_id, measure, point, x, avg(exp(-pow((x - demand) / h, 2) / 2) / h) / sqrt(2 * pi()) AS density
    FROM points JOIN {sql.UNPIVOTED_SERIES} USING (series_id, measure) GROUP BY ALL"""


def treat_demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column for each outlier treatment: capping at the IQR fences, median imputation and log transform."""
    unpivoted, group_cols = unpivot_measures_with_groups(
        _read_hourly_series(spark, data_dir).dropna(subset=[PICKUP]), [SERIES]
    )
    return outliers.treat_outliers(unpivoted, group_cols, "demand")


_TIMESTAMPED_VALUES = (
    f"(FROM {sql.UNPIVOTED_SERIES} WHERE tpep_pickup_datetime IS NOT NULL)"
)
TREAT_DEMAND_OUTLIERS_SQL = f"""
    SELECT series_id, tpep_pickup_datetime, measure, demand, demand NOT BETWEEN lower AND upper AS is_outlier,
           least(greatest(demand, lower), upper) AS capped, if(is_outlier, median, demand) AS median_filled,
           CASE WHEN demand >= 0 THEN ln(1 + demand) END AS logged
    FROM {sql.with_fences(_TIMESTAMPED_VALUES, "series_id, measure", "demand")}"""


def filter_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passenger IQR outliers from each series, then trip outliers using fences computed on the remaining rows."""
    return outliers.drop_outliers(_read_hourly_series(spark, data_dir), [SERIES])


FILTER_IQR_OUTLIERS_SQL = (
    f"SELECT * FROM {sql.filter_within_fences('hourly_series', 'series_id')}"
)


def iqr_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate IQR filtering to convergence, returning every complete row with any removal iteration and reason."""
    return flag_outliers_iteratively(
        _read_hourly_series(spark, data_dir).dropna(), [SERIES]
    )


def isolation_forest_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an isolation forest anomaly score for each hour, using passenger and trip counts as features."""
    return isolation_scores(
        _read_hourly_series(spark, data_dir).dropna(subset=[PICKUP]), [SERIES]
    )
