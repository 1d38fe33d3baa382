"""Single-pass estimates from mergeable sketches, for tables where exact results are too expensive.

A quantile estimate is always one of the group's values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import PERIODS, hour_start
from curbpulse.functions.values import finite_or_null
from curbpulse.operators.duplicates import normalize_floats
from curbpulse.operators.groups import GroupKeys, null_safe_join
from curbpulse.operators.outliers import fence_columns, is_outlier
from curbpulse.operators.profile import (
    COLUMN_NAME,
    column_name_from_position,
    unpivot_numeric,
)
from curbpulse.operators.running import RunningAggregate, with_running_aggregates
from curbpulse.workspace import materialize

PERCENTS = (1, 25, 50, 75, 99)
# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# A KLL sketch of this size has a rank error under 0.15% with 99% confidence; an error of 0.5% is extremely unlikely.
MEDIAN_SKETCH_SIZE = 2048
# 2**16 HyperLogLog registers give distinct counts a standard error of 0.4%.
DISTINCT_PRECISION = 16


def approx_quantiles(
    rows: DataFrame,
    by: GroupKeys,
    columns: Sequence[str],
    percents: Sequence[int] = PERCENTS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return the count of finite values and the percentile ``estimate`` per group, column and percent."""
    estimates = F.percentile_approx(
        "number", [percent / 100 for percent in percents], accuracy
    )
    return (
        unpivot_numeric(rows, columns, by)
        .groupBy(*by, "position")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("_estimates"),
        )
        .select(
            *by,
            column_name_from_position(columns),
            "n",
            F.explode("_estimates").alias("percent", "estimate")
        )
        .select(*by, COLUMN_NAME, "percent", "n", "estimate")
    )


def approx_period_medians(
    rows: DataFrame, time: str, value: str, sketch_size: int = MEDIAN_SKETCH_SIZE
) -> DataFrame:
    """Compute the count and approximate ``median`` of the finite values per hour, week, month and quarter.

    Each value is added only to its hourly sketch; longer periods are computed by merging the hourly sketches.
    """
    valid_df = rows.select(
        hour_start(time).alias(time), finite_or_null(value).cast("double").alias(value)
    ).dropna()
    hourly_sketches_df = valid_df.groupBy(time).agg(
        F.kll_sketch_agg_double(value, sketch_size).alias("_sketch")
    )
    period_labels = [
        period.label(time).cast("timestamp_ntz").alias(grain)
        for grain, period in PERIODS.items()
    ]
    merged_sketch = F.kll_merge_agg_double("_sketch", sketch_size)
    return (
        hourly_sketches_df.select("_sketch", *period_labels)
        .unpivot("_sketch", list(PERIODS), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.kll_sketch_get_n_double(merged_sketch).alias("n"),
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(0.5)).alias("median"),
        )
    )


def approx_fences(
    rows: DataFrame, by: GroupKeys, value: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute per-group outlier fences from approximate quartiles, and the exact count of finite values outside them."""
    valid_df = rows.select(
        *by, finite_or_null(value).cast("double").alias(value)
    ).dropna(subset=[value])
    quartiles = F.percentile_approx(value, [0.25, 0.75], accuracy)
    fences_df = (
        valid_df.groupBy(*by)
        .agg(quartiles[0].alias("q1"), quartiles[1].alias("q3"))
        .withColumns(fence_columns())
    )
    bound_columns = ["q1", "q3", "lower", "upper"]
    return (
        null_safe_join(valid_df, materialize(fences_df), by)
        .groupBy(*by, *bound_columns)
        .agg(F.count("*").alias("n"), F.count_if(is_outlier(value)).alias("n_outliers"))
        .select(*by, "n", *bound_columns, "n_outliers")
    )


def approx_distinct_rows(
    rows: DataFrame, file_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return each file's row count, estimated distinct count and cumulative distinct estimate in file name order."""
    # xxhash64 skips nulls, so include null flags to distinguish rows with nulls in different columns.
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    sketches_df = (
        normalize_floats(rows, columns)
        .groupBy(file_column)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(row_hash, DISTINCT_PRECISION).alias("_sketch"),
        )
    )
    running_union = RunningAggregate(
        F.col("_sketch"), lambda sketch: F.hll_union_agg(_null_if_empty(sketch))
    )
    unions_df = with_running_aggregates(
        materialize(sketches_df), [], [file_column], _earlier=running_union
    )
    cumulative_sketch = F.coalesce(
        F.hll_union(_null_if_empty(F.col("_earlier")), "_sketch"), "_sketch"
    )
    return unions_df.select(
        file_column,
        "n_rows",
        F.hll_sketch_estimate("_sketch").alias("n_distinct"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_distinct_so_far"),
    )


def _null_if_empty(sketch: Column) -> Column:
    """Replace an empty sketch with null, since an empty union has Spark's default precision and cannot be merged."""
    return F.when(F.hll_sketch_estimate(sketch) > 0, sketch)
