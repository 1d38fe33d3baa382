"""Outlier detection using Tukey's fences, set a multiple of the interquartile range (IQR) below Q1 and above Q3."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import HOURS_PER_WEEK, add_hours
from curbpulse.functions.values import ColumnLike, as_column, nan_to_null
from curbpulse.operators.columns import get_available_measures, unpivot_measures
from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    large_groups_apart,
)
from curbpulse.operators.quantiles import QUARTILES, quantiles, with_quantiles
from curbpulse.schema import MEASURES, PICKUP
from curbpulse.workspace import materialize

IQR_MULTIPLIER = 1.5
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
REMOVED_BY = "removed_by"


def fence_columns(factor: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Build the ``iqr``, ``lower`` and ``upper`` expressions from the ``q1`` and ``q3`` columns."""
    iqr = F.col("q3") - F.col("q1")
    return {
        "iqr": iqr,
        "lower": F.col("q1") - factor * iqr,
        "upper": F.col("q3") + factor * iqr,
    }


def is_outlier(value: ColumnLike, tolerance: float = 0.0) -> Column:
    """Return whether ``value`` is outside the ``lower`` and ``upper`` columns by more than ``tolerance``."""
    return ~as_column(value).between(
        F.col("lower") - tolerance, F.col("upper") + tolerance
    )


def iqr_fences(
    rows: DataFrame, by: GroupKeys, value: ColumnLike, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each group's exact Q1 and Q3, IQR, and lower and upper fences."""
    return quantiles(rows, by, nan_to_null(value), OUTER_QUARTILES).withColumns(
        fence_columns(factor)
    )


def baseline_fences(
    df: DataFrame, by: GroupKeys, time_col: str = PICKUP, hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Compute fences per series and measure over the series' first ``hours``, a baseline ending at ``watch_from``."""
    cutoffs_df = df.groupBy(*by).agg(
        add_hours(F.min(time_col), hours).alias("watch_from")
    )
    baseline_df = null_safe_join(df, materialize(cutoffs_df), by).filter(
        F.col(time_col) < F.col("watch_from")
    )
    keys = [*by, "watch_from"]
    return iqr_fences(unpivot_measures(baseline_df, keys), [*keys, "measure"], "demand")


@large_groups_apart
def flag_outliers(
    rows: DataFrame,
    by: GroupKeys = (),
    columns: Sequence[str] = MEASURES,
    factor: float = IQR_MULTIPLIER,
    tolerance: float = 0.0,
    weight: str | None = None,
    keep_missing: bool = False,
) -> DataFrame:
    """Flag outliers column by column, computing each column's fences from the rows not yet flagged.

    Adds ``<column>_lower``, ``<column>_upper`` and ``removed_by``, the first column in which the row is an
    outlier or, unless ``keep_missing`` is set, missing. Rows that already have a ``removed_by`` keep it and are
    excluded from the quartiles. Columns not in the DataFrame are skipped.
    """
    groups = GroupStats.of(rows, by)
    if REMOVED_BY not in rows.columns:
        rows = rows.withColumn(REMOVED_BY, F.lit(None).cast("string"))
    for name in get_available_measures(rows, columns):
        unflagged_value = F.when(F.isnull(REMOVED_BY), nan_to_null(name))
        should_flag = F.coalesce(is_outlier(name, tolerance), F.lit(not keep_missing))
        rows = (
            with_quantiles(rows, groups, unflagged_value, OUTER_QUARTILES, weight)
            .withColumns(fence_columns(factor))
            .withColumn(REMOVED_BY, F.coalesce(REMOVED_BY, F.when(should_flag, name)))
            .withColumnsRenamed({"lower": f"{name}_lower", "upper": f"{name}_upper"})
            .drop("q1", "q3", "iqr")
        )
    return rows


def drop_outliers(
    rows: DataFrame,
    by: GroupKeys = (),
    columns: Sequence[str] = MEASURES,
    factor: float = IQR_MULTIPLIER,
    tolerance: float = 0.0,
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_outliers`."""
    return (
        flag_outliers(rows, by, columns, factor, tolerance)
        .filter(F.isnull(REMOVED_BY))
        .select(rows.columns)
    )


def treat_outliers(
    rows: DataFrame, by: GroupKeys, value: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Flag outliers and add treated values: ``capped`` at the fences, ``median_filled`` and ``logged`` (log1p)."""
    value_col = F.col(value).cast("double")
    fences_df = with_quantiles(rows, by, value, QUARTILES).withColumns(
        fence_columns(factor)
    )
    return fences_df.select(
        *rows.columns,
        is_outlier(value_col).alias("is_outlier"),
        F.when(value_col < F.col("lower"), F.col("lower"))
        .when(value_col > F.col("upper"), F.col("upper"))
        .otherwise(value_col)
        .alias("capped"),
        F.when(is_outlier(value_col), F.col("median"))
        .otherwise(value_col)
        .alias("median_filled"),
        F.when(value_col >= 0, F.log1p(value_col)).alias("logged"),
    )
