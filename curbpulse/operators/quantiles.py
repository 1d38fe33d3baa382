"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` buffers all of a group's values in one task's memory, so it is only used for groups
known to be small. For larger groups, value counts are ranked across tasks and a regular aggregation
selects the values at the target ranks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.values import ColumnLike, as_column, alias_columns
from curbpulse.operators.groups import (
    GroupStats,
    GroupKeys,
    null_safe_join,
    large_groups_apart,
)
from curbpulse.operators.running import running_sum, with_running_aggregates
from curbpulse.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@large_groups_apart
def quantiles(
    rows: DataFrame,
    by: GroupKeys,
    value: ColumnLike,
    probabilities: Mapping[str, float],
    **others: Column,
) -> DataFrame:
    """Return one row per group with the aggregates in ``others`` and a quantile column per named probability.

    Nulls are ignored. Groups that contain only nulls are dropped unless ``others`` is provided.
    """
    groups = GroupStats.of(rows, by)
    if not others:
        rows = rows.filter(as_column(value).isNotNull())
    if groups.all_small:
        # As a plain aggregate, percentile would serialize every group's values, which costs more than a sort.
        quantiles_df = with_quantiles(
            rows, groups, value, {f"_{name}": p for name, p in probabilities.items()}
        )
        return quantiles_df.groupBy(*groups).agg(
            *alias_columns(others),
            *(F.max(f"_{name}").alias(name) for name in probabilities),
        )
    quantiles_df = _quantiles_by_rank(rows, groups, value, probabilities)
    return (
        null_safe_join(
            rows.groupBy(*groups).agg(*alias_columns(others)), quantiles_df, groups
        )
        if others
        else quantiles_df
    )


@large_groups_apart
def with_quantiles(
    rows: DataFrame,
    by: GroupKeys,
    value: ColumnLike,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Add each group's quantiles to its rows. ``weight`` names an optional column of frequency weights."""
    groups = GroupStats.of(rows, by)
    if groups.all_small:
        percentiles = F.percentile(
            value, list(probabilities.values()), _weight_column(weight)
        )
        quantile_columns = {
            name: F.get("_found", index) for index, name in enumerate(probabilities)
        }
        return (
            rows.withColumn("_found", percentiles.over(groups.window()))
            .withColumns(quantile_columns)
            .drop("_found")
        )
    return null_safe_join(
        rows,
        materialize(_quantiles_by_rank(rows, groups, value, probabilities, weight)),
        groups,
    )


def ranked_values(
    rows: DataFrame, by: GroupKeys, value: ColumnLike, weight: str | None = None
) -> DataFrame:
    """Return each distinct ``value`` per group with its frequency (``copies``) and count of smaller values (``below``).

    Each row also includes the count ``n`` and the ``mean`` of all values in its group.
    """
    values_df = rows.select(
        *by,
        as_column(value).cast("double").alias("value"),
        _weight_column(weight).alias("copies"),
    )
    counts_df = materialize(
        values_df.filter(F.isnotnull("value"))
        .groupBy(*by, "value")
        .agg(F.sum("copies").alias("copies"))
    )
    weighted_mean = F.sum(F.col("value") * F.col("copies")) / F.sum("copies")
    mean = F.when(F.count("*") == 1, F.max("value")).otherwise(weighted_mean)
    totals_df = materialize(
        counts_df.groupBy(*by).agg(
            *alias_columns({"count": F.count("*"), "n": F.sum("copies"), "mean": mean})
        )
    )
    ranked_df = with_running_aggregates(
        counts_df,
        GroupStats.from_counts(totals_df, by),
        ["value"],
        below=running_sum("copies"),
    )
    return null_safe_join(ranked_df.fillna({"below": 0}), totals_df.drop("count"), by)


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate over :func:`ranked_values` that selects the value at a zero-based rank."""
    return F.max(F.when(F.col("below") <= rank, F.col("value")))


def value_at_quantile(probability: float) -> Column:
    """Return an aggregate over :func:`ranked_values` that interpolates a quantile between the two nearest ranks."""
    rank = (F.col("n") - 1) * float(probability)
    lower = value_at_rank(F.floor(rank))
    upper = value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank % 1)


def _weight_column(weight: str | None) -> Column:
    return F.lit(1) if weight is None else F.col(weight)


def _quantiles_by_rank(
    rows: DataFrame,
    groups: GroupStats,
    value: ColumnLike,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    quantile_columns = {
        name: value_at_quantile(probability)
        for name, probability in probabilities.items()
    }
    return (
        ranked_values(rows, groups, value, weight)
        .groupBy(*groups)
        .agg(*alias_columns(quantile_columns))
    )
