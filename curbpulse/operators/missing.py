"""Missing value detection and imputation. Null and NaN both count as missing."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.values import (
    any_of,
    count_true,
    finite_or_null,
    is_floating,
    is_missing,
    alias_columns,
)
from curbpulse.operators.groups import GroupKeys
from curbpulse.operators.quantiles import with_quantiles
from curbpulse.operators.running import last_seen, with_running_aggregates
from curbpulse.workspace import materialize, temporary_tables


def missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an expression that counts each row's missing values in ``columns``."""
    return count_true(is_missing(df.schema[name]) for name in columns)


def null_mask(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with boolean missing-value flags and add each row's missing count as ``n_null``."""
    missing_flags = {name: is_missing(df.schema[name]) for name in columns}
    return df.withColumns({**missing_flags, "n_null": missing_count(df, columns)})


def forward_fill(
    df: DataFrame, by: GroupKeys, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill each column with the group's last non-missing value. Leading missing values become null."""
    df = df.withColumns(
        {name: F.when(~is_missing(df.schema[name]), F.col(name)) for name in columns}
    )
    prev_aliases = {name: f"_earlier_{name}" for name in columns}
    is_complete = ~any_of(map(F.isnull, columns))
    with_prev_df = with_running_aggregates(
        df,
        by,
        order_by,
        is_complete,
        **{alias: last_seen(name) for name, alias in prev_aliases.items()},
    )
    return with_prev_df.withColumns(
        {name: F.coalesce(name, alias) for name, alias in prev_aliases.items()}
    ).select(df.columns)


def _median(tally: DataFrame) -> DataFrame:
    return with_quantiles(tally, [], "known", {"median": 0.5}, weight="copies").select(
        "median"
    )


def _mode(tally: DataFrame) -> DataFrame:
    return tally.orderBy(F.desc("copies"), "known").limit(1)


_FREQUENCY_STRATEGIES = {"median": _median, "mode": _mode}


def _compute_fill_values(df: DataFrame, strategies: Sequence[str]) -> list:
    """Return each column's fill value, or None if it has no values. One scan computes all value counts and means."""
    column_strategies = {
        f"column{index}": strategy for index, strategy in enumerate(strategies)
    }
    keys = [
        "whole",
        *(
            name
            for name, strategy in column_strategies.items()
            if strategy in _FREQUENCY_STRATEGIES
        ),
    ]
    means = {name: F.avg(name) for name in column_strategies if name not in keys}
    renamed_df = df.toDF(*column_strategies).withColumn("whole", F.lit(True))
    grouped = renamed_df.groupingSets([[key] for key in keys], *keys)
    stats_df = materialize(
        grouped.agg(F.count("*").alias("copies"), *alias_columns(means))
    )

    def get_fill_value(name: str):
        if name in means:
            row = stats_df.filter("whole").select(name).first()
        else:
            row = _FREQUENCY_STRATEGIES[column_strategies[name]](
                stats_df.select(F.col(name).alias("known"), "copies").dropna()
            ).first()
        return row[0] if row else None

    return run_concurrently(
        df.sparkSession,
        *(functools.partial(get_fill_value, name) for name in column_strategies),
    )


def impute(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Impute each named column with its ``mean``, exact ``median`` or ``mode`` (the smallest value on ties).

    Infinite values are also imputed. ``n_missing`` counts each row's missing values before imputation.
    """
    if unknown := set(strategies.values()) - {"mean", *_FREQUENCY_STRATEGIES}:
        raise ValueError(
            f"A column is filled with its mean, median or mode, not with: {', '.join(sorted(unknown))}"
        )
    cleaned_columns = {
        name: finite_or_null(name) if is_floating(df.schema[name]) else F.col(name)
        for name in strategies
    }
    with temporary_tables():
        fill_values = _compute_fill_values(
            df.select(*cleaned_columns.values()), list(strategies.values())
        )
    imputed_columns = {
        name: F.coalesce(cleaned_columns[name], F.lit(value))
        for name, value in zip(strategies, fill_values)
    }
    return df.withColumns(
        {
            **imputed_columns,
            "n_missing": count_true(
                column.isNull() for column in cleaned_columns.values()
            ),
        }
    )
