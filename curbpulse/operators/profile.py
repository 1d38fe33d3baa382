"""Table profiling: data types, missing values and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from curbpulse.functions.clock import MICROS_PER_SECOND, epoch_micros
from curbpulse.functions.values import finite_or_null, is_missing
from curbpulse.operators.groups import GroupStats, GroupKeys, null_safe_join
from curbpulse.operators.missing import missing_count
from curbpulse.operators.quantiles import QUARTILES
from curbpulse.operators.selection import summarize

COLUMN_NAME = "column_name"


def column_name_from_position(columns: Sequence[str]) -> Column:
    """Return a ``column_name`` expression that looks up the ``position`` column in ``columns``."""
    return F.get(F.lit(list(columns)), "position").alias(COLUMN_NAME)


def table_info(
    rows: DataFrame, columns: Sequence[str], by: GroupKeys = ()
) -> DataFrame:
    """Return the position, data type, non-missing count and row count per group and column, in a single pass."""
    fields = [rows.schema[name] for name in columns]
    non_null_counts = F.array(*(F.count_if(~is_missing(field)) for field in fields))
    counts_df = rows.groupBy(*by).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("_counts")
    )
    return counts_df.select(
        *by, "n_rows", F.posexplode("_counts").alias("position", "non_null")
    ).select(
        *by,
        column_name_from_position(columns),
        "position",
        F.get(
            F.lit([field.dataType.simpleString() for field in fields]), "position"
        ).alias("dtype"),
        "non_null",
        "n_rows",
        F.lit(len(fields)).alias("n_columns"),
    )


def null_counts(
    rows: DataFrame, columns: Sequence[str], by: GroupKeys = ()
) -> DataFrame:
    """Count the missing values per group and column."""
    n_null = (F.col("n_rows") - F.col("non_null")).alias("n_null")
    return table_info(rows, columns, by).select(*by, COLUMN_NAME, n_null, "n_rows")


def column_null_histogram(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a histogram of the number of missing values per column."""
    return (
        null_counts(rows, columns)
        .groupBy("n_null")
        .agg(F.count("*").alias("n_columns"))
    )


def row_null_histogram(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a histogram of the number of missing values per row."""
    return rows.groupBy(missing_count(rows, columns).alias("n_null")).agg(
        F.count("*").alias("n_rows")
    )


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampNTZType)


def _to_numeric(field: StructField) -> Column:
    return (
        epoch_micros(field.name) / MICROS_PER_SECOND
        if _is_timestamp(field)
        else F.col(field.name).cast("double")
    )


def unpivot_numeric(
    rows: DataFrame, columns: Sequence[str], by: GroupKeys = ()
) -> DataFrame:
    """Unpivot ``columns`` to one (``position``, ``number``) row per finite value. Timestamps become epoch seconds.

    Grouping by column position is much cheaper than by name; use :func:`column_name_from_position` to restore the name.
    """
    numeric_values = F.array(*(_to_numeric(rows.schema[name]) for name in columns))
    return rows.select(
        *by, F.posexplode(numeric_values).alias("position", "number")
    ).filter(finite_or_null("number").isNotNull())


def describe(
    rows: DataFrame,
    columns: Sequence[str],
    by: GroupKeys = (),
    every_group: DataFrame | None = None,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column.

    Only numeric and timestamp columns are included. Timestamps are treated as epoch seconds and get a null
    standard deviation. Pass a DataFrame with one row per group as ``every_group`` to avoid a scan for distinct keys.
    """
    fields = [rows.schema[name] for name in columns]
    supported_columns = [
        field.name
        for field in fields
        if _is_timestamp(field) or isinstance(field.dataType, NumericType)
    ]
    groups = GroupStats.of(rows, by)
    stats_df = summarize(
        rows, groups, lambda df: unpivot_numeric(df, supported_columns, by), QUARTILES
    )
    if every_group is None:
        every_group = (
            rows.select(*by).distinct()
            if groups.keys
            else rows.sparkSession.range(1, numPartitions=1)
        )
    group_columns_df = every_group.select(
        *by, F.posexplode(F.lit(supported_columns)).alias("position", COLUMN_NAME)
    )
    is_timestamp = F.col(COLUMN_NAME).isin(
        [field.name for field in fields if _is_timestamp(field)]
    )
    summary_df = null_safe_join(group_columns_df, stats_df, [*by, "position"]).drop(
        "position"
    )
    return summary_df.withColumns(
        {"n": F.coalesce("n", F.lit(0)), "std": F.when(~is_timestamp, F.col("std"))}
    )
