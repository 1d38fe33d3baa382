"""Row-level transformations: column renaming, time filters, calendar fields and downcasting."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from curbpulse.functions.clock import (
    calendar_fields,
    minutes_between,
    timestamp_ntz_literal,
)
from curbpulse.functions.parsing import (
    month_in_name,
    parse_timestamp,
    try_parse_timestamp,
)
from curbpulse.functions.values import count_true, is_missing
from curbpulse.operators.groups import GroupStats, GroupKeys
from curbpulse.schema import (
    DROPOFF,
    MEASURES,
    PASSENGERS,
    PICKUP,
    RAW_MEASURE_NAMES,
    SOURCE_FILE,
    TIMESTAMP,
    VENDOR,
)

# Target integer types for downcasting passenger counts and vendor IDs.
NARROW_TYPES = {PASSENGERS: "int", VENDOR: "smallint"}
SERIES_CALENDAR = ("hour", "day", "month", "dayofweek")
TRIP_CALENDAR = ("hour", "day", "weekday", "week_of_year", "month", "dayofweek")


def rename_measures(
    df: DataFrame, column_mapping: Mapping[str, str] = RAW_MEASURE_NAMES
) -> DataFrame:
    """Rename hourly totals to their demand column names, skipping missing columns and existing target names."""
    return df.withColumnsRenamed(
        {old: new for old, new in column_mapping.items() if new not in df.columns}
    )


def get_available_measures(
    df: DataFrame, measures: Sequence[str] = MEASURES
) -> list[str]:
    """Return the measure columns present in the DataFrame."""
    return [name for name in measures if name in df.columns]


def unpivot_measures(
    series: DataFrame, id_cols: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot measures to long format (``id_cols``, ``measure``, ``demand``), dropping null values."""
    measure_cols = get_available_measures(series, measures)
    # Unlike unpivot, inline preserves the input partitioning.
    values = F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias("measure"), F.col(name).alias("demand"))
                for name in measure_cols
            )
        )
    )
    return series.select(*id_cols, values).where(F.isnotnull("demand"))


def unpivot_measures_with_groups(
    series: DataFrame, by: GroupKeys = (), time_col: str = PICKUP
) -> tuple[DataFrame, GroupStats]:
    """Apply :func:`unpivot_measures`, keeping keys and time, and also return group stats per series and measure."""
    groups = GroupStats.of(series, by)
    return unpivot_measures(
        groups.gathered(series), [*by, time_col]
    ), groups.subdivided("measure")


def parse_time_column(
    df: DataFrame, time_col: str, strict: bool = False, time_format: str | None = None
) -> Column:
    """Convert a column to ``timestamp_ntz``. Unparseable strings become null, or fail the job if ``strict``."""
    if isinstance(df.schema[time_col].dataType, StringType):
        return (
            parse_timestamp(time_col, time_format)
            if strict
            else try_parse_timestamp(time_col, time_format)
        )
    return F.col(time_col).cast("timestamp_ntz")


def resolve_time_column(df: DataFrame) -> str:
    """Return the name of an hourly table's time column."""
    for name in (PICKUP, TIMESTAMP):
        if name in df.columns:
            return name
    raise ValueError(
        f"Expected a {PICKUP} or {TIMESTAMP} column, but found only {df.columns}."
    )


def standardize_timestamp(
    df: DataFrame, strict: bool = False, time_format: str | None = None
) -> DataFrame:
    """Replace the pickup column with a parsed ``timestamp`` as the last column, or parse the existing ``timestamp``."""
    return df.withColumn(
        TIMESTAMP, parse_time_column(df, resolve_time_column(df), strict, time_format)
    ).drop(PICKUP)


def from_month_start(
    df: DataFrame, start: str | None = None, time_col: str = PICKUP
) -> DataFrame:
    """Keep rows at or after ``start`` (default: start of the month in the source file name). Drop null timestamps."""
    return df.where(
        F.col(time_col)
        >= (
            month_in_name(SOURCE_FILE)
            if start is None
            else timestamp_ntz_literal(start)
        )
    )


def after(df: DataFrame, cutoff: str, time_col: str = PICKUP) -> DataFrame:
    """Keep rows strictly after the cutoff. Drop null timestamps."""
    return df.where(F.col(time_col) > timestamp_ntz_literal(cutoff))


def drop_after_cutoff(
    df: DataFrame, cutoff: str, time_col: str = TIMESTAMP
) -> DataFrame:
    """Drop rows strictly after the cutoff. Keep null timestamps."""
    return df.where(
        F.isnull(time_col) | (F.col(time_col) <= timestamp_ntz_literal(cutoff))
    )


def with_calendar(
    df: DataFrame, fields: Sequence[str] = SERIES_CALENDAR, time_col: str = PICKUP
) -> DataFrame:
    """Add calendar fields derived from ``time_col``."""
    return df.withColumns(calendar_fields(time_col, *fields))


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Add each trip's duration in minutes and the calendar fields of its pickup time."""
    return with_calendar(
        trips.withColumn("trip_duration_min", minutes_between(PICKUP, DROPOFF)),
        TRIP_CALENDAR,
    )


def downcast(
    df: DataFrame, types: Mapping[str, str] = NARROW_TYPES, fill: int | None = None
) -> DataFrame:
    """Truncate columns to narrower integer types, first replacing missing values with ``fill`` if provided.

    Missing columns are skipped. Out-of-range values become null and set the row's ``overflow`` flag.
    """
    target_types = {name.lower(): dtype for name, dtype in types.items()}
    cast_cols, overflow_flags = {}, []
    for field in df.schema:
        if field.name.lower() in target_types:
            value = F.when(is_missing(field), fill).otherwise(F.col(field.name))
            cast_cols[field.name] = value.try_cast(target_types[field.name.lower()])
            overflow_flags.append(value.isNotNull() & cast_cols[field.name].isNull())
    return df.withColumns({**cast_cols, "overflow": count_true(overflow_flags) > 0})


def map_batches(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply a row-level pandas function to the DataFrame in Arrow batches. ``schema`` defaults to the input schema.

    Integer columns use pandas nullable dtypes, so nulls do not coerce them to float.
    """
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema or df.schema
    )
    arrow_schema = to_arrow_schema(output_schema)
    nullable_dtypes = {
        pa.type_for_alias(f"int{bits}"): pd.api.types.pandas_dtype(f"Int{bits}")
        for bits in (8, 16, 32, 64)
    }

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result_pdf = func(batch.to_pandas(types_mapper=nullable_dtypes.get))
            yield pa.RecordBatch.from_pandas(
                result_pdf, arrow_schema, preserve_index=False
            )

    return df.mapInArrow(transform_batches, output_schema)
