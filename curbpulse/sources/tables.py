"""Readers for named tables and plain CSV files, and schema validation helpers."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from curbpulse.functions.parsing import ANY_ISO
from curbpulse.functions.values import finite_or_null, alias_columns
from curbpulse.operators.columns import (
    get_available_measures,
    parse_time_column,
    rename_measures,
    resolve_time_column,
)
from curbpulse.schema import LINE_SEQ, PICKUP, SERIES

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_PREFERRED_TYPES = {IntegerType(): LongType(), TimestampType(): TimestampNTZType()}
_COMPATIBLE_TYPES: dict[str, type[DataType]] = {
    "bigint": NumericType,
    "double": NumericType,
    "string": StringType,
    "timestamp_ntz": TimestampNTZType,
}


class SchemaValidationError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def require_columns(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise an error listing all missing or incompatible columns, if any. Numeric types are interchangeable."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name, expected in expected_types.items():
        actual = actual_types.get(name.lower())
        if actual is None:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual, _COMPATIBLE_TYPES[expected]):
            errors.append(f"column {name} is {actual.simpleString()}, not {expected}")
    if errors:
        raise SchemaValidationError("; ".join(errors))


def add_missing_columns(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as typed nulls."""
    missing_cols = [name for name in expected_types if name not in df.columns]
    return df.withColumns(
        {name: F.lit(None).cast(expected_types[name]) for name in missing_cols}
    )


def scanned_file_name() -> Column:
    """Return the decoded source file name for each row of a file scan. Spark reports it percent-encoded."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from ``data_dir`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few driver-side rows, such as model parameters."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _widen_field(field: StructField) -> StructField:
    return StructField(field.name, _PREFERRED_TYPES.get(field.dataType, field.dataType))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header. Without a schema, an extra pass infers one using ``bigint`` and ``timestamp_ntz``.

    Set ``multi_line`` if quoted fields may contain line breaks; each file is then read by a single task.
    """
    if schema is None:
        inferred = spark.read.csv(
            path, inferSchema=True, multiLine=multi_line, **CSV_DIALECT
        ).schema
        schema = StructType([_widen_field(field) for field in inferred])
    return spark.read.csv(path, schema, multiLine=multi_line, **CSV_DIALECT)


def read_hourly_lines(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    fractions: bool | None = None,
) -> DataFrame:
    """Read hourly lines with numeric measures under their standard names, leaving the time column as stored.

    A path ending in ``.parquet`` is read as Parquet, and any other as CSV files that share a header. If ``line_seq``
    is missing, one is generated that sorts by file name and then by line. Measures with fractional values become
    doubles and the rest bigints. An extra pass detects which, unless ``fractions`` is given or the type is integral.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = spark.read.parquet(path)
    else:
        lines = spark.read.csv(
            path, enforceSchema=False, multiLine=multi_line, **CSV_DIALECT
        )
    if LINE_SEQ in lines.columns:
        sort_key = F.col(LINE_SEQ).cast("bigint")
    else:
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
    lines = rename_measures(lines.withColumn(LINE_SEQ, sort_key))
    if SERIES in lines.columns:
        lines = lines.withColumn(SERIES, F.col(SERIES).cast("bigint"))
    return _with_numeric_measures(lines, fractions)


def _with_numeric_measures(lines: DataFrame, fractions: bool | None) -> DataFrame:
    doubles = {
        name: finite_or_null(F.col(name).try_cast("double"))
        for name in get_available_measures(lines)
    }
    non_integral_cols = [
        name
        for name in doubles
        if not isinstance(lines.schema[name].dataType, IntegralType)
    ]
    longs = {
        name: F.coalesce(F.col(name).try_cast("bigint"), col.try_cast("bigint"))
        for name, col in doubles.items()
    }
    is_fractional = dict.fromkeys(non_integral_cols, fractions)
    if non_integral_cols and fractions is None:
        fraction_checks = {
            name: F.bool_or(~doubles[name].eqNullSafe(longs[name]))
            for name in non_integral_cols
        }
        is_fractional = lines.agg(*alias_columns(fraction_checks)).first().asDict()
    return lines.withColumns(
        {
            name: doubles[name] if is_fractional.get(name) else longs[name]
            for name in doubles
        }
    )


def read_hourly_series(
    spark: SparkSession,
    path: str,
    time_format: str = ANY_ISO,
    fractions: bool | None = None,
) -> DataFrame:
    """Like :func:`read_hourly_lines`, but parse the time column into ``PICKUP``; invalid timestamps become null."""
    lines = read_hourly_lines(spark, path, fractions=fractions).drop(LINE_SEQ)
    series = lines.withColumnRenamed(resolve_time_column(lines), PICKUP)
    return series.withColumn(
        PICKUP, parse_time_column(series, PICKUP, time_format=time_format)
    )
