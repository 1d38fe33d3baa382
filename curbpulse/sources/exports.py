"""Parse hourly CSV exports whose headers differ from file to file.

Spark's CSV reader applies one header to all files. Here each file is read as one row of ``file_name`` and
``csv_text``, so its lines are parsed against its own header without a shuffle. Fields are never quoted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.functions.parsing import (
    is_blank,
    try_parse_count,
    try_parse_decimal,
    try_parse_timestamp,
)
from curbpulse.functions.values import any_of, alias_columns
from curbpulse.schema import MEASURES, PASSENGER_DEMAND, PICKUP, TAXI_DEMAND, TIMESTAMP
from curbpulse.sources.tables import scanned_file_name

FILE_NAME = "file_name"
LINE_NO = "line_no"
IS_MALFORMED = "is_malformed"

# Accepted header aliases for each standard column.
HEADER_NAMES = {
    TIMESTAMP: (PICKUP, TIMESTAMP),
    PASSENGER_DEMAND: (PASSENGER_DEMAND, "passenger_count"),
    TAXI_DEMAND: (TAXI_DEMAND, "VendorID"),
}

_LINE_END = r"\r?\n"
_INTEGER = r"\A-?\d+\z"
_NUMBER = r"\A-?\d+(\.\d+)?\z"


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as a single row."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        scanned_file_name().alias(FILE_NAME), F.col("value").alias("csv_text")
    )


def _with_header(files: DataFrame) -> DataFrame:
    first_line = F.regexp_replace(F.split("csv_text", _LINE_END, 2)[0], r"\A\uFEFF", "")
    return files.withColumn("_has_header", first_line != "").withColumn(
        "_header", F.transform(F.split(first_line, ","), lambda name: F.trim(name))
    )


def _explode_lines(files: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per line, including the header, with its 1-based ``line_no``, text and ``_fields``."""
    per_file = files.select(
        FILE_NAME, "csv_text", F.size("_header").alias("_width"), *extra_cols
    )
    lines = per_file.select(
        "*", F.posexplode(F.split("csv_text", _LINE_END)).alias(LINE_NO, "line")
    ).drop("csv_text")
    return lines.withColumns(
        {LINE_NO: F.col(LINE_NO).cast("bigint") + 1, "_fields": F.split("line", ",")}
    )


def _is_data_line() -> Column:
    return (F.col(LINE_NO) > 1) & (F.col("line") != "")


def _has_extra_fields() -> Column:
    return F.size("_fields") > F.col("_width")


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Return the data lines, with each standard column's header index in ``_at_<name>`` (-1 if missing)."""

    def header_index(name: str) -> Column:
        is_match = F.transform(
            "_header", lambda header: header.isin(*HEADER_NAMES[name])
        )
        return (F.array_position(is_match, True) - 1).cast("int").alias(f"_at_{name}")

    return _explode_lines(_with_header(files), *map(header_index, HEADER_NAMES)).where(
        _is_data_line()
    )


def _get_field(name: str) -> Column:
    return F.get("_fields", f"_at_{name}")


def parse_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows with standard column names, and the lines rejected for having extra fields.

    A value is null if its column or field is missing or cannot be parsed.
    """
    lines = _extract_data_lines(files)
    parsed_df = lines.where(~_has_extra_fields()).select(
        FILE_NAME,
        LINE_NO,
        try_parse_timestamp(_get_field(TIMESTAMP)).alias(TIMESTAMP),
        *(try_parse_count(_get_field(name)).alias(name) for name in MEASURES),
    )
    return parsed_df, lines.where(_has_extra_fields()).select(
        FILE_NAME, LINE_NO, "line"
    )


def parse_export_lines(files: DataFrame) -> DataFrame:
    """Return each line with its timestamp as a string, its measures as doubles and an ``is_malformed`` flag.

    A line is malformed if it has extra fields, no timestamp, or no finite number for a measure listed in its header.
    """
    measures = {name: try_parse_decimal(_get_field(name)) for name in MEASURES}
    parse_failures = (
        (F.col(f"_at_{name}") >= 0) & value.isNull() for name, value in measures.items()
    )
    is_malformed = (
        _has_extra_fields() | is_blank(_get_field(TIMESTAMP)) | any_of(parse_failures)
    )
    columns = {TIMESTAMP: _get_field(TIMESTAMP), **measures, IS_MALFORMED: is_malformed}
    return _extract_data_lines(files).select(
        FILE_NAME, LINE_NO, *alias_columns(columns)
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) and count non-null values for each column of each file.

    An integer column with an empty cell is inferred as double, as it would be in pandas.
    """
    lines = _explode_lines(_with_header(files).where("_has_header"), "_header")
    cells = lines.withColumn("_counts", _is_data_line() & ~_has_extra_fields()).select(
        FILE_NAME,
        "_counts",
        "_fields",
        F.posexplode("_header").alias("position", "column_name"),
    )
    cell = F.col("_cell")
    column_stats = (
        cells.withColumn(
            "_cell", F.when(F.col("_counts"), F.trim(F.get("_fields", "position")))
        )
        .groupBy(FILE_NAME, "position", "column_name")
        .agg(
            F.count_if("_counts").alias("n_rows"),
            F.count_if(cell != "").alias("non_null"),
            F.count_if(cell.rlike(_INTEGER)).alias("_integers"),
            F.count_if(cell.rlike(_NUMBER)).alias("_numbers"),
        )
    )
    dtype = (
        F.when(F.col("n_rows") == 0, "string")
        .when(F.col("_integers") == F.col("n_rows"), "bigint")
        .when(F.col("_numbers") == F.col("non_null"), "double")
        .otherwise("string")
    )
    return column_stats.select(
        FILE_NAME, "position", "column_name", dtype.alias("dtype"), "non_null", "n_rows"
    )
