"""Clean raw hourly CSV exports and run the time-series analysis on each file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.parsing import ANY_ISO
from curbpulse.operators.ordering import sort_by_time
from curbpulse.plans.analyze import run_analysis
from curbpulse.plans.clean import flag_rows_to_drop, stage_counts, select_clean_rows
from curbpulse.reporting import log_rows, step
from curbpulse.schema import MEASURES, PASSENGER_DEMAND, PICKUP, TAXI_DEMAND, TIMESTAMP
from curbpulse.sources.exports import (
    FILE_NAME,
    IS_MALFORMED,
    LINE_NO,
    parse_export_lines,
)
from curbpulse.sources.folders import literally
from curbpulse.sources.sinks import write_csv, write_parquet
from curbpulse.sources.tables import read_csv
from curbpulse.workspace import materialize

EXPORT_KEYS = (FILE_NAME,)
# Outlier bounds are subject to floating-point rounding, so values exactly on a bound need a small tolerance.
FENCE_TOLERANCE = 1e-9

_COLUMNS = (FILE_NAME, TIMESTAMP, *MEASURES)
_CLEAN_SCHEMA = f"{FILE_NAME} string, {TIMESTAMP} timestamp_ntz, {PASSENGER_DEMAND} double, {TAXI_DEMAND} double"


@step("export cleaning")
def clean_exports(files: DataFrame, output: str) -> None:
    """Write each file's clean series to ``clean.csv`` and per-stage row counts to ``audit.parquet``."""
    lines = materialize(parse_export_lines(files))
    clean_options = {
        "time_format": ANY_ISO,
        "is_incomplete": F.col(IS_MALFORMED),
        "tolerance": FENCE_TOLERANCE,
    }
    flagged = materialize(
        flag_rows_to_drop(lines, EXPORT_KEYS, LINE_NO, **clean_options)
    )
    _, audit = run_concurrently(
        files.sparkSession,
        lambda: write_csv(
            sort_by_time(select_clean_rows(flagged).select(*_COLUMNS), EXPORT_KEYS),
            f"{output}/clean.csv",
        ),
        lambda: write_parquet(
            stage_counts(flagged, EXPORT_KEYS), f"{output}/audit.parquet"
        ),
    )
    log_rows("clean", audit)


def study_clean_exports(spark: SparkSession, output: str) -> DataFrame:
    """Analyze each export in ``clean.csv``, write results to ``study``, and return the rows with their rolling mean."""
    cleaned = read_csv(
        spark, literally(f"{output}/clean.csv"), _CLEAN_SCHEMA, multi_line=True
    ).fillna({FILE_NAME: ""})
    run_analysis(
        cleaned.withColumnRenamed(TIMESTAMP, PICKUP), f"{output}/study", EXPORT_KEYS
    )
    rolling_stats = spark.read.parquet(
        literally(f"{output}/study/rolling.parquet")
    ).withColumnRenamed(PICKUP, TIMESTAMP)
    all_rows = rolling_stats.unionByName(
        cleaned.filter(F.isnull(TIMESTAMP)), allowMissingColumns=True
    )
    return all_rows.select(*_COLUMNS, "rolling_mean")


def run_export_study(files: DataFrame, output: str) -> DataFrame:
    """Clean and analyze CSV exports, accepting any ISO timestamp format and fractional measures.

    Each file is parsed using its own header. A measure missing from the header stays null and causes no rows
    to be dropped. The analysis step can also be run separately.
    """
    clean_exports(files, output)
    return study_clean_exports(files.sparkSession, output)
