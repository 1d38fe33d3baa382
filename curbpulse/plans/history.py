"""Combine monthly trip files into a single hourly history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.operators.columns import after, rename_measures
from curbpulse.operators.demand import DEMAND_FIELDS, resample_per_file
from curbpulse.operators.ordering import trim_edges
from curbpulse.operators.profile import null_counts
from curbpulse.plans.clean import run_basic_clean
from curbpulse.reporting import log_rows, step
from curbpulse.schema import HOURLY_SCHEMA, PICKUP, RAW_MEASURE_NAMES, SOURCE_FILE
from curbpulse.settings import FUTURE_CUTOFF, HISTORY_CUTOFF
from curbpulse.sources.folders import literally
from curbpulse.sources.sinks import write_csv, write_parquet
from curbpulse.sources.tables import read_csv
from curbpulse.sources.trips import Source, TripFiles

SORT_KEYS = (SOURCE_FILE, PICKUP)
MULTI_MONTH_CSV = "multi_month.csv"


@step("multi-month build")
def run_multi_month(
    spark: SparkSession, source: Source, output: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Resample each file to hourly totals and concatenate them, without merging hours that overlap across files.

    ``multi_month.parquet`` holds all rows with the raw trip column names, and ``nulls.parquet`` its row and null
    counts. ``multi_month.csv`` uses the demand column names and omits the first and last row of the combined table.
    """
    files = TripFiles(spark, source, DEMAND_FIELDS)
    hourly = files.process(lambda trips: resample_per_file(after(trips, cutoff)))
    files.report(output)
    raw_names = {measure: raw for raw, measure in RAW_MEASURE_NAMES.items()}
    multi_month = rename_measures(
        write_parquet(
            hourly.withColumnsRenamed(raw_names), f"{output}/multi_month.parquet"
        )
    )
    trimmed = trim_edges(multi_month, [], SORT_KEYS, keep_short=False)
    null_stats, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            null_counts(multi_month, multi_month.columns), f"{output}/nulls.parquet"
        ),
        lambda: write_csv(trimmed.orderBy(*SORT_KEYS), f"{output}/{MULTI_MONTH_CSV}"),
    )
    log_rows("multi-month table", null_stats)
    return _read_multi_month(spark, output)


def _read_multi_month(spark: SparkSession, output: str) -> DataFrame:
    path = literally(f"{output}/{MULTI_MONTH_CSV}")
    df = read_csv(
        spark, path, f"{SOURCE_FILE} string, {HOURLY_SCHEMA}", multi_line=True
    )
    return df.withColumn(SOURCE_FILE, F.coalesce(SOURCE_FILE, F.lit("")))


def clean_history(
    spark: SparkSession, output: str, cutoff: str = FUTURE_CUTOFF
) -> DataFrame:
    """Deduplicate the saved multi-month CSV into ``clean.csv``, keeping the first file's row for each hour."""
    return run_basic_clean(
        _read_multi_month(spark, output), output, order=SOURCE_FILE, cutoff=cutoff
    )


@step("history")
def run_history(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Build the multi-month table and deduplicate it by hour. The cleaning step can also be run separately."""
    run_multi_month(spark, source, output)
    return clean_history(spark, output)
