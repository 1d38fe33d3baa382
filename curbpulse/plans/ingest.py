"""Jobs that aggregate monthly trip files into hourly demand: ingestion and its two forward-filling variants."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import hours_between
from curbpulse.functions.parsing import month_in_name
from curbpulse.operators.columns import after, drop_after_cutoff
from curbpulse.operators.demand import (
    DEMAND_FIELDS,
    carry_forward,
    hourly_totals,
    fill_gaps_and_trim_edges,
    monthly_series,
    resample_per_file,
)
from curbpulse.operators.groups import GroupStats
from curbpulse.operators.ordering import sort_by_time
from curbpulse.reporting import log_rows, step
from curbpulse.schema import (
    PASSENGER_DEMAND,
    PASSENGERS,
    PICKUP,
    SOURCE_FILE,
    TAXI_DEMAND,
    VENDOR,
)
from curbpulse.settings import HISTORY_CUTOFF, group_limit
from curbpulse.sources.sinks import (
    has_supported_suffix,
    write_by_suffix,
    write_parquet,
    write_parquet_per_key,
)
from curbpulse.sources.tables import create_small_table
from curbpulse.sources.trips import SKIPPED, Source, TripFiles
from curbpulse.workspace import materialize

FILE_KEYS = (SOURCE_FILE,)
NO_MONTH_REASON = "its name holds no YYYY-MM"


class IngestResult(NamedTuple):
    """The written hourly series, with bounds on their row counts so the next step can skip a count."""

    hourly: DataFrame
    files: GroupStats


def _report_skipped(
    files: TripFiles, files_to_check: DataFrame, path: str | None
) -> None:
    """Report unusable files and files with no month in their name, to a table at ``path`` or else only to the log."""
    undated_files = (
        files_to_check.select(SOURCE_FILE)
        .distinct()
        .filter(month_in_name(SOURCE_FILE).isNull())
    )
    skipped = undated_files.withColumn("reason", F.lit(NO_MONTH_REASON))
    if files.unusable:
        skipped = skipped.union(files.skipped())
    if path is not None:
        skipped = write_parquet(skipped, path)
    skipped_undated = skipped.filter(F.col("reason") == NO_MONTH_REASON).drop("reason")
    log_rows(
        f"skipped, since {NO_MONTH_REASON}",
        skipped_undated,
        logging.WARNING,
        is_stored=path is not None,
    )


def _file_row_counts(files: TripFiles, trips: DataFrame) -> DataFrame:
    """Return the trip ``count`` per ``source_file`` from file footers, or by scanning if any file has that column."""
    files_without_source_col = files.lacking(SOURCE_FILE)
    footer_counts = create_small_table(
        files.spark,
        files.row_counts(files_without_source_col).items(),
        f"{SOURCE_FILE} string, count bigint",
    )
    if len(files_without_source_col) == len(files.usable):
        return footer_counts
    scanned_counts = trips.groupBy(SOURCE_FILE).count()
    return materialize(
        scanned_counts.union(
            footer_counts.join(scanned_counts, SOURCE_FILE, "left_anti")
        )
        if files_without_source_col
        else scanned_counts
    )


@step("ingest")
def ingest(
    spark: SparkSession,
    source: Source,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> IngestResult:
    """Like :func:`run_ingest`, but also return group statistics for downstream steps."""
    files = TripFiles(spark, source, DEMAND_FIELDS)
    totals = files.process(lambda trips: materialize(hourly_totals(trips, FILE_KEYS)))
    observation = Observation()
    hourly = monthly_series(
        totals if end is None else drop_after_cutoff(totals, end, PICKUP), start
    ).observe(
        observation,
        F.count("*").alias("rows"),
        (hours_between(F.min(PICKUP), F.max(PICKUP)) + 1).alias("hours"),
    )
    saved_hourly, _ = run_concurrently(
        spark,
        lambda: write_parquet(hourly, f"{output}/hourly.parquet"),
        lambda: _report_skipped(
            files, totals if start is None else totals.limit(0), f"{output}/{SKIPPED}"
        ),
    )
    row_count = observation.get["rows"]
    spanned_hours = observation.get["hours"] or 0
    return IngestResult(
        saved_hourly,
        GroupStats(
            FILE_KEYS,
            row_count,
            row_count,
            min(row_count, 1),
            min(row_count, spanned_hours),
            group_limit(spark, row_count),
        ),
    )


def run_ingest(
    spark: SparkSession,
    source: Source,
    output: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Write each file's gap-filled hourly demand to ``hourly.parquet``, trimming its first and last hour.

    Each series starts at the month in its file name, or at the hour ``start`` if given. It ends at the file's last
    pickup, even one far outside that month, unless capped by the hour ``end``. ``skipped.parquet`` lists every
    file that is unusable or has no month, with the reason.
    """
    return ingest(spark, source, output, start, end).hourly


@step("extract", stores_result=False)
def run_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest trips, forward-filling missing passenger counts and always dropping each file's first and last hour.

    ``output`` is the table path, and its suffix selects CSV or Parquet. Skipped files are listed
    in ``<output>.skipped.parquet``.
    """
    files = TripFiles(spark, source, DEMAND_FIELDS)

    def forward_fill_and_aggregate(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
        row_counts = _file_row_counts(files, trips)
        file_months = row_counts.select(
            SOURCE_FILE, month_in_name(SOURCE_FILE).alias("_month")
        )
        valid_trips = trips.join(file_months, SOURCE_FILE).filter(
            F.col(PICKUP) >= F.col("_month")
        )
        filled = carry_forward(
            valid_trips, GroupStats.from_counts(row_counts, FILE_KEYS), [PASSENGERS]
        )
        return row_counts, materialize(hourly_totals(filled, FILE_KEYS))

    row_counts, totals = files.process(forward_fill_and_aggregate)
    hourly = sort_by_time(
        fill_gaps_and_trim_edges(totals, FILE_KEYS, keep_short=False), FILE_KEYS, PICKUP
    )
    report_path = (
        f"{output.rstrip('/')}.{SKIPPED}" if has_supported_suffix(output) else None
    )
    return run_concurrently(
        spark,
        lambda: write_by_suffix(hourly, output),
        lambda: _report_skipped(files, row_counts, report_path),
    )[0]


@step("export")
def run_export(
    spark: SparkSession, source: Source, output: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Write each file's forward-filled hourly totals with the raw trip column names, keeping the first and last hour.

    ``monthly.parquet`` is partitioned by trip file. Re-exporting a file overwrites only its partition, even if
    the file no longer has any trips.
    """
    files = TripFiles(spark, source, DEMAND_FIELDS)

    def forward_fill_and_resample(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
        row_counts = _file_row_counts(files, trips)
        filled = carry_forward(
            after(trips, cutoff),
            GroupStats.from_counts(row_counts, FILE_KEYS),
            [PASSENGERS, VENDOR],
        )
        return row_counts, resample_per_file(filled)

    row_counts, hourly = files.process(forward_fill_and_resample)
    files.report(output)
    renamed = hourly.withColumnsRenamed(
        {PASSENGER_DEMAND: PASSENGERS, TAXI_DEMAND: VENDOR}
    )
    return write_parquet_per_key(
        renamed, f"{output}/monthly.parquet", row_counts.select(SOURCE_FILE), [PICKUP]
    )
