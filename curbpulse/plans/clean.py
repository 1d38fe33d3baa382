"""Cleaning jobs for hourly series: full removal of nulls, duplicates and outliers, and a basic variant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.parsing import is_blank
from curbpulse.operators.columns import (
    drop_after_cutoff,
    get_available_measures,
    parse_time_column,
    rename_measures,
    standardize_timestamp,
    resolve_time_column,
)
from curbpulse.operators.duplicates import DUPLICATE_COUNT, distinct_rows, keep_first
from curbpulse.operators.groups import GroupStats, GroupKeys, refresh_group_stats
from curbpulse.operators.missing import missing_count
from curbpulse.operators.ordering import sort_by_time
from curbpulse.operators.outliers import IQR_MULTIPLIER, REMOVED_BY, flag_outliers
from curbpulse.reporting import log, log_rows, step
from curbpulse.schema import TIMESTAMP
from curbpulse.settings import FUTURE_CUTOFF
from curbpulse.sources.sinks import write_csv, write_parquet
from curbpulse.workspace import materialize

DROP_NULLS = "drop_nulls"


def _data_columns(lines: DataFrame, by: Sequence[str], order: str | None) -> list[str]:
    return [name for name in lines.columns if name not in (*by, order)]


def flag_rows_to_drop(
    lines: DataFrame,
    by: Sequence[str] = (),
    order: str | None = None,
    factor: float = IQR_MULTIPLIER,
    time_format: str | None = None,
    is_incomplete: Column | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Flag rows for removal, so that both the clean series and its audit can be derived from one DataFrame.

    Rows with missing values are flagged first. The rest are deduplicated by timestamp, keeping the first by
    ``order``; all unparseable timestamps share one key. Each measure is then checked against its IQR bounds in
    turn. The result has one row per series and timestamp, plus one for all of a series' incomplete rows. Each
    holds its source row count, the outlier bounds, and in ``removed_by`` the stage that removed it.

    ``is_incomplete`` overrides the missing-value check; null measures that pass it skip the outlier check.
    Values up to ``tolerance`` outside a bound are kept.
    """
    lines = rename_measures(lines)
    if is_incomplete is None:
        is_incomplete = missing_count(lines, _data_columns(lines, by, order)) > 0
    parsed = standardize_timestamp(
        lines.withColumn("_is_incomplete", is_incomplete), time_format=time_format
    )
    masked = parsed.withColumn(
        TIMESTAMP, F.when(~F.col("_is_incomplete"), F.col(TIMESTAMP))
    )
    group_stats = GroupStats.of(lines, by)
    deduplicated = (
        keep_first(
            group_stats.gathered(masked), [*by, "_is_incomplete", TIMESTAMP], order
        )
        .withColumn(REMOVED_BY, F.when(F.col("_is_incomplete"), DROP_NULLS))
        .drop("_is_incomplete", *([order] if order else []))
    )
    deduplicated, group_stats = refresh_group_stats(deduplicated, group_stats)
    return flag_outliers(
        deduplicated, group_stats, factor=factor, tolerance=tolerance, keep_missing=True
    )


def select_clean_rows(flagged: DataFrame) -> DataFrame:
    """Return the unflagged rows from :func:`flag_rows_to_drop`, without the audit columns."""
    bound_cols = [
        f"{measure}_{side}"
        for measure in get_available_measures(flagged)
        for side in ("lower", "upper")
    ]
    return flagged.filter(F.isnull(REMOVED_BY)).drop(
        DUPLICATE_COUNT, REMOVED_BY, *bound_cols
    )


def clean(
    lines: DataFrame, by: Sequence[str] = (), order: str | None = None
) -> DataFrame:
    """Return the clean series without writing any output or audit report."""
    return select_clean_rows(flag_rows_to_drop(lines, by, order))


def _stage(
    name: str, rows_in: Column, rows_out: Column, is_fenced: bool = False
) -> Column:
    bounds = [
        F.max(f"{name}_{side}") if is_fenced else F.lit(None).cast("double")
        for side in ("lower", "upper")
    ]
    return F.struct(
        F.lit(name).alias("stage"),
        F.coalesce(rows_in, F.lit(0)).alias("rows_in"),
        F.coalesce(rows_out, F.lit(0)).alias("rows_out"),
        bounds[0].alias("lower"),
        bounds[1].alias("upper"),
    )


def stage_counts(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return input and output row counts and outlier bounds per series and :func:`flag_rows_to_drop` stage."""
    removed_by = F.coalesce(REMOVED_BY, F.lit(""))
    complete_count = F.sum(F.when(removed_by != DROP_NULLS, F.col(DUPLICATE_COUNT)))
    remaining_count = F.count_if(removed_by != DROP_NULLS)
    stages = [
        _stage(DROP_NULLS, F.sum(DUPLICATE_COUNT), complete_count),
        _stage("dedup_time", complete_count, remaining_count),
    ]
    for measure in get_available_measures(flagged):
        passed_count = remaining_count - F.count_if(removed_by == measure)
        stages.append(_stage(measure, remaining_count, passed_count, is_fenced=True))
        remaining_count = passed_count
    return (
        flagged.groupBy(*by)
        .agg(F.array(*stages).alias("_stages"))
        .select(*by, F.inline("_stages"))
    )


def build_cleaning_audit(
    lines: DataFrame, by: Sequence[str] = (), order: str | None = None
) -> DataFrame:
    """Return :func:`stage_counts` with an extra first stage that counts exact duplicate rows separately.

    The cleaning job doesn't need this stage, since deduplicating by timestamp also removes exact duplicates.
    """
    deduplicated = materialize(
        distinct_rows(lines, [*by, *_data_columns(lines, by, order)], order)
    )
    first_stage = deduplicated.groupBy(*by).agg(
        _stage("distinct", F.sum(DUPLICATE_COUNT), F.count("*")).alias("_stage")
    )
    return first_stage.select(*by, "_stage.*").unionByName(
        stage_counts(
            flag_rows_to_drop(deduplicated.drop(DUPLICATE_COUNT), by, order), by
        )
    )


def _write_clean_series(
    flagged: DataFrame, output: str, by: Sequence[str]
) -> DataFrame:
    flagged = materialize(flagged)
    cleaned, audit = run_concurrently(
        flagged.sparkSession,
        lambda: write_parquet(
            sort_by_time(select_clean_rows(flagged), by), f"{output}/clean.parquet"
        ),
        lambda: write_parquet(stage_counts(flagged, by), f"{output}/audit.parquet"),
    )
    log_rows("clean", audit)
    return cleaned


@step("clean")
def run_clean(
    lines: DataFrame,
    output: str,
    by: Sequence[str] = (),
    order: str | None = None,
    factor: float = IQR_MULTIPLIER,
    time_format: str | None = None,
) -> DataFrame:
    """Store the clean series in time order as ``clean.parquet``, and the stages' counts as ``audit.parquet``."""
    return _write_clean_series(
        flag_rows_to_drop(lines, by, order, factor, time_format), output, by
    )


@step("clean")
def clean_hours(hourly: DataFrame, output: str, by: GroupKeys = ()) -> DataFrame:
    """Like :func:`run_clean`, but only remove outliers. The input must have no nulls or duplicate hours."""
    return _write_clean_series(
        flag_outliers(
            standardize_timestamp(hourly).withColumn(DUPLICATE_COUNT, F.lit(1)), by
        ),
        output,
        list(by),
    )


@step("basic clean")
def run_basic_clean(
    lines: DataFrame,
    output: str,
    by: Sequence[str] = (),
    order: str | None = None,
    cutoff: str = FUTURE_CUTOFF,
    time_format: str | None = None,
) -> DataFrame:
    """Write the first row for each timestamp up to ``cutoff`` to ``clean.csv``, keeping nulls and outliers.

    Blank timestamps share one deduplication key. Rows with other unparseable timestamps go to ``rejected.parquet``.
    """
    lines = rename_measures(lines)
    time_col = resolve_time_column(lines)
    is_rejected = parse_time_column(
        lines, time_col, time_format=time_format
    ).isNull() & ~is_blank(time_col)
    parsed = standardize_timestamp(lines.filter(~is_rejected), time_format=time_format)
    deduplicated = keep_first(parsed, [*by, TIMESTAMP], order)
    observation = Observation()
    observed = deduplicated.observe(
        observation,
        F.coalesce(F.sum(DUPLICATE_COUNT), F.lit(0)).alias("before"),
        F.count("*").alias("after"),
    )
    deduplicated, _ = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            observed.drop(DUPLICATE_COUNT, *([order] if order else []))
        ),
        lambda: write_parquet(lines.filter(is_rejected), f"{output}/rejected.parquet"),
    )
    count_before = observation.get["before"]
    count_after = observation.get["after"]
    log.info(
        "removed %d repeated times: %d rows before, %d after",
        count_before - count_after,
        count_before,
        count_after,
    )
    return write_csv(
        sort_by_time(drop_after_cutoff(deduplicated, cutoff), by), f"{output}/clean.csv"
    )
