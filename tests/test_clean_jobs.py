"""Tests for the full and basic cleaning jobs."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.plans.clean import (
    build_cleaning_audit,
    clean,
    run_basic_clean,
    run_clean,
)
from curbpulse.schema import LINE_SEQ, PICKUP
from curbpulse.sources.tables import read_hourly_lines, create_small_table
from tests.support import hour, read_stored_rows, collect_tuples

# Synthetic export lines, some deliberately corrupted.
DIRTY_LINES = [
    (1, "2025-01-06 02:00:00", 10, 5),
    (2, "2025-01-06 02:00:00", 10, 5),
    (3, "2025-01-06T02:00:00", 99, 50),
    (4, "2025-01-06 01:00:00", None, 5),
    (5, "2025-01-06 01:00:00", 10, 5),
    (6, "junk", 10, 5),
    (7, "more junk", 11, 6),
]


@pytest.fixture
def dirty(spark) -> DataFrame:
    return create_small_table(
        spark,
        DIRTY_LINES,
        f"line int, {PICKUP} string, passenger_count bigint, VendorID bigint",
    )


def test_clean_output_is_sorted_by_timestamp_nulls_last(dirty, tmp_path, job_log):
    assert run_clean(dirty, str(tmp_path), order="line").columns == [
        "passenger_demand",
        "taxi_demand",
        "timestamp",
    ]
    assert read_stored_rows(tmp_path / "clean.parquet") == [
        (10, 5, hour(1)),
        (10, 5, hour(2)),
        (10, 5, None),
    ]
    assert "stage=dedup_time, rows_in=6, rows_out=3" in job_log.text


def test_audit_reports_row_counts_per_stage(dirty):
    assert {
        row.stage: row[1:]
        for row in build_cleaning_audit(dirty, order="line").collect()
    } == {
        "distinct": (7, 6, None, None),
        "drop_nulls": (6, 5, None, None),
        "dedup_time": (5, 3, None, None),
        "passenger_demand": (3, 3, 10, 10),
        "taxi_demand": (3, 3, 5, 5),
    }


def test_clean_removes_appended_duplicates(dirty):
    duplicated_df = dirty.union(dirty.withColumn("line", F.col("line") + 100))
    assert collect_tuples(clean(duplicated_df, order="line")) == collect_tuples(
        clean(dirty, order="line")
    )


def test_clean_accepts_parsed_timestamp_missing_measure_and_extra_columns(spark):
    rows = [
        (hour(offset), trip_count, "kept")
        for offset, trip_count in enumerate([4, 5, 6, 5, 900])
    ]
    cleaned_df = clean(
        spark.createDataFrame(
            rows, "timestamp timestamp_ntz, taxi_demand bigint, remark string"
        )
    )
    assert collect_tuples(cleaned_df) == rows[:-1]


def test_clean_raises_and_logs_on_missing_timestamp_column(spark, tmp_path, job_log):
    with pytest.raises(
        ValueError, match="Expected a tpep_pickup_datetime or timestamp column"
    ):
        run_clean(spark.range(1), str(tmp_path))
    assert "clean: failed: Expected a" in job_log.text


def test_basic_clean_rejects_invalid_timestamps_and_keeps_nulls_and_outliers(
    spark, tmp_path, job_log
):
    lines = [
        f"{pickup},{passengers or ''},{trips}"
        for _, pickup, passengers, trips in DIRTY_LINES
    ]
    extra_lines = [
        " ,1,1",
        ",2,2",
        "2025-12-31 00:00:00,9999,9",
        "2025-12-31 01:00:00,3,3",
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join([f"{PICKUP},passenger_demand,taxi_demand", *lines, *extra_lines])
    )
    run_basic_clean(
        read_hourly_lines(spark, f"{tmp_path}/in.csv"), str(tmp_path), order=LINE_SEQ
    )
    assert read_stored_rows(tmp_path / "clean.csv") == [
        ("", "5", "2025-01-06 01:00:00"),
        ("10", "5", "2025-01-06 02:00:00"),
        ("9999", "9", "2025-12-31 00:00:00"),
        ("1", "1", ""),
    ]
    assert [row[0] for row in read_stored_rows(tmp_path / "rejected.parquet")] == [
        "junk",
        "more junk",
    ]
    assert "9 rows before, 5 after" in job_log.text
