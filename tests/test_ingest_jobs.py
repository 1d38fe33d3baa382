"""Tests for the jobs that aggregate trip files into hourly demand."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from curbpulse.plans.etl import run_etl
from curbpulse.plans.history import clean_history, run_history, run_multi_month
from curbpulse.plans.ingest import run_export, run_extract, run_ingest
from curbpulse.plans.merge import DemandStore, run_merge
from curbpulse.schema import TIMESTAMP
from curbpulse.settings import SOURCE_SETTING
from tests.support import (
    ts,
    hour,
    fail_before_write,
    read_stored_rows,
    collect_tuples,
    write_parquet_file,
)

FILE_SCHEMA = "tpep_pickup_datetime timestamp_ntz, passenger_count double, VendorID int"
# Chosen so that each of the four ingest variants produces a different result.
JANUARY_TRIPS = [
    (ts("2024-12-31 23:00"), 1.0, 1),
    (ts("2024-12-31 23:30"), 4.0, 2),
    (ts("2025-01-01 00:00"), 1.0, 1),
    (ts("2025-01-01 01:10"), 2.0, 2),
    (ts("2025-01-01 01:20"), None, 1),
    (ts("2025-01-01 01:59:59.999999"), 3.0, None),
    (ts("2025-01-01 03:00"), 2.7, 2),
    (ts("2025-01-01 03:30"), 1.5, 2),
    (ts("2025-01-01 04:05"), 5.0, 1),
]


@pytest.fixture
def january(tmp_path) -> str:
    write_parquet_file(
        tmp_path / "raw" / "trips_2025-01_january.parquet", FILE_SCHEMA, JANUARY_TRIPS
    )
    return f"{tmp_path}/raw"


def write_trip_file(directory: Path, filename: str, hour_offsets: list[int]) -> str:
    write_parquet_file(
        directory / filename,
        FILE_SCHEMA,
        [(hour(offset), 2.0, 1) for offset in hour_offsets],
    )
    return f"{directory}/{filename}"


def collect_by_hour(df: DataFrame) -> dict[int, tuple]:
    return {row[1].hour: row[2:] for row in df.collect()}


def test_ingest_counts_missing_passengers_as_zero(spark, january, tmp_path, job_log):
    assert collect_by_hour(run_ingest(spark, january, str(tmp_path))) == {
        1: (5, 3),
        2: (0, 0),
        3: (3, 2),
    }
    assert f"wrote 3 rows of 4 columns to {tmp_path}/hourly.parquet" in job_log.text


def test_extract_forward_fills_passenger_count(spark, january, tmp_path):
    expected = {1: (7, 3), 2: (0, 0), 3: (3, 2)}
    assert collect_by_hour(run_extract(spark, january)) == expected
    assert (
        collect_by_hour(run_extract(spark, january, f"{tmp_path}/hourly.csv"))
        == expected
    )


def test_export_keeps_boundary_hours_and_truncates_after_summing(
    spark, january, tmp_path
):
    expected = {23: (4, 1), 0: (1, 1), 1: (7, 3), 2: (0, 0), 3: (4, 2), 4: (5, 1)}
    assert collect_by_hour(run_export(spark, january, str(tmp_path))) == expected


def test_multi_month_skips_missing_values(spark, january, tmp_path, job_log):
    assert collect_by_hour(run_multi_month(spark, january, str(tmp_path))) == {
        0: (1, 1),
        1: (5, 2),
        2: (0, 0),
        3: (4, 2),
    }
    untrimmed = pq.read_table(tmp_path / "multi_month.parquet")
    assert (untrimmed.num_rows, untrimmed.column_names[2:]) == (
        6,
        ["passenger_count", "VendorID"],
    )
    assert "column_name=taxi_demand, n_null=0, n_rows=6" in job_log.text


def test_ingest_accepts_explicit_time_range(spark, tmp_path):
    source = write_trip_file(tmp_path, "undated.parquet", [0, 1, 2, 3, 4, 900])
    hourly_df = run_ingest(
        spark, source, f"{tmp_path}/out", start=str(hour(1)), end=str(hour(4))
    )
    assert collect_by_hour(hourly_df) == {2: (2, 1), 3: (2, 1)}


def test_etl_logs_invalid_files_and_is_idempotent(spark, january, tmp_path, job_log):
    write_trip_file(tmp_path / "raw", "resent.parquet", [0, 1, 2])
    write_parquet_file(
        tmp_path / "raw" / "trips_2025-02.parquet", "VendorID int", [(1,)]
    )
    spark.conf.set(SOURCE_SETTING, january)
    try:
        results = [
            collect_tuples(run_etl(spark, None, f"{tmp_path}/out"), TIMESTAMP)
            for _ in range(2)
        ]
    finally:
        spark.conf.unset(SOURCE_SETTING)
    assert [row[1:3] for row in results[0]] == [(5, 3), (0, 0), (3, 2)]
    assert (
        results[0] == results[1] == read_stored_rows(tmp_path / "out" / "clean.parquet")
    )
    assert "holds no YYYY-MM: source_file=resent.parquet" in job_log.text
    assert (
        "trips_2025-02.parquet: column tpep_pickup_datetime is missing" in job_log.text
    )
    assert (
        "stage=passenger_demand, rows_in=3, rows_out=3, lower=-2.25, upper=7.75"
        in job_log.text
    )


def test_reexport_overwrites_only_matching_source_file(spark, tmp_path):
    output = f"{tmp_path}/out"
    run_export(
        spark,
        [
            write_trip_file(tmp_path, "a.parquet", [0, 1]),
            write_trip_file(tmp_path, "b.parquet", [5]),
        ],
        output,
    )
    reexported_df = run_export(
        spark, write_trip_file(tmp_path, "a.parquet", [3]), output
    )
    assert collect_tuples(reexported_df) == [
        ("a.parquet", hour(3), 2, 1),
        ("b.parquet", hour(5), 2, 1),
    ]


def test_history_deduplication_prefers_first_file_even_with_zero_demand(
    spark, tmp_path, job_log
):
    files = [
        write_trip_file(tmp_path, "b.parquet", [2, 2, 3, 3, 4, 5]),
        write_trip_file(tmp_path, "a.parquet", [0, 1, 3]),
    ]
    expected = [(2, 1, hour(1)), (0, 0, hour(2)), (2, 1, hour(3)), (2, 1, hour(4))]
    assert (
        collect_tuples(run_history(spark, files, f"{tmp_path}/out"), TIMESTAMP)
        == expected
    )
    assert "removed 2 repeated times: 6 rows before, 4 after" in job_log.text
    assert (
        collect_tuples(clean_history(spark, f"{tmp_path}/out"), TIMESTAMP) == expected
    )
    csv_rows = read_stored_rows(tmp_path / "out" / "multi_month.csv")
    assert len(csv_rows) == 6 and csv_rows == sorted(csv_rows)


def test_merge_sums_across_files_and_replaces_reloaded_files(spark, tmp_path):
    output = f"{tmp_path}/store"
    run_merge(spark, write_trip_file(tmp_path, "a.parquet", [0, 2]), output)
    merged_df = run_merge(
        spark, write_trip_file(tmp_path, "b.parquet", [2, 2, 3]), output
    )
    assert collect_tuples(merged_df) == [
        (hour(0), 2, 1, 1),
        (hour(1), 0, 0, 0),
        (hour(2), 6, 3, 2),
        (hour(3), 2, 1, 1),
    ]
    for _ in range(2):
        merged_df = run_merge(
            spark, write_trip_file(tmp_path, "a.parquet", [3]), output
        )
        assert collect_tuples(merged_df) == [(hour(2), 4, 2, 1), (hour(3), 4, 2, 2)]
    assert collect_tuples(
        run_merge(spark, write_trip_file(tmp_path, "b.parquet", [-9000]), output)
    ) == [(hour(3), 2, 1, 1)]
    assert collect_tuples(DemandStore(spark, output).loaded_files()) == [
        ("a.parquet", 1, 3),
        ("b.parquet", 1, 4),
    ]


def test_interrupted_merge_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    output = f"{tmp_path}/store"
    run_merge(spark, write_trip_file(tmp_path, "a.parquet", [0]), output)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        fail_before_write(patch, "files")
        run_merge(spark, write_trip_file(tmp_path, "b.parquet", [0, 1]), output)
    assert collect_tuples(DemandStore(spark, output).hourly()) == [(hour(0), 2, 1, 1)]
    assert collect_tuples(run_merge(spark, f"{tmp_path}/b.parquet", output)) == [
        (hour(0), 4, 2, 2),
        (hour(1), 2, 1, 1),
    ]
