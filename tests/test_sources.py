"""Tests for readers, writers and BatchTable."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbpulse.operators.demand import DEMAND_FIELDS
from curbpulse.plans.intake import run_export_load
from curbpulse.schema import LINE_SEQ, PASSENGERS, ROW_SEQ, SOURCE_FILE, VENDOR
from curbpulse.sources.batch_table import BatchTable, upsert_by
from curbpulse.sources.exports import read_exports
from curbpulse.sources.sinks import write_by_suffix, write_parquet
from curbpulse.sources.tables import (
    SchemaValidationError,
    read_csv,
    read_hourly_lines,
    create_small_table,
)
from curbpulse.sources.trips import read_trip_files
from tests.support import (
    ts,
    hour,
    make_hourly_series,
    read_stored_rows,
    collect_tuples,
    write_parquet_file,
)

NARROW_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, passenger_count bigint"
)
WIDE_SCHEMA = "tpep_pickup_datetime timestamp_ntz, vendorid bigint, passenger_count double, Airport_fee double"


def test_unions_files_with_different_schemas_in_input_order(spark, tmp_path):
    write_parquet_file(
        tmp_path / "b [2025-02].parquet",
        NARROW_SCHEMA,
        [(1, hour(5), 2), (2, hour(4), None)],
    )
    write_parquet_file(
        tmp_path / "a 2025-01.parquet", WIDE_SCHEMA, [(hour(0), 7, 1.5, 0.5)]
    )
    paths = [f"{tmp_path}/b [2025-02].parquet", f"{tmp_path}/a 2025-01.parquet"]
    trips = (
        read_trip_files(spark, paths)
        .orderBy(ROW_SEQ)
        .select(SOURCE_FILE, VENDOR, PASSENGERS, "airport_fee")
    )
    assert trips.collect() == [
        ("b [2025-02].parquet", 1, 2.0, None),
        ("b [2025-02].parquet", 2, None, None),
        ("a 2025-01.parquet", 7, 1.5, 0.5),
    ]
    assert read_trip_files(spark, f"{tmp_path}/a*").count() == 1
    assert read_trip_files(spark, str(tmp_path)).count() == 3


@pytest.mark.parametrize("layout", ["part {}.parquet", "day={}/part.parquet"])
def test_reads_directory_of_part_files_as_one_trip_file(spark, tmp_path, layout):
    for part in range(3):
        rows = [(2 * part + i, hour(0), 1) for i in range(2)]
        write_parquet_file(
            tmp_path / "2025-01.parquet" / layout.format(part), NARROW_SCHEMA, rows
        )
    write_parquet_file(tmp_path / "2025-02.parquet", NARROW_SCHEMA, [(6, hour(0), 1)])
    trips = read_trip_files(spark, str(tmp_path)).orderBy(ROW_SEQ).collect()
    assert [trip.vendorid for trip in trips] == list(range(7))
    assert len({trip.row_seq for trip in trips}) == 7
    assert [trip.source_file for trip in trips] == ["2025-01.parquet"] * 6 + [
        "2025-02.parquet"
    ]


def test_invalid_files_are_reported_with_reasons(spark, tmp_path, job_log):
    write_parquet_file(tmp_path / "good.parquet", NARROW_SCHEMA, [(1, hour(0), 1)])
    write_parquet_file(
        tmp_path / "lacking.parquet", "tpep_pickup_datetime double", [(12.0,)]
    )
    # Simulate a corrupt download.
    (tmp_path / "torn.parquet").write_bytes(b"this is not a Parquet file")
    assert (
        read_trip_files(
            spark, [str(tmp_path), f"{tmp_path}/absent.parquet"], DEMAND_FIELDS
        ).count()
        == 1
    )
    schema_msg, corrupt_msg, missing_msg = job_log.messages
    assert (
        "lacking.parquet" in schema_msg and "is double, not timestamp_ntz" in schema_msg
    )
    assert "vendorid is missing" in schema_msg
    assert "torn.parquet" in corrupt_msg and "not a Parquet file" in corrupt_msg
    assert "absent.parquet" in missing_msg and "does not exist" in missing_msg
    with pytest.raises(SchemaValidationError, match="lacking.parquet"):
        read_trip_files(spark, str(tmp_path), DEMAND_FIELDS, strict=True)
    with pytest.raises(SchemaValidationError, match="no usable trip file"):
        read_trip_files(spark, f"{tmp_path}/torn.parquet")


@pytest.mark.parametrize("name", ["table [1].csv", "table [1].parquet"])
def test_write_round_trips_and_overwrites_existing_table(spark, tmp_path, name):
    rows = [
        (1, ts("2025-03-09 02:00"), ' a,"b"\\\n'),
        (2, ts("1969-12-31 23:59:59.000001"), None),
        (3, None, "é"),
    ]
    df = spark.createDataFrame(rows, "id bigint, time timestamp_ntz, text string")
    write_by_suffix(df.withColumn("id", F.col("id") + 10), f"{tmp_path}/{name}")
    assert collect_tuples(write_by_suffix(df, f"{tmp_path}/{name}")) == rows


def test_overwrites_only_complete_or_partially_written_tables(spark, tmp_path):
    write_parquet_file(tmp_path / "stopped" / "part-0.parquet", "id bigint", [(7,)])
    assert collect_tuples(write_parquet(spark.range(1), f"{tmp_path}/stopped")) == [
        (0,)
    ]
    with pytest.raises(FileExistsError, match="holds stopped"):
        write_parquet(spark.range(1), str(tmp_path))
    assert read_stored_rows(tmp_path / "stopped") == [(0,)]


def test_csv_format_and_parquet_compression(spark, tmp_path):
    series = make_hourly_series(spark, [3]).coalesce(1)
    write_by_suffix(series, f"{tmp_path}/a.csv")
    write_by_suffix(series, f"{tmp_path}/a.parquet")
    [csv_path], [parquet_path] = (tmp_path / "a.csv").glob("part-*"), (
        tmp_path / "a.parquet"
    ).glob("part-*")
    assert (
        csv_path.read_text()
        == "tpep_pickup_datetime,passenger_demand,taxi_demand\n2025-01-06 00:00:00,3,3\n"
    )
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "SNAPPY"


def test_skips_write_without_supported_suffix(spark, tmp_path, job_log):
    df = spark.range(1)
    assert (
        write_by_suffix(df, None) is df
        and write_by_suffix(df, f"{tmp_path}/table.json") is df
    )
    assert not list(tmp_path.iterdir()) and "wrote nothing" in job_log.text


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "time,count,share,note\n2025-03-09 02:30:00,1,0.5,x\n"
    )
    df = read_csv(spark, f"{tmp_path}/a.csv")
    assert [dtype for _, dtype in df.dtypes] == [
        "timestamp_ntz",
        "bigint",
        "double",
        "string",
    ]
    assert df.collect() == [(ts("2025-03-09 02:30"), 1, 0.5, "x")]


def test_csv_reader_preserves_file_and_line_order(spark, tmp_path):
    for name, counts in {"a.csv": range(3), "b.csv": range(3, 900)}.items():
        (tmp_path / name).write_text(
            "timestamp,VendorID\n" + "".join(f"x,{count}.0\n" for count in counts)
        )
    lines = read_hourly_lines(spark, str(tmp_path)).orderBy(LINE_SEQ).collect()
    assert [line.taxi_demand for line in lines] == list(range(900))


def test_exports_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a (1)+.csv").write_text(
        "VendorID,timestamp\n4,2025-01-06 00:00:00\n\n1,2,3\n"
    )
    (tmp_path / "in" / "b.csv").write_text(
        "tpep_pickup_datetime,passenger_count\n2025-01-06T01:00:00,5.0\n"
    )
    loaded_df = run_export_load(read_exports(spark, f"{tmp_path}/in"), str(tmp_path))
    assert collect_tuples(loaded_df) == [
        ("a (1)+.csv", 2, hour(0), None, 4),
        ("b.csv", 2, hour(1), 5, None),
    ]
    assert read_stored_rows(tmp_path / "rejected.parquet") == [
        ("a (1)+.csv", 4, "1,2,3")
    ]


@pytest.fixture
def table(spark, tmp_path) -> BatchTable:
    return BatchTable(spark, str(tmp_path), "key string, value int", upsert_by("key"))


def write_batch(table: BatchTable, batch_id: int, rows: list) -> None:
    table.write(batch_id, create_small_table(table.spark, rows, table.schema))


def test_batch_upserts_by_key_and_can_be_replayed(table):
    assert (table.read().count(), table.next_batch_id()) == (0, 0)
    write_batch(table, 0, [("a", 1), ("a", 2), (None, 3)])
    write_batch(table, 1, [("a", 9), ("b", 9)])
    write_batch(table, 1, [("a", 4)])
    assert collect_tuples(table.read()) == [(None, 3), ("a", 4)]
    assert collect_tuples(table.read(before=1)) == [(None, 3), ("a", 1), ("a", 2)]


def test_read_ignores_uncommitted_batch(table, tmp_path):
    write_batch(table, 0, [("a", 1)])
    write_parquet_file(
        tmp_path / "batch-1" / "part-0.parquet",
        "key string, value int, batch_id bigint",
        [("a", 2, 1)],
    )
    assert (collect_tuples(table.read()), table.next_batch_id()) == ([("a", 1)], 1)


def test_read_starts_from_latest_snapshot(table, monkeypatch):
    monkeypatch.setattr("curbpulse.sources.batch_table.SNAPSHOT_EVERY", 2)
    for batch_id in range(5):
        write_batch(
            table, batch_id, [("last", batch_id), (f"batch {batch_id}", batch_id)]
        )
    assert collect_tuples(table.read()) == [
        *((f"batch {i}", i) for i in range(5)),
        ("last", 4),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot-3",
        "batch-4",
    }
