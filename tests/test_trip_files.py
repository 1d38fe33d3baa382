"""Tests for reading trip files at scale, with mixed layouts and under storage failures. All corruption is simulated."""

import shutil
import time
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbpulse.plans.ingest import NO_MONTH_REASON, run_export, run_extract, run_ingest
from curbpulse.plans.intake import run_conforming
from curbpulse.schema import (
    PASSENGERS,
    PICKUP,
    PICKUP_ZONE,
    ROW_SEQ,
    SOURCE_FILE,
    TRIP_FIELDS,
    VENDOR,
)
from curbpulse.sources import footers, trips
from curbpulse.sources.trips import TripFiles, read_trip_files
from tests.support import (
    ts,
    hour,
    get_physical_plan,
    read_stored_rows,
    collect_tuples,
    write_parquet_file,
)

SCHEMA = f"{PICKUP} timestamp_ntz, {PASSENGERS} double, VendorID int"
# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = ts("2025-03-09 02:30:00.000001")
PICKUPS = {
    "micros": pa.array([DST_GAP_TIMESTAMP]),
    "nanos": pa.array(
        [pa.scalar(DST_GAP_TIMESTAMP, pa.timestamp("ns")).value + 999],
        pa.timestamp("ns"),
    ),
    "text": pa.array([str(DST_GAP_TIMESTAMP)]).dictionary_encode(),
    "utc": pa.array([DST_GAP_TIMESTAMP.replace(tzinfo=UTC)]),
}


@pytest.fixture
def layouts(tmp_path) -> str:
    (tmp_path / "raw").mkdir()
    counts = [
        pa.array([2], pa.uint8()),
        pa.array([2.0], pa.float32()),
        pa.array([Decimal(2)]),
        pa.array([2]),
    ]
    for (name, pickups), passengers in zip(PICKUPS.items(), counts):
        columns = {PICKUP.upper(): pickups, PASSENGERS: passengers, VENDOR: pa.nulls(1)}
        pq.write_table(pa.table(columns), tmp_path / "raw" / f"{name} 2025-03.parquet")
    return f"{tmp_path}/raw"


def test_plans_many_files_quickly_with_one_scan_per_layout(
    spark, tmp_path, monkeypatch
):
    write_parquet_file(tmp_path / "0000.parquet", SCHEMA, [(hour(0), 1.0, 1)] * 2)
    write_parquet_file(
        tmp_path / "0001.parquet", f"{PICKUP} string", [(str(hour(0)),)] * 2
    )
    for i in range(2, 2000):
        shutil.copy(tmp_path / f"000{i % 2}.parquet", tmp_path / f"{i:04} ü%.parquet")
    monkeypatch.setattr(
        footers, "_read_here", lambda spark, uri: pytest.fail(f"No executor read {uri}")
    )
    start_time = time.monotonic()
    df = read_trip_files(spark, str(tmp_path))
    assert (
        get_physical_plan(df).count("FileScan") == 2
        and time.monotonic() - start_time < 60
    )
    is_in_file_order = F.floor(F.col(ROW_SEQ) / 2) == F.left(
        SOURCE_FILE, F.lit(4)
    ).cast("int")
    assert df.filter(is_in_file_order).select(ROW_SEQ).distinct().count() == 4000


def test_conforms_all_layouts_and_lists_all_files_in_manifest(spark, layouts, tmp_path):
    (tmp_path / "raw" / "empty.parquet").touch()
    (tmp_path / "raw" / "torn.parquet").write_bytes(
        b"PAR1" + b"\xff" * 20 + (9).to_bytes(4, "little") + b"PAR1"
    )
    conformed_df = run_conforming(spark, layouts, f"{tmp_path}/out")
    assert conformed_df.columns == [ROW_SEQ, SOURCE_FILE, "stored_as", *TRIP_FIELDS]
    assert collect_tuples(conformed_df.select("stored_as", PICKUP, PASSENGERS)) == [
        (name, DST_GAP_TIMESTAMP, 2.0) for name in PICKUPS
    ]
    manifest = {
        name: n_rows or reason[:21]
        for name, _, n_rows, reason in read_stored_rows(
            tmp_path / "out" / "files.parquet"
        )
    }
    invalid_files = {
        "empty.parquet": "it is not a Parquet f",
        "torn.parquet": "its footer is damaged",
    }
    assert (
        manifest == {f"{name} 2025-03.parquet": 1 for name in PICKUPS} | invalid_files
    )


def test_every_layout_is_ingested(spark, layouts, tmp_path):
    hourly_df = run_ingest(spark, layouts, f"{tmp_path}/out")
    assert collect_tuples(hourly_df) == [
        (f"{name} 2025-03.parquet", ts("2025-03-09 02:00"), 2, 1) for name in PICKUPS
    ]


def test_reads_uncommon_timestamp_encodings_and_partition_columns(spark, tmp_path):
    partition_dir = tmp_path / "a.parquet" / f"{PICKUP_ZONE}=7" / "source_file=x%2Fy +z"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({PICKUP: pa.array([-1], pa.timestamp("ns"))}),
        partition_dir / "0.parquet",
    )
    pq.write_table(
        pa.table({PICKUP: pa.array([hour(0)], pa.timestamp("ms"))}),
        partition_dir / "1.parquet",
    )
    pq.write_table(
        pa.table({PICKUP: PICKUPS["micros"]}),
        partition_dir / "2.parquet",
        use_deprecated_int96_timestamps=True,
    )
    expected = [datetime(1969, 12, 31, 23, 59, 59, 999_999), hour(0), DST_GAP_TIMESTAMP]
    assert collect_tuples(
        read_trip_files(spark, str(tmp_path), [PICKUP_ZONE]).select(
            PICKUP, PICKUP_ZONE, SOURCE_FILE
        )
    ) == [(pickup, 7, "x/y +z") for pickup in expected]


def test_records_all_skipped_files_with_reasons(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    write_parquet_file(
        raw_dir / "sound 2025-01.parquet",
        SCHEMA,
        [(hour(i), 1.0, 1) for i in range(500)],
    )
    for i in range(200):
        write_parquet_file(
            raw_dir / f"undated {i}.parquet", SCHEMA, [(hour(0), 1.0, 1)]
        )
    valid_bytes = (raw_dir / "sound 2025-01.parquet").read_bytes()
    (raw_dir / "damaged 2025-01.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:]
    )
    write_parquet_file(
        raw_dir / "noon 2025-01.parquet",
        SCHEMA.replace("timestamp_ntz", "string"),
        [("noon", 1.0, 1)],
    )
    assert run_ingest(spark, str(raw_dir), str(tmp_path)).count() == 498
    reasons = dict(read_stored_rows(tmp_path / "skipped.parquet"))
    assert "content is damaged" in reasons.pop("damaged 2025-01.parquet")
    assert "Unreadable time: noon" in reasons.pop("noon 2025-01.parquet")
    assert reasons == {f"undated {i}.parquet": NO_MONTH_REASON for i in range(200)}


def test_extract_records_skipped_files_in_sidecar_table(spark, tmp_path):
    write_parquet_file(
        tmp_path / "raw" / "undated.parquet", SCHEMA, [(hour(0), 1.0, 1)]
    )
    assert run_extract(
        spark, [f"{tmp_path}/raw", f"{tmp_path}/absent.parquet"], f"{tmp_path}/a.csv"
    ).isEmpty()
    skipped_files = sorted(read_stored_rows(tmp_path / "a.csv.skipped.parquet"))
    assert skipped_files == [
        ("absent.parquet", "it does not exist"),
        ("undated.parquet", NO_MONTH_REASON),
    ]


def test_storage_error_during_footer_read_fails_job(
    spark, layouts, tmp_path, monkeypatch
):
    original_files_under = trips.files_under
    missing_uri = f"file://{layouts}/lost%202025-04.parquet"
    monkeypatch.setattr(
        trips, "files_under", lambda *args: [*original_files_under(*args), missing_uri]
    )
    with pytest.raises(Py4JJavaError, match="lost 2025-04.parquet"):
        run_ingest(spark, layouts, f"{tmp_path}/out")


def test_storage_error_during_scan_fails_job(spark, layouts, tmp_path):
    files = TripFiles(spark, layouts)

    def delete_file_and_count(df):
        (tmp_path / "raw" / "utc 2025-03.parquet").unlink()
        return df.count()

    with pytest.raises((Py4JJavaError, PySparkException), match="utc"):
        files.process(delete_file_and_count)
    assert not files.unusable


@pytest.mark.parametrize(
    "left", [[], [(hour(-9000), 1.0, 1)]], ids=["no trips", "no kept trips"]
)
def test_rerun_removes_stale_export_for_file_without_valid_trips(spark, tmp_path, left):
    for name in ("a", "b"):
        write_parquet_file(
            tmp_path / "raw" / f"{name}.parquet", SCHEMA, [(hour(0), 1.0, 1)]
        )
    assert run_export(spark, f"{tmp_path}/raw", str(tmp_path)).count() == 2
    write_parquet_file(tmp_path / "raw" / "a.parquet", SCHEMA, left)
    assert collect_tuples(
        run_export(spark, f"{tmp_path}/raw/a.parquet", str(tmp_path))
    ) == [("b.parquet", hour(0), 1, 1)]
