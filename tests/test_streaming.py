"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import math
import os
import re
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.queries import streams
from curbpulse.schema import (
    FARE,
    PASSENGERS,
    PICKUP,
    SOURCE_FILE,
    TRIP_FIELDS,
    TRIPS_SCHEMA,
)
from curbpulse.sources import dated_table
from curbpulse.sources.tables import read_table, create_small_table, table_path
from curbpulse.streaming.arrivals import read_file_stream
from curbpulse.streaming.cleaning import (
    FINGERPRINT,
    DistinctTripStream,
    HourlyLineStream,
    OutlierAlertStream,
)
from curbpulse.streaming.demand import (
    DemandEtlStream,
    HourlyDemandStream,
    RollingDemandStream,
    ZoneHotspotStream,
)
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.ordered import ForwardFillStream, LateTripStream
from tests.support import (
    assert_same_table,
    ts,
    hour,
    run_sql,
    fail_after_write,
    read_stored_rows,
    collect_tuples,
    write_parquet_file,
)

# (job class, whether it takes the zone lookup, source table, last table written, SQL for the expected result)
JOBS = [
    (HourlyDemandStream, False, "trips", "totals", streams.STREAM_HOURLY_DEMAND_SQL),
    (DemandEtlStream, False, "trips", "series", streams.STREAM_DEMAND_ETL_SQL),
    (ZoneHotspotStream, True, "trips", "ranking", streams.STREAM_ZONE_HOTSPOTS_SQL),
    (RollingDemandStream, True, "trips", "rolling", streams.STREAM_ROLLING_DEMAND_SQL),
    (DistinctTripStream, False, "trips", "contents", streams.STREAM_DEDUP_TRIPS_SQL),
    (ForwardFillStream, False, "trips", "emitted", streams.STREAM_FORWARD_FILL_SQL),
    (LateTripStream, False, "trips", "state", streams.STREAM_LATE_TRIPS_SQL),
    (
        HourlyLineStream,
        False,
        "hourly_raw",
        "quarantine",
        streams.STREAM_CLEAN_HOURLY_SQL,
    ),
    (
        OutlierAlertStream,
        False,
        "hourly_series",
        "alerts",
        streams.STREAM_OUTLIER_ALERTS_SQL,
    ),
]


def write_to_inbox(table: pa.Table, inbox: Path) -> None:
    inbox.mkdir(exist_ok=True)
    file_index = len(list(inbox.iterdir()))
    pq.write_table(table, inbox / f"{file_index}.parquet")
    # Copied files may keep their original mtime, so backdate each file to a month before the previous one.
    os.utime(
        inbox / f"{file_index}.parquet", (0, time.time() - file_index * 30 * 86400)
    )


def split_into_thirds(data_dir: str, table_name: str) -> list[pa.Table]:
    """Split the table into three chunks sorted by its first column (arrival order for trips and hourly lines)."""
    table = pq.read_table(table_path(data_dir, table_name))
    chunk_size = math.ceil(len(table) / 3)
    return [
        table.sort_by(table.column_names[0]).slice(i * chunk_size, chunk_size)
        for i in range(3)
    ]


def catch_up(job: StreamJob, inbox: Path, **options) -> DataFrame:
    return job.catch_up(
        read_file_stream(job.spark, str(inbox), job.input_schema, **options)
    )


@pytest.mark.parametrize(
    ("kind", "takes_zones", "source", "last_table", "sql"),
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_stream_matches_batch_result_after_mid_batch_failure(
    spark, awkward, tmp_path, monkeypatch, kind, takes_zones, source, last_table, sql
):
    def create_job() -> StreamJob:
        return kind(
            spark,
            f"{tmp_path}/job",
            *([read_table(spark, awkward, "zones")] if takes_zones else []),
        )

    inbox = tmp_path / "inbox"
    first, second, third = split_into_thirds(awkward, source)
    if kind is OutlierAlertStream:
        create_job().calibrate(read_table(spark, awkward, source))
    write_to_inbox(first, inbox)
    catch_up(create_job(), inbox)
    write_to_inbox(second, inbox)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        fail_after_write(patch, last_table)
        catch_up(create_job(), inbox)
    write_to_inbox(third, inbox)
    assert_same_table(catch_up(create_job(), inbox).toArrow(), run_sql(awkward, sql))


def test_redelivered_backlog_is_deduplicated(spark, awkward, tmp_path):
    for chunk in [
        *split_into_thirds(awkward, "trips"),
        pq.read_table(table_path(awkward, "trips")),
    ]:
        write_to_inbox(chunk, tmp_path / "inbox")
    job = DistinctTripStream(spark, f"{tmp_path}/job")
    result = catch_up(job, tmp_path / "inbox", batch_bytes=1)
    assert job.trips.contents.next_batch_id() == 4
    assert_same_table(
        result.toArrow(), run_sql(awkward, streams.STREAM_DEDUP_TRIPS_SQL)
    )


def test_partitioning_and_deduplication_share_one_shuffle_and_sort(
    spark, small, tmp_path, plans_run
):
    DistinctTripStream(spark, f"{tmp_path}/job").store(
        read_table(spark, small, "trips"), 0
    )
    [plan] = [plan for plan in plans_run if FARE in plan]
    assert re.findall(r"\b(Sort|Exchange) ", plan) == ["Sort", "Exchange"]


def test_edge_case_trips_are_deduplicated_and_fingerprinted(
    spark, tmp_path, both_routes
):
    job = DistinctTripStream(spark, f"{tmp_path}/job")
    columns = (PICKUP, FARE, "store_and_fwd_flag")
    distinct = [
        *(
            (pickup, fare, None)
            for pickup in (None, hour(0))
            for fare in (None, 0.0, math.inf)
        ),
        *((hour(24), 1.0, flag) for flag in (None, "", "N", "n", "N ")),
        *((hour(48 + i / 10), 1.0, "N") for i in range(30)),
    ]
    unnormalized = [
        (pickup, fare, None) for pickup in (None, hour(0)) for fare in (math.nan, -0.0)
    ]
    for batch_id, trips in enumerate(
        [distinct[::2] * 2 + unnormalized * 10, [], distinct * 2 + unnormalized]
    ):
        write_parquet_file(
            tmp_path / f"{batch_id}.parquet",
            TRIPS_SCHEMA,
            [dict(zip(columns, trip)) for trip in trips],
        )
        job.store(spark.read.parquet(f"{tmp_path}/{batch_id}.parquet"), batch_id)
    stored_df = job.trips.read()
    assert Counter(collect_tuples(stored_df.select(*columns))) == Counter(distinct)
    assert stored_df.filter(
        ~F.xxhash64(*TRIP_FIELDS).eqNullSafe(F.col(FINGERPRINT))
    ).isEmpty()


def test_hot_dates_and_duplicate_rows_do_not_cause_partition_skew(
    spark, tmp_path, limit_groups
):
    limit_groups(100)
    table = dated_table.DatePartitionedTable(
        spark, str(tmp_path), f"{PICKUP} timestamp_ntz, {FARE} double", PICKUP
    )
    hot_date_rows = [
        (pickup, float(i)) for i in range(1000) for pickup in (hour(i / 100), None)
    ]
    df = create_small_table(
        spark, hot_date_rows + [(hour(24), 1.0)] * 1000, table.schema
    )
    dates = table.dates_of(df)
    merged_df = table.merge_bursts(df, dates)
    assert merged_df.count() == len(hot_date_rows) + 1
    partition_sizes = Counter(
        table.deal_distinct(merged_df, dates).select(F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == len(hot_date_rows) + 1
        and max(partition_sizes.values()) <= 200
    )


def test_keeps_earliest_line_when_lines_arrive_out_of_order(spark, awkward, tmp_path):
    job = HourlyLineStream(spark, f"{tmp_path}/job")
    for chunk in reversed(split_into_thirds(awkward, "hourly_raw")):
        write_to_inbox(chunk, tmp_path / "inbox")
        result = catch_up(job, tmp_path / "inbox")
    assert_same_table(
        result.toArrow(), run_sql(awkward, streams.STREAM_CLEAN_HOURLY_SQL)
    )
    valid_count = result.agg(F.sum("n_lines")).first()[0]
    assert (
        valid_count + job.quarantine.read().count()
        == read_table(spark, awkward, "hourly_raw").count()
    )


def test_retracts_and_restores_hours_only_for_updated_source_files(spark, tmp_path):
    job = DemandEtlStream(spark, f"{tmp_path}/job")

    def ingest_and_get_hours(
        batch_id: int, files: list[str], hours: list[int]
    ) -> list[int]:
        trips = [
            {SOURCE_FILE: file, PICKUP: hour(offset)}
            for file in files
            for offset in hours
        ]
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_id}.parquet", TRIPS_SCHEMA, trips
        )
        series = catch_up(job, tmp_path / "inbox").filter(
            F.col(SOURCE_FILE) == "a_2025-01"
        )
        return sorted(row.timestamp.hour for row in series.collect())

    assert ingest_and_get_hours(0, ["a_2025-01", "b_2025-01"], [*range(8), 3, 3]) == [
        1,
        2,
        4,
        5,
        6,
    ]
    assert ingest_and_get_hours(1, ["a_2025-01"], [1, 2, 4, 5] * 2) == [1, 2, 3, 4, 5]
    assert {
        row[0] for row in read_stored_rows(tmp_path / "job" / "series" / "batch-1")
    } == {"a_2025-01"}
    assert job.result().filter(F.col(SOURCE_FILE) == "b_2025-01").count() == 5


def test_running_job_picks_up_new_files(spark, awkward, tmp_path):
    first, *rest = split_into_thirds(awkward, "trips")
    write_to_inbox(first, tmp_path / "inbox")
    job = HourlyDemandStream(spark, f"{tmp_path}/job")
    query = job.start(
        read_file_stream(spark, f"{tmp_path}/inbox", TRIPS_SCHEMA),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        spark.createDataFrame(pa.concat_tables(rest), TRIPS_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(
        job.result().toArrow(), run_sql(awkward, streams.STREAM_HOURLY_DEMAND_SQL)
    )


def test_source_file_is_derived_from_raw_monthly_file_name(spark, tmp_path):
    trips = [(ts("2024-12-31 23:30"), 1, 1.0), (hour(0), 1, 3.0)]
    schema = f"{PICKUP} timestamp_ntz, VendorID int, {PASSENGERS} double"
    write_parquet_file(tmp_path / "inbox" / "trips 2025-01.parquet", schema, trips)
    series = catch_up(DemandEtlStream(spark, f"{tmp_path}/job"), tmp_path / "inbox")
    assert collect_tuples(series) == [("trips 2025-01.parquet", 3, 1, hour(0))]


def test_batch_reads_and_compacts_only_affected_date_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dated_table, "FOLDERS_PER_DATE", 2)
    job = DistinctTripStream(spark, f"{tmp_path}/job")
    trips_dir = tmp_path / "job" / "trips"

    def ingest_hours(batch_id: int, hours: list[int]) -> None:
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            TRIPS_SCHEMA,
            [{PICKUP: hour(offset)} for offset in hours],
        )
        job.start(
            read_file_stream(spark, f"{tmp_path}/inbox", TRIPS_SCHEMA)
        ).awaitTermination()

    ingest_hours(0, [0, 24, 48])
    # Temporarily corrupt the middle day's part file so that any batch reading that partition fails.
    [middle_day_file] = trips_dir.glob("batch-0/*=2025-01-07/part-*")
    original_bytes = middle_day_file.read_bytes()
    middle_day_file.write_bytes(original_bytes[::-1])
    ingest_hours(1, [0, 1, 48])
    ingest_hours(2, [1, 2])
    middle_day_file.write_bytes(original_bytes)
    assert [row[::2] for row in collect_tuples(job.result())] == [
        (hour(offset), 1) for offset in (0, 1, 2, 24, 48)
    ]
    active_partitions = {
        (Path(file).parts[-3], Path(file).parts[-2][-2:])
        for file in job.trips.read().inputFiles()
    }
    assert active_partitions == {
        ("batch-2", "06"),
        ("batch-0", "07"),
        ("batch-0", "08"),
    }


def test_casts_mismatched_types_and_records_invalid_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = HourlyDemandStream(spark, f"{tmp_path}/job")
    write_parquet_file(
        inbox / "whole.parquet",
        f"{PICKUP} timestamp_ntz, {PASSENGERS} bigint",
        [(hour(0), 2)],
    )
    write_parquet_file(
        inbox / "text %20.parquet",
        f"{PICKUP} string, {PASSENGERS} double",
        [(str(hour(0)), 3.0)],
    )
    write_parquet_file(
        inbox / "lacking.parquet", f"{PICKUP} timestamp_ntz", [(hour(0),)]
    )
    # Simulate a corrupt download.
    (inbox / "torn.parquet").write_bytes(b"this is not a Parquet file")
    assert collect_tuples(catch_up(job, inbox, batch_bytes=1)) == [(hour(0), 5, 2)]
    assert collect_tuples(job.files.read().drop("path")) == [
        ("lacking.parquet", None, "column passenger_count is missing"),
        ("text %20.parquet", 1, None),
        ("torn.parquet", None, "it is not a Parquet file"),
        ("whole.parquet", 1, None),
    ]


def test_raw_files_are_assigned_row_seq_in_arrival_order(spark, tmp_path):
    for counts in ([None, 2.0, None], [None, 5.0]):
        write_to_inbox(
            pa.table({PASSENGERS: counts, SOURCE_FILE: ["a"] * len(counts)}),
            tmp_path / "inbox",
        )
        filled_df = catch_up(
            ForwardFillStream(spark, f"{tmp_path}/job"), tmp_path / "inbox"
        )
    assert [row[::2] for row in collect_tuples(filled_df)] == list(
        enumerate([None, 2.0, 2.0, 2.0, 5.0])
    )
    write_parquet_file(
        tmp_path / "inbox" / "unnumbered.parquet", TRIPS_SCHEMA, [{PASSENGERS: 1.0}]
    )
    with pytest.raises(PySparkException, match="null row_seq"):
        catch_up(ForwardFillStream(spark, f"{tmp_path}/job"), tmp_path / "inbox")


def test_job_accepts_row_stream(spark, awkward, tmp_path):
    for chunk in split_into_thirds(awkward, "trips"):
        write_to_inbox(chunk, tmp_path / "inbox")
    stream_df = (
        spark.readStream.schema(TRIPS_SCHEMA)
        .option("maxFilesPerTrigger", 2)
        .parquet(f"{tmp_path}/inbox")
    )
    result = HourlyDemandStream(spark, f"{tmp_path}/job").catch_up(stream_df)
    assert_same_table(
        result.toArrow(), run_sql(awkward, streams.STREAM_HOURLY_DEMAND_SQL)
    )
