"""Tests for the tables that the validation, landing, exploration and zone jobs write alongside their results."""

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from curbpulse.plans.explore import run_explore
from curbpulse.plans.intake import run_landing, run_validation
from curbpulse.plans.zone_demand import run_zone_demand
from curbpulse.schema import DROPOFF, PASSENGERS, PICKUP, TAXI_DEMAND, VENDOR
from curbpulse.sources.tables import SchemaValidationError, read_table, table_path
from tests.support import read_stored_rows, write_parquet_file


def test_validation_accepts_or_quarantines_every_trip(spark, awkward, tmp_path):
    trips_df = read_table(spark, awkward, "trips")
    run_validation(
        spark,
        table_path(awkward, "trips"),
        read_table(spark, awkward, "zones"),
        str(tmp_path),
    )
    accepted, quarantined = (
        pd.read_parquet(path)
        for path in sorted(tmp_path.glob("trips.parquet/status=*"))
    )
    assert (
        list(accepted.columns)
        == list(quarantined.columns)
        == [*trips_df.columns, "verdict"]
    )
    assert set(accepted.verdict) == {"ok"}
    assert len(set(quarantined.verdict) - {"ok"}) == quarantined.verdict.nunique() == 6
    assert len(accepted) + len(quarantined) == trips_df.count()
    assert (
        pd.read_parquet(tmp_path / "verdicts.parquet").n_rows.sum() == trips_df.count()
    )


def test_validation_uses_concurrent_writers_to_avoid_sort(
    spark, small, tmp_path, monkeypatch
):
    original_save = DataFrameWriter.save
    writer_limits = []

    def spy_save(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    run_validation(
        spark,
        table_path(small, "trips"),
        read_table(spark, small, "zones"),
        str(tmp_path),
    )
    trips_limit, restored_limit = writer_limits
    assert trips_limit > len(list(tmp_path.glob("trips.parquet/status=*"))) == 2
    assert restored_limit == 0


def test_validation_raises_on_schema_mismatch(spark, awkward, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet",
        f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, {PASSENGERS} string",
        [],
    )
    with pytest.raises(
        SchemaValidationError,
        match="passenger_count is string, not double; column pulocationid is missing",
    ):
        run_validation(
            spark,
            f"{tmp_path}/a.parquet",
            read_table(spark, awkward, "zones"),
            f"{tmp_path}/out",
        )


def test_landing_month_partitions_are_sorted_by_time_after_rerun(
    spark, awkward, small, tmp_path, both_routes
):
    run_landing(spark, table_path(small, "trips"), str(tmp_path))
    landed_df = run_landing(spark, table_path(awkward, "trips"), str(tmp_path))
    partitions = {
        path.name: read_stored_rows(path)
        for path in tmp_path.glob("trips.parquet/pickup_month=*")
    }
    assert len(partitions) == landed_df.select("pickup_month").distinct().count()
    assert (
        sum(map(len, partitions.values()))
        == read_table(spark, awkward, "trips").count()
    )
    for rows in partitions.values():
        assert [row[-1] for row in rows] == list(range(len(rows)))


def test_exploration_writes_output_tables(spark, small, tmp_path):
    n_files = run_explore(spark, table_path(small, "trips"), str(tmp_path)).count()
    trips = pd.read_parquet(table_path(small, "trips"))
    tables = {path.stem: pd.read_parquet(path) for path in tmp_path.iterdir()}
    assert [len(tables[name]) for name in ("columns", "statistics", "trips")] == [
        20 * n_files,
        19 * n_files,
        len(trips),
    ]
    assert tables["hourly"].taxi_demand.sum() == len(
        trips.dropna(subset=[PICKUP, VENDOR])
    )
    assert {"trip_duration_min", "week_of_year"} <= set(tables["trips"].columns)


def test_zone_demand_and_dropped_counts_reconcile_with_input(spark, awkward, tmp_path):
    demand_df = run_zone_demand(
        spark,
        table_path(awkward, "trips"),
        read_table(spark, awkward, "zones"),
        str(tmp_path),
    )
    dropped_counts = dict(read_stored_rows(tmp_path / "dropped.parquet"))
    assert set(dropped_counts) == {"no_pickup", "before_cutoff", "unknown_zone"}
    valid_count = demand_df.agg(F.sum(TAXI_DEMAND)).first()[0]
    assert (
        valid_count + sum(dropped_counts.values())
        == read_table(spark, awkward, "trips").count()
    )
