"""Helpers shared by the tests."""

import csv
import functools
import inspect
import itertools
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from curbpulse.queries import catalog
from curbpulse.schema import HOURLY_SCHEMA
from curbpulse.sources.batch_table import BatchTable
from curbpulse.sources.tables import create_small_table

TABLES = (
    "trips",
    "hourly_raw",
    "hourly_series",
    "hourly_files",
    "zones",
    "weather_obs",
)
MONDAY = datetime(2025, 1, 6)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def hour(number: float) -> datetime:
    return MONDAY + timedelta(hours=number)


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``sort_cols`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def approx_row(values: tuple, tolerance: float = 1e-12) -> tuple:
    """Wrap floats in ``pytest.approx`` with relative tolerance 1e-9 and the given absolute ``tolerance``."""
    return tuple(
        pytest.approx(value, 1e-9, tolerance) if isinstance(value, float) else value
        for value in values
    )


def write_parquet_file(path: Path, schema: str, rows: list) -> None:
    """Write tuples or dicts to a single Parquet file. Missing dict keys become nulls."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def read_stored_rows(table_dir: Path) -> list[tuple]:
    """Read a table's rows in part-file order without Spark. CSV fields are returned as strings."""
    rows = []
    for part_file in sorted(table_dir.glob("part-*")):
        is_csv = part_file.suffix == ".csv"
        rows += (
            csv.DictReader(part_file.read_text().splitlines())
            if is_csv
            else pq.ParquetFile(part_file).read().to_pylist()
        )
    return [tuple(row.values()) for row in rows]


def make_hourly_series(
    spark: SparkSession, passengers: list, trips: list | None = None
) -> DataFrame:
    """Build a DataFrame of consecutive hourly counts. Trip counts default to the passenger counts."""
    return create_small_table(
        spark,
        zip(map(hour, itertools.count()), passengers, trips or passengers),
        HOURLY_SCHEMA,
    )


def _inject_write_failure(monkeypatch, table_name: str, writes_first: bool) -> None:
    original_write = BatchTable.write

    def failing_write(table: BatchTable, batch_id: int, df: DataFrame) -> DataFrame:
        if not table.path.endswith(f"/{table_name}"):
            return original_write(table, batch_id, df)
        if writes_first:
            original_write(table, batch_id, df)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(BatchTable, "write", failing_write)


fail_before_write = functools.partial(_inject_write_failure, writes_first=False)
fail_after_write = functools.partial(_inject_write_failure, writes_first=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def get_all_queries() -> dict[str, tuple]:
    """Map each catalog query name to its function and its SQL (None if undefined)."""
    return {
        name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
        for name, query in catalog().items()
    }


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with relative tolerance 1e-9 and the given absolute ``tolerance``.
    """
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(field.type):
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                tolerance,
                equal_nan=True,
            )
        elif not actual_col.equals(expected_col):
            matches &= np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)[:3]
        assert (
            matches.all()
        ), f"{field.name}: {actual.take(mismatch_indices).to_pylist()} != {expected.take(mismatch_indices).to_pylist()}"
