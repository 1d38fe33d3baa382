"""Read schemas and row counts from Parquet footers.

Large sets of files are read on the executors, if PyArrow can access their storage. The rest are read on the driver
through Spark's Hadoop file systems. An error from those fails the job, since it does not imply a corrupt file.
"""

import contextlib
import functools
import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from curbpulse.concurrency import run_concurrently
from curbpulse.sources.folders import resolve_hadoop_path

FILES_PER_TASK = 250

_MAGIC = b"PAR1"
_UNSIGNED = {8: "smallint", 16: "int", 32: "bigint", 64: "decimal(20,0)"}
_TIME_UNITS = {"s": "millis", "ms": "millis", "us": "micros", "ns": "nanos"}


class StoredColumn(NamedTuple):
    """A Parquet column's name, the Spark type used to scan it, and its type category.

    ``kind`` is ``number``, ``text``, ``null`` or ``other``, or for a timestamp ``millis``, ``micros``, ``nanos``
    or ``utc``.
    """

    name: str
    scan_type: str
    kind: str


class Footer(NamedTuple):
    """A file's row count and columns, or an error message in ``fault`` if its footer cannot be parsed."""

    n_rows: int | None
    columns: tuple[StoredColumn, ...]
    fault: str | None = None


def _to_stored_column(field: pa.Field, is_int96: bool) -> StoredColumn:
    dtype = field.type.value_type if pa.types.is_dictionary(field.type) else field.type
    if pa.types.is_timestamp(dtype):
        if dtype.unit == "ns" and not is_int96:
            return StoredColumn(field.name, "bigint", "nanos")
        return StoredColumn(
            field.name,
            "timestamp_ntz",
            "utc" if dtype.tz or is_int96 else _TIME_UNITS[dtype.unit],
        )
    if pa.types.is_unsigned_integer(dtype):
        return StoredColumn(field.name, _UNSIGNED[dtype.bit_width], "number")
    try:
        scan_type = from_arrow_type(dtype, prefer_timestamp_ntz=True).simpleString()
    except PySparkTypeError:
        return StoredColumn(field.name, "void", "other")
    is_numeric = (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_decimal(dtype)
    )
    kind = (
        "number"
        if is_numeric
        else {"string": "text", "void": "null"}.get(scan_type, "other")
    )
    return StoredColumn(field.name, scan_type, kind)


def _parse_footer(size: int, read_at: Callable[[int, int], bytes]) -> Footer:
    """Parse the footer of a file of ``size`` bytes, using ``read_at(n_bytes, offset)`` to read byte ranges."""
    trailer = read_at(8, size - 8) if size >= 12 else b""
    footer_length = int.from_bytes(trailer[:4], "little") + 8
    if trailer[4:] != _MAGIC or footer_length > size:
        return Footer(None, (), "it is not a Parquet file")
    footer_bytes = read_at(footer_length, size - footer_length)
    try:
        metadata = pq.read_metadata(pa.BufferReader(_MAGIC + footer_bytes))
        int96_cols = {
            column.path for column in metadata.schema if column.physical_type == "INT96"
        }
        fields = metadata.schema.to_arrow_schema()
    except (OSError, pa.ArrowException) as error:
        return Footer(None, (), f"its footer is damaged: {str(error).strip()}")
    return Footer(
        metadata.num_rows,
        tuple(_to_stored_column(field, field.name in int96_cols) for field in fields),
    )


def _read_here(spark: SparkSession, uri: str) -> Footer:
    file_system, path = resolve_hadoop_path(spark, unquote(uri))
    with contextlib.closing(file_system.open(path)) as stream:

        def read_at(n_bytes: int, offset: int) -> bytes:
            stream.seek(offset)
            return bytes(stream.readNBytes(n_bytes))

        return _parse_footer(file_system.getFileStatus(path).getLen(), read_at)


def _read_on_executor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct schema with its files' row counts, skipping files the executor cannot access."""
    files_by_schema: dict[tuple, dict[str, int | None]] = {}
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        with contextlib.suppress(OSError, pa.ArrowException):
            file_system, path = FileSystem.from_uri(
                quote(uri.replace("s3a://", "s3://", 1), safe=":/@%")
            )
            with file_system.open_input_file(path) as file:
                n_rows, *schema_key = _parse_footer(file.size(), file.read_at)
            files_by_schema.setdefault(tuple(schema_key), {})[uri] = n_rows
    yield pa.record_batch(
        {
            "layout": pa.array(
                [json.dumps(item) for item in files_by_schema.items()], pa.string()
            )
        }
    )


def read_footers(spark: SparkSession, uris: Sequence[str]) -> dict[str, Footer]:
    """Return the footer of every file, keyed by its URI as listed by Spark."""
    footers = {}
    if n_tasks := len(uris) // FILES_PER_TASK:
        uris_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(n_tasks)
        for (group_json,) in uris_df.mapInArrow(
            _read_on_executor, "layout string"
        ).collect():
            (columns, error), row_counts = json.loads(group_json)
            columns = tuple(StoredColumn(*column) for column in columns)
            footers |= {
                uri: Footer(n_rows, columns, error)
                for uri, n_rows in row_counts.items()
            }
    remaining = [uri for uri in uris if uri not in footers]
    return footers | dict(
        zip(
            remaining,
            run_concurrently(
                spark, *(functools.partial(_read_here, spark, uri) for uri in remaining)
            ),
        )
    )
