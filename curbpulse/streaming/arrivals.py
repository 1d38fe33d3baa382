"""Streaming source for incoming Parquet files.

Spark's Parquet source fails on the first file whose types differ from the declared schema. To avoid this, only
the paths of new files are streamed, and each micro-batch reads its files using their own schemas.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.sources.folders import literally, glob_entries

BATCH_BYTES = 256 * 2**30
# By default Spark silently skips files modified more than a week before the newest one.
MAX_FILE_AGE = "36500d"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FileStream(NamedTuple):
    """A stream of file modification times and URIs, with the target schema for the files' rows."""

    files: DataFrame
    schema: str


def read_file_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = BATCH_BYTES
) -> FileStream:
    """Stream existing and new Parquet files from ``path``, which may be a folder or a single file.

    A backlog is processed in micro-batches of ``batch_bytes``; with None, one batch reads all available files.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    pattern = literally(path)
    if any(not entry.is_folder for entry in glob_entries(spark, pattern)):
        # The file source treats a plain path as a folder, so a single file must be given as a glob pattern.
        folder, _, name = pattern.rpartition("/")
        pattern = f"{folder or '.'}/{{{name}}}"
    return FileStream(
        reader.load(pattern).select(
            F.unix_micros("modificationTime"), "_metadata.file_path"
        ),
        schema,
    )
