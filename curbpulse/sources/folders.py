"""File discovery through the Hadoop file systems that Spark uses."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FileEntry(NamedTuple):
    """A file or folder."""

    path: str
    name: str
    is_folder: bool


def literally(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders that match a glob pattern, sorted by path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = [
        (status.getPath(), status.isDirectory())
        for status in file_system.globStatus(hadoop_path) or []
    ]
    return sorted(
        FileEntry(path.toString(), path.getName(), is_folder)
        for path, is_folder in matches
    )


def files_under(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Recursively list the percent-encoded URIs of all non-hidden files. Spark lists many paths in parallel."""
    if not paths:
        return []
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([literally(path) for path in paths]).inputFiles()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker to record that the folder has been fully written."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.createNewFile(marker)


def list_folder_numbers(
    spark: SparkSession, parent: str, prefix: str, complete_only: bool = True
) -> list[int]:
    """Return the numbers of the ``<prefix>-<number>`` folders in ``parent``, in ascending order."""
    marker = f"/{SUCCESS_MARKER}" if complete_only else ""
    entries = glob_entries(spark, f"{literally(parent)}/{prefix}-[0-9]*{marker}")
    return sorted(
        int(entry.path.removesuffix(marker).rsplit("-", 1)[1]) for entry in entries
    )
