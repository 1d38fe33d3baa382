"""Materialize intermediate tables in the cluster's shared checkpoint directory so they survive executor loss.

Each table is written to a uniquely named subdirectory. This module only deletes directories that it created.
"""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from curbpulse.sources.folders import literally, resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup_stack: contextvars.ContextVar[contextlib.ExitStack | None] = (
    contextvars.ContextVar("cleanup", default=None)
)


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="curbpulse-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_local_root().name
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that reads them back.

    This truncates the lineage and gives Spark accurate size statistics, so later joins broadcast
    the table only if it is actually small. The table is deleted when the enclosing :func:`temporary_tables`
    block exits, or at application exit if there is no such block.
    """
    return materialize_sequentially([rows])


def materialize_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more DataFrames with the same schema as one table, writing each before fetching the next."""
    dfs = iter(dfs)
    df = next(dfs)
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, mode="errorifexists")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if (cleanup := _cleanup_stack.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        cleanup.callback(file_system.delete, hadoop_path, True)
    for df in dfs:
        df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(literally(path))


@contextlib.contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized in the block on exit. Results used after the block must not depend on them."""
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextlib.contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize one large table and delete it on exit. Other tables materialized in the block are unaffected."""
    with contextlib.ExitStack() as cleanup:
        context = contextvars.copy_context()
        context.run(_cleanup_stack.set, cleanup)
        yield context.run(materialize, rows)


def materialize_result(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    outer_context = contextvars.copy_context()
    with temporary_tables():
        return outer_context.run(materialize, build(*args))
