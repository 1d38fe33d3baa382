"""Base class and shared helpers for streaming jobs."""

import functools
from abc import ABC, abstractmethod
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curbpulse.operators.groups import null_safe_join
from curbpulse.reporting import step
from curbpulse.schema import PICKUP, ROW_SEQ, TRIPS_SCHEMA
from curbpulse.sources.batch_table import BatchTable, MergeFunction, upsert_by
from curbpulse.sources.deliveries import INVENTORY_SCHEMA, Deliveries, PartFile
from curbpulse.sources.tables import add_missing_columns
from curbpulse.streaming.arrivals import FileStream, read_file_stream


class StreamJob(ABC):
    """Base class for a streaming job that keeps its checkpoint and tables under ``folder``.

    Restarting a job on the same folder resumes from the checkpoint. Spark replays an unfinished
    micro-batch with the same batch ID, and :class:`BatchTable` writes are idempotent per batch ID.

    The ``files`` table records every input file and its row count. A file that is corrupt, or lacks a ``needed``
    column or type, is recorded with the reason and does not fail the job. A missing ``source_file`` defaults to
    the file name, and a missing ``row_seq`` is assigned in file timestamp order.
    """

    input_schema = TRIPS_SCHEMA
    needed: Sequence[str] = (PICKUP,)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.files = self.table("files", INVENTORY_SCHEMA, upsert_by("path"))

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream: FileStream | DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if omitted.

        ``stream`` is a file stream or any streaming DataFrame that matches the job's ``input_schema``.
        """
        store = self.store
        if isinstance(stream, FileStream):
            stream, store = stream.files, functools.partial(
                self._store_files, stream.schema
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with step(f"{type(self).__name__}, batch {batch_id}"):
                store(batch_df, batch_id)

        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: FileStream | DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, merge: MergeFunction | None = None
    ) -> BatchTable:
        """Return the named table under the job's folder."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def next_row_seq(self, batch_id: int) -> int:
        """Return the first ``row_seq`` to assign to a batch's trips that lack one. Most jobs ignore ``row_seq``."""
        return 0

    def _store_files(self, schema: str, files_df: DataFrame, batch_id: int) -> None:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        part_files = [
            PartFile(uri, unquote(uri)) for _, uri in sorted(files_df.collect())
        ]
        deliveries = Deliveries(self.spark, part_files, column_types, self.needed)
        first_row_seq = (
            self.next_row_seq(batch_id)
            if ROW_SEQ in column_types and deliveries.lacking(ROW_SEQ)
            else 0
        )
        deliveries.process(
            lambda df: self.store(add_missing_columns(df, column_types), batch_id),
            first_row=first_row_seq,
        )
        self.files.write(batch_id, deliveries.inventory())


def upsert_totals(
    table: BatchTable, keys: Sequence[str], batch_id: int, batch_totals_df: DataFrame
) -> DataFrame:
    """Add a batch's totals to the running totals per key and return the upserted rows."""
    if batch_id == 0:
        return table.write(batch_id, batch_totals_df)
    previous_df = table.read(before=batch_id)
    sum_columns = [name for name in previous_df.columns if name not in keys]
    joined_df = null_safe_join(
        batch_totals_df,
        previous_df.select(*keys, F.struct(*sum_columns).alias("_earlier")),
        keys,
    )
    updated_totals = {
        name: F.col(name) + F.coalesce(F.col("_earlier")[name], F.lit(0))
        for name in sum_columns
    }
    return table.write(batch_id, joined_df.withColumns(updated_totals))


def replay_in_order(
    job: StreamJob, history_df: DataFrame, input_dir: str, num_batches: int = 2
) -> DataFrame:
    """Backfill a job that requires batches in ``row_seq`` order from an unordered table.

    The table is copied to the empty directory ``input_dir`` in consecutive ``row_seq`` ranges, and the job
    processes each range in turn. It can then continue with new files that arrive in that directory.
    """
    min_seq, max_seq = history_df.agg(F.min(ROW_SEQ), F.max(ROW_SEQ)).first()
    if min_seq is None:
        return job.result()
    range_size = (max_seq - min_seq) // num_batches + 1
    for start in range(min_seq, max_seq + 1, range_size):
        history_df.filter(
            F.col(ROW_SEQ).between(start, min(start + range_size - 1, max_seq))
        ).write.parquet(input_dir, mode="append")
        job.catch_up(
            read_file_stream(
                job.spark, input_dir, history_df.schema.toDDL(), batch_bytes=None
            )
        )
    return job.result()
