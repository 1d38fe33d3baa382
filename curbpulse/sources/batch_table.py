"""A Parquet table with exactly-once updates keyed by batch ID.

Plain Parquet has no atomic updates, so each batch writes to its own directory, which is overwritten on retry
and only becomes visible once marked complete. Readers combine these directories. Tables with a merge function
periodically write a full snapshot to limit the number of directories per read. Directories older than the
last two snapshots are never read again and can be expired.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbpulse.sources.folders import list_folder_numbers, literally, mark_complete
from curbpulse.sources.tables import create_small_table

BATCH_ID = "batch_id"
SNAPSHOT_EVERY = 16

MergeFunction = Callable[[DataFrame], DataFrame]


def upsert_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps, for each key, only the rows from the latest batch that wrote it."""

    def merge(df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH_ID)))
        return df.withColumn("_age", batch_rank).filter(F.col("_age") == 1).drop("_age")

    return merge


class BatchTable:
    """A table at ``path``. ``merge`` reduces multiple batches to the current rows; without it, batches are appended."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self.fields = StructType.fromDDL(schema)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return its stored rows. Rows within the batch must already be merged."""
        batch_dir = f"{self.path}/batch-{batch_id}"
        self._save(df, batch_dir, batch_id)
        if self.merge is not None and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            snapshot_df = self._merged(
                [*self._live_folders(before=batch_id), batch_dir]
            )
            self._save(snapshot_df, f"{self.path}/snapshot-{batch_id}", batch_id)
        return self._merged([batch_dir])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to batch ID ``before``."""
        return self._merged(self._live_folders(before))

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max(self._complete("batch"), default=-1) + 1

    def _save(self, df: DataFrame, output_dir: str, batch_id: int) -> None:
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self.fields
        ]
        df.select(
            *typed_columns, F.lit(batch_id).cast("bigint").alias(BATCH_ID)
        ).write.parquet(output_dir, mode="overwrite")
        mark_complete(self.spark, output_dir)

    def _complete(self, prefix: str, before: int | None = None) -> list[int]:
        return [
            batch_id
            for batch_id in list_folder_numbers(self.spark, self.path, prefix)
            if before is None or batch_id < before
        ]

    def _live_folders(self, before: int | None) -> list[str]:
        snapshot_id = max(self._complete("snapshot", before), default=-1)
        batch_dirs = [
            f"{self.path}/batch-{batch_id}"
            for batch_id in self._complete("batch", before)
            if batch_id > snapshot_id
        ]
        return (
            batch_dirs
            if snapshot_id < 0
            else [f"{self.path}/snapshot-{snapshot_id}", *batch_dirs]
        )

    def _merged(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_table(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, {BATCH_ID} bigint").parquet(
            *map(literally, paths)
        )
        if self.merge is not None and len(paths) > 1:
            df = self.merge(df)
        return df.select(self.fields.names)
