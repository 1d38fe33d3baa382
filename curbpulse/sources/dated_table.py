"""An append-only Parquet table partitioned by date, so each batch reads only the dates it needs.

A batch writes one directory per date. Once a date has too many directories, the next batch that appends to it
compacts them, and the old directories are never read again and can be expired. A small manifest table tracks
the directories for each date. It is written last, so each batch is committed exactly once.
"""

import itertools
import math
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbpulse.functions.clock import to_calendar_date
from curbpulse.settings import group_limit
from curbpulse.sources.batch_table import BatchTable, upsert_by
from curbpulse.sources.folders import literally, glob_entries
from curbpulse.sources.tables import create_small_table

FOLDERS_PER_DATE = 8

_DATE = "filed_under"
_UNDATED = "undated"


class DatePartitionStats(NamedTuple):
    """Row counts for a date and its busiest minute. The latter is an upper bound on duplicates of any one row."""

    rows: int
    busiest_minute: int


class DatePartitionedTable:
    """A table at ``path``, partitioned by the date of column ``time``. Dates are few enough to list on the driver."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time = time
        self.contents = BatchTable(
            spark, f"{path}/contents", f"{_DATE} string, batch bigint", upsert_by(_DATE)
        )

    def dates_of(self, df: DataFrame) -> dict[str, DatePartitionStats]:
        """Return row count statistics for each date partition in ``df``."""
        minute_counts = df.groupBy(
            to_calendar_date(self.time).alias(self.time),
            F.hour(self.time),
            F.minute(self.time),
        ).count()
        stats_df = minute_counts.groupBy(self._date()).agg(
            F.sum("count"), F.max("count")
        )
        return {date: DatePartitionStats(*stats) for date, *stats in stats_df.collect()}

    def merge_bursts(
        self, df: DataFrame, date_stats: Mapping[str, DatePartitionStats]
    ) -> DataFrame:
        """Pre-deduplicate skewed dates where one row's duplicates could overload a :meth:`deal_distinct` task."""
        rows_per_task = self._task_rows(date_stats)
        skewed_dates = [
            date
            for date, stats in date_stats.items()
            if stats.busiest_minute > rows_per_task
        ]
        is_skewed = self._date().isin(skewed_dates)
        return (
            df.filter(~is_skewed).union(df.filter(is_skewed).distinct())
            if skewed_dates
            else df
        )

    def deal_distinct(
        self, df: DataFrame, date_stats: Mapping[str, DatePartitionStats]
    ) -> DataFrame:
        """Repartition rows for writing and deduplicate them. ``date_stats`` only affects load balancing.

        Small dates share a task, and large dates are split by a hash of the full row. Duplicates are therefore
        always colocated, so deduplication reuses the shuffle and sort needed for the write.
        """
        rows_per_task = self._task_rows(date_stats)
        row_counts = {date: date_stats[date].rows for date in sorted(date_stats)}
        *offsets, total_rows = itertools.accumulate(row_counts.values(), initial=0)
        task_ranges = [
            (date, offset // rows_per_task, math.ceil(row_counts[date] / rows_per_task))
            for date, offset in zip(row_counts, offsets)
        ]
        partition_id = F.coalesce(
            F.col("_first_task") + F.pmod(F.hash(*df.columns), F.col("_tasks")),
            F.lit(0),
        )
        other_columns = df.drop(self.time).columns
        dedup_window = Window.partitionBy(
            _DATE, self.time, *other_columns, "_task"
        ).orderBy(self.time)
        return (
            df.select("*", self._date())
            .join(
                create_small_table(
                    self.spark,
                    task_ranges,
                    f"{_DATE} string, _first_task int, _tasks int",
                ),
                _DATE,
                "left",
            )
            .select(*df.columns, _DATE, partition_id.alias("_task"))
            .repartitionById(total_rows // rows_per_task + 1, "_task")
            .withColumn("_copy", F.row_number().over(dedup_window))
            .filter(F.col("_copy") == 1)
            .drop("_task", "_copy")
        )

    def read(
        self, dates: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given dates (all by default), optionally as they were prior to batch ID ``before``."""
        return self._rows(
            {
                date: batch_ids
                for date, batch_ids in self._batches(before).items()
                if dates is None or date in dates
            }
        )

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        dates: Collection[str],
        is_dealt: bool = False,
    ) -> None:
        """Idempotently write a batch, compacting any of ``dates`` that have too many directories.

        Set ``is_dealt`` if ``df`` was already repartitioned by :meth:`deal_distinct`, to avoid another shuffle.
        """
        previous_batches = self._batches(batch_id)
        batch_dir = f"{self.path}/batch-{batch_id}"
        batches_to_compact = {
            date: batch_ids
            for date, batch_ids in previous_batches.items()
            if date in dates and len(batch_ids) >= FOLDERS_PER_DATE
        }
        column_names = StructType.fromDDL(self.schema).names
        compacted_df = self._rows(batches_to_compact)
        if is_dealt:
            partitioned_df = df.select(*column_names, _DATE).union(
                self._rebalanced(compacted_df)
            )
        else:
            partitioned_df = self._rebalanced(
                df.select(column_names).union(compacted_df)
            )
        sorted_df = partitioned_df.sortWithinPartitions(_DATE, self.time)
        sorted_df.write.partitionBy(_DATE).option(
            "partitionOverwriteMode", "static"
        ).parquet(batch_dir, mode="overwrite")
        written_dates = [
            entry.name.partition("=")[2]
            for entry in glob_entries(self.spark, f"{literally(batch_dir)}/{_DATE}=*")
        ]
        retained_batches = {
            date: batch_ids
            for date, batch_ids in previous_batches.items()
            if date not in batches_to_compact
        }
        manifest_rows = [
            (date, batch)
            for date in written_dates
            for batch in [*retained_batches.get(date, ()), batch_id]
        ]
        self.contents.write(
            batch_id,
            create_small_table(
                self.spark, manifest_rows, self.contents.schema
            ).coalesce(1),
        )

    def _date(self) -> Column:
        return F.coalesce(
            to_calendar_date(self.time).cast("string"), F.lit(_UNDATED)
        ).alias(_DATE)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # The rebalance hint splits dates that are too large for one task and coalesces small ones.
        return df.select("*", self._date()).hint("rebalance", _DATE)

    def _task_rows(self, date_stats: Mapping[str, DatePartitionStats]) -> int:
        return group_limit(self.spark, sum(stats.rows for stats in date_stats.values()))

    def _batches(self, before: int | None) -> dict[str, list[int]]:
        batches_by_date: dict[str, list[int]] = {}
        for date, batch_id in self.contents.read(before).collect():
            batches_by_date.setdefault(date, []).append(batch_id)
        return batches_by_date

    def _rows(self, batches_by_date: dict[str, list[int]]) -> DataFrame:
        paths = [
            f"{self.path}/batch-{batch_id}/{_DATE}={date}"
            for date, batch_ids in batches_by_date.items()
            for batch_id in batch_ids
        ]
        if not paths:
            return create_small_table(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(literally, paths))
        )
