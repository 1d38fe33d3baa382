"""Stateful streaming jobs that compare each trip with preceding trips. Batches must arrive in ``row_seq`` order."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import minutes_between
from curbpulse.functions.values import nan_to_null
from curbpulse.operators.running import (
    RunningAggregate,
    greatest_seen,
    last_seen,
    with_running_aggregates,
)
from curbpulse.schema import PASSENGERS, PICKUP, PICKUP_ZONE, ROW_SEQ, SOURCE_FILE
from curbpulse.sources.batch_table import upsert_by
from curbpulse.streaming.job import StreamJob

PRECEDING_AGGREGATE = "_earlier"


class RunningAggregateStream(StreamJob):
    """Base class for jobs that compute a running aggregate of ``value`` over the preceding rows of each ``key``.

    ``applyInPandasWithState`` would send all rows for a key through one task. Instead, state is stored as one row
    per key and unioned with the batch as that key's first row, so the aggregation can be distributed across tasks.
    """

    key: str
    value: str
    fold: Callable[[str], RunningAggregate]
    state_schema: str
    output_schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.state = self.table("state", self.state_schema, upsert_by(self.key))
        self.emitted = self.table("emitted", self.output_schema)

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Select the ``row_seq``, key and value of the rows to aggregate."""

    @abstractmethod
    def emit(self, df: DataFrame) -> DataFrame:
        """Build the output for a batch whose ``_earlier`` column holds the aggregate over preceding rows."""

    def next_row_seq(self, batch_id: int) -> int:
        return (
            self.state.read(before=batch_id)
            .agg(F.coalesce(F.max(ROW_SEQ) + 1, F.lit(0)))
            .first()[0]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.state.read(before=batch_id)
        validated_row_seq = F.coalesce(
            ROW_SEQ,
            F.raise_error(
                F.lit(f"A trip has a null {ROW_SEQ}, so its order is unknown.")
            ),
        )
        new_df = self.prepare(batch_df).withColumns(
            {ROW_SEQ: validated_row_seq, "_is_new": F.lit(True)}
        )
        combined_df = new_df.unionByName(state_df.withColumn("_is_new", F.lit(False)))
        aggregate = self.fold(self.value)
        updated_state_df = combined_df.groupBy(self.key).agg(
            F.max(ROW_SEQ).alias(ROW_SEQ),
            aggregate.summary(aggregate.value, [ROW_SEQ]).alias(self.value),
        )

        def write_output() -> None:
            aggregated_df = with_running_aggregates(
                combined_df, [self.key], [ROW_SEQ], **{PRECEDING_AGGREGATE: aggregate}
            )
            self.emitted.write(batch_id, self.emit(aggregated_df.where("_is_new")))

        run_concurrently(
            self.spark,
            write_output,
            lambda: self.state.write(batch_id, updated_state_df),
        )

    def result(self) -> DataFrame:
        return self.emitted.read()


class ForwardFillStream(RunningAggregateStream):
    """Emit every trip, forward-filling missing passenger counts within each source file."""

    key, value, fold = SOURCE_FILE, PASSENGERS, staticmethod(last_seen)
    needed = (PASSENGERS,)
    state_schema = f"{ROW_SEQ} bigint, {SOURCE_FILE} string, {PASSENGERS} double"
    output_schema = f"{state_schema}, was_filled boolean"

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            ROW_SEQ, SOURCE_FILE, nan_to_null(PASSENGERS).alias(PASSENGERS)
        )

    def emit(self, df: DataFrame) -> DataFrame:
        was_filled = F.isnull(PASSENGERS) & F.isnotnull(PRECEDING_AGGREGATE)
        return df.withColumns(
            {
                PASSENGERS: F.coalesce(PASSENGERS, PRECEDING_AGGREGATE),
                "was_filled": was_filled,
            }
        )


class LateTripStream(RunningAggregateStream):
    """Emit trips whose pickup time is more than ``grace_minutes`` behind the latest seen so far in their zone."""

    key, value, fold = PICKUP_ZONE, PICKUP, staticmethod(greatest_seen)
    needed = (PICKUP, PICKUP_ZONE)
    state_schema = f"{ROW_SEQ} bigint, {PICKUP_ZONE} bigint, {PICKUP} timestamp_ntz"
    output_schema = f"{state_schema}, newest_pickup timestamp_ntz, minutes_late double"

    def __init__(self, spark: SparkSession, folder: str, grace_minutes: float = 60):
        super().__init__(spark, folder)
        self.grace_minutes = grace_minutes

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(ROW_SEQ, PICKUP_ZONE, PICKUP).dropna(subset=[PICKUP])

    def emit(self, df: DataFrame) -> DataFrame:
        lateness_df = df.withColumns(
            {
                "newest_pickup": F.col(PRECEDING_AGGREGATE),
                "minutes_late": minutes_between(PICKUP, PRECEDING_AGGREGATE),
            }
        )
        return lateness_df.where(F.col("minutes_late") > self.grace_minutes)
