"""Streaming deduplication and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import hour_start
from curbpulse.functions.parsing import try_parse_timestamp
from curbpulse.functions.values import any_of
from curbpulse.operators.columns import unpivot_measures
from curbpulse.operators.demand import demand_aggregates
from curbpulse.operators.duplicates import normalize_floats
from curbpulse.operators.groups import null_safe_join
from curbpulse.operators.outliers import is_outlier, baseline_fences
from curbpulse.schema import (
    LINE_SEQ,
    LINES_SCHEMA,
    MEASURES,
    MEASURES_SCHEMA,
    PICKUP,
    SERIES,
    SERIES_SCHEMA,
    TIMESTAMP,
    TRIP_FIELDS,
    TRIP_FIELDS_SCHEMA,
)
from curbpulse.sources.dated_table import DatePartitionedTable
from curbpulse.sources.folders import literally
from curbpulse.sources.sinks import write_parquet
from curbpulse.streaming.job import StreamJob
from curbpulse.workspace import materialize

FINGERPRINT = "fingerprint"


class DistinctTripStream(StreamJob):
    """Deduplicate trips, however far apart the duplicates arrive, and compute their hourly demand.

    ``dropDuplicates`` would keep every trip ever seen in the state store, so each batch is anti-joined against the
    stored table instead. Duplicates share a pickup date, so a batch reads only its own date partitions. Within
    those, only trips with a matching fingerprint are compared on all columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = DatePartitionedTable(
            spark,
            f"{folder}/trips",
            f"{TRIP_FIELDS_SCHEMA}, {FINGERPRINT} bigint",
            PICKUP,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        trips = normalize_floats(batch.select(*TRIP_FIELDS), TRIP_FIELDS)
        fingerprint = F.xxhash64(*TRIP_FIELDS)
        trips = trips.withColumn(FINGERPRINT, fingerprint)
        dates = self.trips.dates_of(trips)
        new_trips = self.trips.merge_bursts(trips, dates)
        if batch_id > 0:
            existing_trips = self.trips.read(dates, before=batch_id)
            candidates = existing_trips.join(
                trips.select(FINGERPRINT).distinct(), FINGERPRINT, "left_semi"
            )
            new_trips = null_safe_join(
                new_trips,
                materialize(candidates),
                [FINGERPRINT, *TRIP_FIELDS],
                "left_anti",
            )
        # Hashes do not compress, so recomputing the fingerprint is cheaper than shuffling it.
        new_trips = self.trips.deal_distinct(
            new_trips.drop(FINGERPRINT), dates
        ).withColumn(FINGERPRINT, fingerprint)
        self.trips.append(batch_id, new_trips, dates, is_dealt=True)

    def result(self) -> DataFrame:
        return (
            self.trips.read()
            .groupBy(hour_start(PICKUP).alias(PICKUP))
            .agg(*demand_aggregates())
        )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(SERIES, TIMESTAMP).agg(
        F.min(LINE_SEQ).alias(LINE_SEQ),
        *(F.min_by(name, LINE_SEQ).alias(name) for name in MEASURES),
        F.sum("n_lines").alias("n_lines"),
    )


class HourlyLineStream(StreamJob):
    """Keep the valid line with the lowest ``line_seq`` per series and timestamp, regardless of arrival order.

    Lines with an unparseable timestamp or a null measure are written to the ``quarantine`` table.
    """

    input_schema = LINES_SCHEMA
    needed = (LINE_SEQ, SERIES, PICKUP, *MEASURES)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = self.table("quarantine", LINES_SCHEMA)
        self.hours = self.table(
            "hours",
            f"{SERIES} bigint, {TIMESTAMP} timestamp_ntz, {LINE_SEQ} bigint, {MEASURES_SCHEMA}, n_lines bigint",
            _deduplicate_lines,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumns(
            {TIMESTAMP: try_parse_timestamp(PICKUP), "n_lines": F.lit(1)}
        )
        is_invalid = any_of(F.isnull(name) for name in (TIMESTAMP, *MEASURES))
        run_concurrently(
            self.spark,
            lambda: self.hours.write(
                batch_id, _deduplicate_lines(batch.filter(~is_invalid))
            ),
            lambda: self.quarantine.write(batch_id, batch.filter(is_invalid)),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class OutlierAlertStream(StreamJob):
    """Alert on incoming values outside the outlier fences of their series' first week. Call :meth:`calibrate` first."""

    input_schema = SERIES_SCHEMA
    needed = (SERIES, PICKUP)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fences_path = f"{folder}/fences.parquet"
        self.alerts = self.table(
            "alerts",
            f"{SERIES} bigint, {PICKUP} timestamp_ntz, measure string, demand bigint, lower double, upper double",
        )

    def calibrate(self, series: DataFrame) -> DataFrame:
        """Compute and save each series' baseline outlier fences from a static DataFrame."""
        return write_parquet(baseline_fences(series, [SERIES]), self.fences_path)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        fences = self.spark.read.parquet(literally(self.fences_path))
        with_fences = unpivot_measures(batch, [SERIES, PICKUP]).join(
            fences, [SERIES, "measure"]
        )
        self.alerts.write(
            batch_id,
            with_fences.filter(
                (F.col(PICKUP) >= F.col("watch_from")) & is_outlier("demand")
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
