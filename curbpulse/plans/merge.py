"""Incrementally update a persisted hourly demand table as trip files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.functions.clock import hour_start, timestamp_ntz_literal
from curbpulse.operators.demand import demand_aggregates
from curbpulse.operators.grid import fill_gaps
from curbpulse.reporting import log_rows, step
from curbpulse.schema import (
    HOURLY_SCHEMA,
    MEASURES,
    PASSENGERS,
    PICKUP,
    SOURCE_FILE,
    TAXI_DEMAND,
)
from curbpulse.settings import HISTORY_CUTOFF
from curbpulse.sources.batch_table import BatchTable, upsert_by
from curbpulse.sources.trips import Source, TripFiles

TOTAL_COLUMNS = (*MEASURES, "n_files")


class DemandStore:
    """Hourly demand aggregated across all loaded files, stored under ``path``.

    Per-file hourly aggregates are stored alongside the totals, so a load never rereads earlier files' trips,
    and reloading a file replaces its previous contribution. A load is committed only once it is recorded in
    the file manifest, which is written last; the next load overwrites any partial output from an interrupted
    one. Loads must not run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff: str = HISTORY_CUTOFF):
        self.cutoff = cutoff
        file_upsert = upsert_by(SOURCE_FILE)
        self._shares = BatchTable(
            spark,
            f"{path}/shares",
            f"{SOURCE_FILE} string, {HOURLY_SCHEMA}",
            file_upsert,
        )
        self._totals = BatchTable(
            spark,
            f"{path}/totals",
            f"{HOURLY_SCHEMA}, n_files bigint",
            upsert_by(PICKUP),
        )
        self._files = BatchTable(
            spark,
            f"{path}/files",
            f"{SOURCE_FILE} string, n_trips bigint, load int",
            file_upsert,
        )

    @step("merge")
    def load(self, trips: DataFrame) -> None:
        """Merge complete trip files into the table."""
        batch_id = self._files.next_batch_id()
        # Group excluded trips under a null hour so every file produces a row to replace its previous aggregates.
        hour = F.when(
            F.col(PICKUP) > timestamp_ntz_literal(self.cutoff), hour_start(PICKUP)
        ).alias(PICKUP)
        incoming = self._shares.write(
            batch_id, trips.groupBy(SOURCE_FILE, hour).agg(*demand_aggregates())
        )
        files = incoming.groupBy(SOURCE_FILE).agg(
            F.sum(TAXI_DEMAND).alias("n_trips"), F.lit(batch_id).alias("load")
        )

        replaced = self._shares.read(before=batch_id).join(
            files, SOURCE_FILE, "left_semi"
        )
        deltas = (
            _signed_deltas(incoming, 1)
            .unionByName(_signed_deltas(replaced, -1))
            .dropna(subset=[PICKUP])
        )
        affected = self._totals.read(before=batch_id).join(deltas, PICKUP, "left_semi")
        updated = (
            affected.unionByName(deltas)
            .groupBy(PICKUP)
            .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
        )
        self._totals.write(batch_id, updated)
        log_rows("loaded", self._files.write(batch_id, files))

    def loaded_files(self) -> DataFrame:
        """Return each loaded file with its trip count and the batch ID of its latest load."""
        return self._files.read()

    def hourly(self) -> DataFrame:
        """Return gap-filled hourly totals with the number of files contributing trips to each hour."""
        totals = self._totals.read(before=self._files.next_batch_id())
        return fill_gaps(totals.filter(F.col("n_files") > 0), zeros=TOTAL_COLUMNS)


def _signed_deltas(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        PICKUP,
        *((sign * F.col(name)).alias(name) for name in MEASURES),
        F.lit(sign).alias("n_files"),
    )


def run_merge(
    spark: SparkSession, source: Source, output: str, cutoff: str = HISTORY_CUTOFF
) -> DataFrame:
    """Merge new or re-delivered trip files into the stored hourly demand table."""
    store = DemandStore(spark, output, cutoff)
    files = TripFiles(spark, source, (PICKUP, PASSENGERS))
    files.process(store.load)
    files.report(output)
    return store.hourly()
