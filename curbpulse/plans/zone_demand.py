"""Hourly demand by zone, the base table for hotspot analysis and location models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import hour_start, timestamp_ntz_literal
from curbpulse.operators.demand import demand_aggregates
from curbpulse.operators.zones import zone_grid
from curbpulse.reporting import log_rows, step
from curbpulse.schema import (
    MEASURES,
    PASSENGERS,
    PICKUP,
    PICKUP_ZONE,
    TAXI_DEMAND,
    ZONE,
)
from curbpulse.settings import HISTORY_CUTOFF
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.trips import Source, TripFiles
from curbpulse.workspace import materialize


def _zone_totals(trips: DataFrame, zones: DataFrame, cutoff: str) -> DataFrame:
    """Aggregate demand by zone and hour, with an exclusion ``reason`` that is null for valid trips."""
    is_early = (F.col(PICKUP) <= timestamp_ntz_literal(cutoff)).alias("_is_early")
    counts = trips.groupBy(PICKUP_ZONE, hour_start(PICKUP).alias(PICKUP), is_early).agg(
        *demand_aggregates()
    )
    drop_reason = (
        F.when(F.isnull(PICKUP), "no_pickup")
        .when(F.col("_is_early"), "before_cutoff")
        .when(F.isnull(ZONE), "unknown_zone")
    )
    joined = counts.join(zones.select(ZONE), F.col(PICKUP_ZONE) == F.col(ZONE), "left")
    return joined.select(ZONE, PICKUP, *MEASURES, drop_reason.alias("reason"))


@step("zone demand")
def run_zone_demand(
    spark: SparkSession,
    source: Source,
    zones: DataFrame,
    output: str,
    cutoff: str = HISTORY_CUTOFF,
) -> DataFrame:
    """Write demand for every zone in ``zones`` and every hour of the history to ``zone_hourly.parquet``.

    ``dropped.parquet`` holds counts of excluded trips by reason.
    """
    files = TripFiles(spark, source, (PICKUP, PASSENGERS, PICKUP_ZONE))
    totals = files.process(
        lambda trips: materialize(_zone_totals(trips, zones, cutoff))
    )
    files.report(output)
    valid_totals = totals.filter(F.isnull("reason")).drop("reason")
    dropped_counts = (
        totals.dropna(subset=["reason"])
        .groupBy("reason")
        .agg(F.sum(TAXI_DEMAND).alias("n_trips"))
    )
    written, dropped_counts = run_concurrently(
        spark,
        lambda: write_parquet(
            zone_grid(valid_totals, zones), f"{output}/zone_hourly.parquet"
        ),
        lambda: write_parquet(dropped_counts, f"{output}/dropped.parquet"),
    )
    log_rows("dropped trips", dropped_counts)
    return written
