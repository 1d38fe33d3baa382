"""The main ETL jobs: ingest raw trips, then clean the hourly series."""

from pyspark.sql import DataFrame, SparkSession

from curbpulse.operators.columns import after
from curbpulse.operators.demand import hourly_totals, fill_gaps_and_trim_edges
from curbpulse.operators.zones import BOROUGH, sum_measures, with_borough
from curbpulse.plans.clean import clean_hours
from curbpulse.plans.ingest import ingest
from curbpulse.reporting import step
from curbpulse.schema import PASSENGERS, PICKUP, PICKUP_ZONE
from curbpulse.settings import HISTORY_CUTOFF
from curbpulse.sources.sinks import write_parquet
from curbpulse.sources.trips import Source, TripFiles
from curbpulse.workspace import materialize


@step("demand ETL")
def run_etl(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Build one clean hourly series per monthly trip file.

    If ``source`` is None, the configured source is used. Raw trips only go through a column-pruned scan and a
    partial aggregation; all later stages operate on hourly totals.
    """
    hourly, file_stats = ingest(spark, source, output)
    return clean_hours(hourly, output, file_stats)


@step("borough ETL")
def run_borough_etl(
    spark: SparkSession,
    source: Source,
    zones: DataFrame,
    output: str,
    cutoff: str = HISTORY_CUTOFF,
) -> DataFrame:
    """Build one clean hourly series per pickup borough across all files, plus one for trips with no borough."""

    def aggregate_by_borough(trips: DataFrame) -> DataFrame:
        zone_totals = hourly_totals(after(trips, cutoff), [PICKUP_ZONE])
        return materialize(
            sum_measures(with_borough(zone_totals, zones), [BOROUGH, PICKUP])
        )

    files = TripFiles(spark, source, (PICKUP, PASSENGERS, PICKUP_ZONE))
    hourly = write_parquet(
        fill_gaps_and_trim_edges(files.process(aggregate_by_borough), [BOROUGH]),
        f"{output}/hourly.parquet",
    )
    files.report(output)
    return clean_hours(hourly, output, [BOROUGH])
