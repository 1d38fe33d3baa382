"""Demand totals, rankings and cleaned series from a stream of trips that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.functions.clock import HOURS_PER_DAY, to_calendar_date
from curbpulse.functions.parsing import month_in_name
from curbpulse.operators.columns import standardize_timestamp
from curbpulse.operators.demand import hourly_totals, monthly_series
from curbpulse.operators.groups import null_safe_join
from curbpulse.operators.outliers import drop_outliers
from curbpulse.operators.zones import (
    BOROUGH,
    PERIOD_END,
    ZONE_RANK,
    sum_measures,
    top_zones,
    join_zones,
    with_borough,
    explode_period_ends,
)
from curbpulse.schema import (
    HOURLY_SCHEMA,
    MEASURES_SCHEMA,
    PASSENGER_DEMAND,
    PASSENGERS,
    PICKUP,
    PICKUP_ZONE,
    SOURCE_FILE,
    TAXI_DEMAND,
    TIMESTAMP,
    ZONE,
)
from curbpulse.sources.batch_table import upsert_by
from curbpulse.streaming.job import StreamJob, upsert_totals
from curbpulse.workspace import materialize

PICKUP_DATE = "pickup_date"


class HourlyDemandStream(StreamJob):
    """Aggregate passengers and trips per hour across all files. Pickups before their file's month are dropped."""

    needed = (PICKUP, PASSENGERS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.table("totals", HOURLY_SCHEMA, upsert_by(PICKUP))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Months start on the hour, so filter after aggregating. Referencing an aggregate prevents predicate
        # pushdown, which would evaluate the filter on every trip.
        per_file = hourly_totals(batch, [SOURCE_FILE])
        valid_totals = per_file.filter(
            F.coalesce(
                F.col(PICKUP) >= month_in_name(SOURCE_FILE), F.col(TAXI_DEMAND) > 0
            )
        )
        upsert_totals(
            self.totals, [PICKUP], batch_id, sum_measures(valid_totals, [PICKUP])
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class DemandEtlStream(StreamJob):
    """Maintain a cleaned hourly series for each monthly file.

    New trips can shift a file's boundary hours and outlier fences, so its series is recomputed from its stored
    hourly totals and fully replaced. Files without new trips are not recomputed.
    """

    needed = (PICKUP, PASSENGERS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.table(
            "totals",
            f"{SOURCE_FILE} string, {HOURLY_SCHEMA}",
            upsert_by(SOURCE_FILE, PICKUP),
        )
        self.series = self.table(
            "series",
            f"{SOURCE_FILE} string, {MEASURES_SCHEMA}, {TIMESTAMP} timestamp_ntz",
            upsert_by(SOURCE_FILE),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated_df = upsert_totals(
            self.totals,
            [SOURCE_FILE, PICKUP],
            batch_id,
            hourly_totals(batch, [SOURCE_FILE]),
        )
        affected_files = updated_df.select(SOURCE_FILE).distinct()
        hourly = materialize(
            monthly_series(
                self.totals.read().join(affected_files, SOURCE_FILE, "left_semi")
            )
        )
        self.series.write(
            batch_id, drop_outliers(standardize_timestamp(hourly), [SOURCE_FILE])
        )

    def result(self) -> DataFrame:
        return self.series.read()


class ZoneHotspotStream(StreamJob):
    """Each day's busiest pickup zones. Late trips re-rank only their own day."""

    needed = (PICKUP, PICKUP_ZONE)

    def __init__(
        self, spark: SparkSession, folder: str, zones: DataFrame, top_n: int = 3
    ):
        super().__init__(spark, folder)
        self.zones = zones
        self.places = top_n
        self.counts = self.table(
            "counts",
            f"{PICKUP_DATE} date, {PICKUP_ZONE} bigint, {TAXI_DEMAND} bigint",
            upsert_by(PICKUP_DATE, PICKUP_ZONE),
        )
        self.ranking = self.table(
            "ranking",
            f"{PICKUP_DATE} date, {ZONE_RANK} int, {ZONE} bigint, zone_name string, {TAXI_DEMAND} bigint",
            upsert_by(PICKUP_DATE),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        grouped = batch.dropna(subset=[PICKUP, PICKUP_ZONE]).groupBy(
            to_calendar_date(PICKUP).alias(PICKUP_DATE), PICKUP_ZONE
        )
        batch_counts = grouped.agg(F.count("*").alias(TAXI_DEMAND))
        updated_df = upsert_totals(
            self.counts, [PICKUP_DATE, PICKUP_ZONE], batch_id, batch_counts
        )
        counts = join_zones(
            self.counts.read().join(updated_df, PICKUP_DATE, "left_semi"),
            self.zones,
            "zone_name",
        )
        self.ranking.write(batch_id, top_zones(counts, [PICKUP_DATE], self.places))

    def result(self) -> DataFrame:
        return self.ranking.read()


class RollingDemandStream(StreamJob):
    """Compute each borough's trailing 24-hour demand at every hour boundary.

    A sliding window would replicate each trip 24 times, so only the hourly totals are exploded instead.
    """

    needed = (PICKUP, PASSENGERS, PICKUP_ZONE)

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = zones
        self.hourly = self.table(
            "hourly", f"{BOROUGH} string, {HOURLY_SCHEMA}", upsert_by(BOROUGH, PICKUP)
        )
        self.rolling = self.table(
            "rolling",
            f"{BOROUGH} string, {PERIOD_END} timestamp_ntz, {TAXI_DEMAND} bigint, {PASSENGER_DEMAND} bigint",
            upsert_by(BOROUGH, PERIOD_END),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        hour_keys = [BOROUGH, PICKUP]
        period_keys = [BOROUGH, PERIOD_END]
        batch_totals = sum_measures(
            with_borough(hourly_totals(batch, [PICKUP_ZONE]), self.zones), hour_keys
        )
        affected_df = (
            explode_period_ends(
                upsert_totals(self.hourly, hour_keys, batch_id, batch_totals)
            )
            .select(period_keys)
            .distinct()
        )
        contributions = null_safe_join(
            explode_period_ends(self.hourly.read()),
            affected_df,
            period_keys,
            "left_semi",
        )
        self.rolling.write(batch_id, sum_measures(contributions, period_keys))

    def result(self) -> DataFrame:
        return self.rolling.read().withColumn(
            "rolling_mean", F.col(PASSENGER_DEMAND) / HOURS_PER_DAY
        )
