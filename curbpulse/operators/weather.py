"""As-of join between hourly demand and weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.clock import add_hours, hour_start
from curbpulse.functions.values import finite_or_null
from curbpulse.schema import PICKUP, TAXI_DEMAND

OBSERVED_AT = "observed_at"
PRECIPITATION = "precip_mm"
TEMPERATURE = "temp_c"
MAX_READING_AGE_HOURS = 6


def hourly_weather(
    readings: DataFrame, max_age_hours: int = MAX_READING_AGE_HOURS
) -> DataFrame:
    """Return the latest complete reading as of the start of each hour, at most ``max_age_hours`` old.

    Timestamp ties are broken by highest precipitation, then highest temperature. Each reading is exploded to
    the few hours it is valid for, which turns the as-of join into an aggregation and an equi-join.
    """
    valid_readings = readings.select(
        OBSERVED_AT,
        finite_or_null(PRECIPITATION).alias(PRECIPITATION),
        finite_or_null(TEMPERATURE).alias(TEMPERATURE),
    ).dropna()
    candidate_hours = F.sequence(
        hour_start(OBSERVED_AT),
        add_hours(OBSERVED_AT, max_age_hours),
        F.expr("INTERVAL 1 HOUR"),
    )
    return (
        valid_readings.withColumn(PICKUP, F.explode(candidate_hours))
        .filter(F.col(PICKUP) >= F.col(OBSERVED_AT))
        .groupBy(PICKUP)
        .agg(F.max(F.struct(OBSERVED_AT, PRECIPITATION, TEMPERATURE)).alias("_reading"))
        .select(PICKUP, f"_reading.{PRECIPITATION}", f"_reading.{TEMPERATURE}")
    )


def demand_by_weather(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate a gap-free series' trips by hour of day and weather (``wet``, ``dry`` or ``unknown``)."""
    weather = (
        F.when(F.col(PRECIPITATION) > 0, "wet")
        .when(F.isnotnull(PRECIPITATION), "dry")
        .otherwise("unknown")
    )
    return (
        hourly.join(hourly_weather(readings), PICKUP, "left")
        .groupBy(F.hour(PICKUP).alias("hour"), weather.alias("weather"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum(TAXI_DEMAND).alias(TAXI_DEMAND),
            F.avg(TAXI_DEMAND).alias("mean_demand"),
            F.avg(TEMPERATURE).alias("mean_temp_c"),
        )
    )
