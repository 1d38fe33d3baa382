"""Gradient-boosted trees that predict hourly trips per zone from location, calendar and weather features."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbpulse.functions.clock import (
    add_hours,
    calendar_fields,
    hour_start,
    timestamp_ntz_literal,
)
from curbpulse.models.evaluation import ACTUAL, PREDICTION, store_predictions
from curbpulse.models.trees import (
    LABEL,
    SCALE,
    MISSING_FEATURE_VALUE,
    EnsembleConfig,
    ModelVersions,
    quantize,
    predict,
    build_training_set,
)
from curbpulse.operators.grid import RANGE_END, RANGE_START, fill_gaps
from curbpulse.operators.weather import PRECIPITATION, TEMPERATURE, hourly_weather
from curbpulse.reporting import step
from curbpulse.schema import PICKUP, PICKUP_ZONE, ZONE
from curbpulse.sources.trips import Source, read_trip_files
from curbpulse.workspace import materialize

TRAINING_START = "2025-01-01"
SCORING_START = "2025-09-01"
SCORING_END = "2025-10-01"

HOUR_OF_WEEK_COLUMNS = ("dayofweek", "hour")
FEATURES = (
    *HOUR_OF_WEEK_COLUMNS,
    "rain_class",
    "is_freezing",
    "zone_size",
    "local_factor",
)
MODEL = EnsembleConfig("boosted", max_depth=4, trees=6)

HEAVY_RAIN_MM = 2.5
# Smoothing pseudo-count, in trips, that shrinks rates toward the coarser estimate.
PRIOR_TRIPS = 50.0
FACTOR_STEP = 0.1


def build_zone_hour_grid(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, start: str, end: str
) -> DataFrame:
    """Build one row per zone and hour in ``[start, end)`` with ``actual`` trips and calendar and weather features."""
    in_range_df = trips.filter(
        (F.col(PICKUP) >= timestamp_ntz_literal(start))
        & (F.col(PICKUP) < timestamp_ntz_literal(end))
    )
    counts_df = in_range_df.groupBy(
        F.col(PICKUP_ZONE).alias(ZONE), hour_start(PICKUP).alias(PICKUP)
    ).agg(F.count("*").alias(ACTUAL))
    ranges_df = zones.select(
        ZONE,
        timestamp_ntz_literal(start).alias(RANGE_START),
        add_hours(timestamp_ntz_literal(end), -1).alias(RANGE_END),
    )
    rain_class = (
        F.when(F.col(PRECIPITATION) > HEAVY_RAIN_MM, 2)
        .when(F.col(PRECIPITATION) > 0, 1)
        .when(F.isnotnull(PRECIPITATION), 0)
    )
    return (
        fill_gaps(counts_df, [ZONE], zeros=[ACTUAL], spans=ranges_df)
        .join(hourly_weather(weather), PICKUP, "left")
        .withColumns(
            {
                **calendar_fields(PICKUP, *HOUR_OF_WEEK_COLUMNS),
                "rain_class": F.coalesce(rain_class, F.lit(MISSING_FEATURE_VALUE)),
                "is_freezing": F.coalesce(
                    (F.col(TEMPERATURE) < 0).cast("int"), F.lit(MISSING_FEATURE_VALUE)
                ),
            }
        )
        .drop(PRECIPITATION, TEMPERATURE)
    )


def fit_encoder(grid_df: DataFrame) -> DataFrame:
    """Target-encode each zone and hour of the week from the output of :func:`build_zone_hour_grid`.

    ``scale`` is the zone's expected demand under citywide weekly seasonality, and ``local_factor`` measures its
    deviation from that by hour of day. Each window partition has at most one row per zone or hour of the week.
    """
    slot_totals_df = grid_df.groupBy(ZONE, *HOUR_OF_WEEK_COLUMNS).agg(
        F.sum(ACTUAL).alias("trips"), F.count("*").alias("hours")
    )
    city_rate = grid_df.agg((F.sum(ACTUAL) + 1) / F.count("*")).scalar()

    def sum_over(col_name: str, *keys: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy(*keys))

    zone_rate = (sum_over("trips", ZONE) + 0.5) / sum_over("hours", ZONE)
    slot_factor = (sum_over("trips", *HOUR_OF_WEEK_COLUMNS) + PRIOR_TRIPS) / (
        sum_over("hours", *HOUR_OF_WEEK_COLUMNS) * city_rate + PRIOR_TRIPS
    )
    local_factor = (sum_over("trips", ZONE, "hour") + PRIOR_TRIPS) / (
        sum_over("_expected", ZONE, "hour") + PRIOR_TRIPS
    )
    return (
        slot_totals_df.withColumns({"zone_rate": zone_rate, "slot_factor": slot_factor})
        .withColumn(SCALE, F.col("zone_rate") * F.col("slot_factor"))
        .withColumn("_expected", F.col(SCALE) * F.col("hours"))
        .withColumns(
            {
                "zone_size": F.floor(F.log2("zone_rate")),
                "local_factor": quantize(local_factor, FACTOR_STEP),
            }
        )
        .select(ZONE, *HOUR_OF_WEEK_COLUMNS, "zone_size", "local_factor", SCALE)
    )


def predict_zone_hours(
    model: PipelineModel | None, encoder_df: DataFrame, grid_df: DataFrame
) -> DataFrame:
    """Predict trips for the output of :func:`build_zone_hour_grid` using a model and the encoder saved with it."""
    predictions_df = predict(
        model,
        grid_df.join(encoder_df, [ZONE, *HOUR_OF_WEEK_COLUMNS]),
        logarithmic=False,
    )
    return predictions_df.select(ZONE, PICKUP, ACTUAL, PREDICTION)


@step("zone model training")
def run_zone_training(
    spark: SparkSession,
    source: Source,
    zones: DataFrame,
    weather: DataFrame,
    output: str,
    start: str = TRAINING_START,
    split: str = SCORING_START,
    end: str = SCORING_END,
) -> DataFrame:
    """Train on ``[start, split)``, which must span at least a week, and predict ``[split, end)``.

    The model and its encoder are saved under ``models``, alongside ``predictions`` and ``scores``. The label
    is the ratio of actual to expected trips, weighted by expected trips as is appropriate for count data.
    """
    if datetime.fromisoformat(split) - datetime.fromisoformat(start) < timedelta(
        weeks=1
    ):
        raise ValueError(
            f"Training needs a whole week, which {start} to {split} is not."
        )
    trips = read_trip_files(spark, source, (PICKUP, PICKUP_ZONE), strict=True)
    grid_df = materialize(build_zone_hour_grid(trips, zones, weather, start, end))
    is_training = F.col(PICKUP) < timestamp_ntz_literal(split)
    encoder_df = materialize(fit_encoder(grid_df.filter(is_training)))
    encoded_df = grid_df.filter(is_training).join(
        encoder_df, [ZONE, *HOUR_OF_WEEK_COLUMNS]
    )
    training_set = build_training_set(
        encoded_df.withColumn(LABEL, F.col(ACTUAL) / F.col(SCALE)),
        FEATURES,
        F.col(SCALE),
    )
    model = None
    if training_set is not None:
        model = MODEL.fit(training_set, FEATURES)
        ModelVersions(spark, f"{output}/models").save(model, encoder=encoder_df)
    return store_predictions(
        predict_zone_hours(model, encoder_df, grid_df.filter(~is_training)), output
    )
