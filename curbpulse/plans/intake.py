"""Raw data intake: standardize and validate trips, partition them by month, and parse CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.concurrency import run_concurrently
from curbpulse.functions.clock import month_start
from curbpulse.functions.parsing import month_in_name
from curbpulse.functions.values import nan_to_null
from curbpulse.operators.ordering import POSITION, with_position
from curbpulse.reporting import log_rows, step
from curbpulse.schema import (
    DROPOFF,
    PASSENGERS,
    PICKUP,
    PICKUP_ZONE,
    ROW_SEQ,
    SOURCE_FILE,
    TRIP_FIELD_TYPES,
    TRIP_ORDER,
    ZONE,
)
from curbpulse.sources.deliveries import STORED_AS
from curbpulse.sources.exports import parse_exports
from curbpulse.sources.sinks import write_parquet, write_parquet_split
from curbpulse.sources.tables import require_columns, add_missing_columns
from curbpulse.sources.trips import Source, TripFiles, read_trip_files

VALIDATION_STATUS = "verdict"
OK = "ok"
MAX_PASSENGERS = 2**31 - 1
PICKUP_MONTH = "pickup_month"


@step("conforming")
def run_conforming(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Store trip files of any layout as one table ``trips.parquet``, with all trip fields in their standard types.

    ``stored_as`` tells how a trip's pickup was delivered, absent fields are null, and so is NaN. ``files.parquet``
    accounts for every file, with its number of rows or the reason why it is unusable.
    """

    def conform_and_write(trips: DataFrame) -> DataFrame:
        nan_replacements = {
            name: nan_to_null(name)
            for name, dtype in TRIP_FIELD_TYPES.items()
            if dtype == "double"
        }
        typed = add_missing_columns(trips, TRIP_FIELD_TYPES).withColumns(
            nan_replacements
        )
        conformed = typed.select(ROW_SEQ, SOURCE_FILE, STORED_AS, *TRIP_FIELD_TYPES)
        return write_parquet(conformed, f"{output}/trips.parquet")

    files = TripFiles(spark, source, [PICKUP])
    written = files.process(conform_and_write, storage_of=PICKUP)
    write_parquet(files.inventory(), f"{output}/files.parquet")
    return written


def with_validation_status(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each trip's first failed check, or ``ok``.

    The pickup time is the only required trip field.
    """
    require_columns(zones, {ZONE: "bigint"})
    passengers = nan_to_null(PASSENGERS)
    validation_status = (
        F.when(F.isnull(PICKUP), "no_pickup")
        .when(F.isnull("_month"), "no_month")
        .when(F.col(PICKUP) < F.col("_month"), "before_month")
        .when(F.col(DROPOFF) < F.col(PICKUP), "negative_duration")
        .when(
            ~passengers.between(0, MAX_PASSENGERS) | (passengers != F.rint(passengers)),
            "bad_passengers",
        )
        .when(F.isnotnull(PICKUP_ZONE) & F.isnull("_listed"), "unknown_zone")
        .otherwise(OK)
    )
    return (
        trips.withColumn("_month", month_in_name(SOURCE_FILE))
        .join(
            zones.select(F.col(ZONE).alias("_listed")),
            F.col(PICKUP_ZONE) == F.col("_listed"),
            "left",
        )
        .select(*trips.columns, validation_status.alias(VALIDATION_STATUS))
    )


@step("validation")
def run_validation(
    spark: SparkSession, source: Source, zones: DataFrame, output: str
) -> DataFrame:
    """Sort the trips, in one pass, into ``status=accepted`` and ``status=quarantined`` under ``trips.parquet``.

    ``verdicts.parquet`` counts them per file and verdict. A file with unusable columns fails the job.
    """
    trips = with_validation_status(
        read_trip_files(
            spark, source, (PICKUP, DROPOFF, PASSENGERS, PICKUP_ZONE), strict=True
        ),
        zones,
    )
    status = F.when(F.col(VALIDATION_STATUS) == OK, "accepted").otherwise("quarantined")
    written = write_parquet_split(
        trips.withColumn("status", status),
        f"{output}/trips.parquet",
        "status",
        folders=2,
    )
    counts = written.groupBy(SOURCE_FILE, VALIDATION_STATUS).agg(
        F.count("*").alias("n_rows")
    )
    log_rows(
        "validation",
        write_parquet(counts, f"{output}/verdicts.parquet").orderBy(
            SOURCE_FILE, VALIDATION_STATUS
        ),
    )
    return written


@step("landing")
def run_landing(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """File the trips under their true pickup month in ``trips.parquet``, numbered and stored in time order.

    Trips without a pickup get a folder of their own.
    """
    trips = read_trip_files(spark, source, [PICKUP], strict=True).withColumn(
        PICKUP_MONTH, month_start(PICKUP)
    )
    numbered = with_position(trips, [PICKUP_MONTH], TRIP_ORDER).sortWithinPartitions(
        PICKUP_MONTH, POSITION
    )
    return write_parquet(numbered, f"{output}/trips.parquet", [PICKUP_MONTH])


@step("CSV load")
def run_export_load(files: DataFrame, output: str) -> DataFrame:
    """Store the lines of hourly CSV exports as ``hourly.parquet``, and the malformed ones as ``rejected.parquet``."""
    parsed, rejected = parse_exports(files)
    written, _ = run_concurrently(
        files.sparkSession,
        lambda: write_parquet(parsed, f"{output}/hourly.parquet"),
        lambda: write_parquet(rejected, f"{output}/rejected.parquet"),
    )
    return written
