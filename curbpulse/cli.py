"""Command-line interface: ``python -m curbpulse <job> ...``."""

import argparse
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbpulse.functions.parsing import ANY_ISO
from curbpulse.models.daily_profiles import run_clustering, run_pca
from curbpulse.models.encoding import run_encoding
from curbpulse.models.features import run_feature_table
from curbpulse.models.next_day import run_forecast
from curbpulse.models.next_hour import run_training, run_tuning
from curbpulse.models.retraining import run_prediction, run_retraining
from curbpulse.models.zone_model import run_zone_training
from curbpulse.plans.analyze import run_analysis
from curbpulse.plans.clean import run_basic_clean, run_clean
from curbpulse.plans.etl import run_borough_etl, run_etl
from curbpulse.plans.explore import run_explore
from curbpulse.plans.export_study import run_export_study, study_clean_exports
from curbpulse.plans.history import clean_history, run_history, run_multi_month
from curbpulse.plans.ingest import run_export, run_extract, run_ingest
from curbpulse.plans.intake import (
    run_conforming,
    run_export_load,
    run_landing,
    run_validation,
)
from curbpulse.plans.merge import run_merge
from curbpulse.plans.zone_demand import run_zone_demand
from curbpulse.queries import Query, catalog
from curbpulse.schema import LINE_SEQ, SERIES, SOURCE_FILE
from curbpulse.session import build_session
from curbpulse.settings import DEFAULT_SOURCE, SOURCE_SETTING
from curbpulse.sources.exports import read_exports
from curbpulse.sources.sinks import write_by_suffix
from curbpulse.sources.tables import read_hourly_lines, read_hourly_series
from curbpulse.streaming.arrivals import read_file_stream
from curbpulse.streaming.cleaning import (
    DistinctTripStream,
    HourlyLineStream,
    OutlierAlertStream,
)
from curbpulse.streaming.demand import (
    DemandEtlStream,
    HourlyDemandStream,
    RollingDemandStream,
    ZoneHotspotStream,
)
from curbpulse.streaming.forecasts import SERVING_START, NextHourForecastStream
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.ordered import ForwardFillStream, LateTripStream

OPTIONS = {
    "source": {
        "nargs": "+",
        "help": f"trip files, folders or globs (default: {SOURCE_SETTING} or {DEFAULT_SOURCE})",
    },
    "input": {"dest": "path", "required": True, "help": "the table or folder to read"},
    "output": {"required": True, "help": "where the job stores its tables"},
    "zones": {"required": True, "help": "the zone list, as Parquet"},
    "weather": {"required": True, "help": "the weather readings, as Parquet"},
    "by": {
        "nargs": "*",
        "help": f"key columns of a series (default: {SERIES} or {SOURCE_FILE}, if present)",
    },
    "start": {"help": "the first hour to use"},
    "split": {"help": "the first hour that is held out"},
    "end": {"help": "the hour to end at"},
    "cutoff": {"help": "the time at which rows are cut off"},
    "time-format": {
        "help": f"how times are written: a Spark datetime pattern, or '{ANY_ISO}' for any ISO layout"
    },
    "retrain": {
        "action": argparse.BooleanOptionalAction,
        "help": "fit anew instead of using what was saved (default)",
    },
    "every": {
        "help": "look for new files at this interval, such as '5 minutes', instead of stopping when done"
    },
}


def _run_on_trips(
    spark: SparkSession, job: Callable, source: Sequence[str] | None = None, **options
) -> DataFrame:
    return job(spark, source, **options)


def _run_on_output(spark: SparkSession, job: Callable, **options) -> DataFrame:
    return job(spark, **options)


def _get_series_keys(df: DataFrame) -> list[str]:
    return [name for name in (SERIES, SOURCE_FILE) if name in df.columns][:1]


def _run_on_lines(
    spark: SparkSession, job: Callable, path: str, **options
) -> DataFrame:
    lines = read_hourly_lines(spark, path)
    return job(lines, order=LINE_SEQ, **{"by": _get_series_keys(lines), **options})


def _run_on_series(
    spark: SparkSession, job: Callable, path: str, time_format: str = ANY_ISO, **options
) -> DataFrame:
    series = read_hourly_series(spark, path, time_format)
    return job(series, **{"by": _get_series_keys(series), **options})


def _run_on_exports(
    spark: SparkSession, job: Callable, path: str, output: str
) -> DataFrame:
    return job(read_exports(spark, path), output)


def _run_stream(
    spark: SparkSession,
    job: type[StreamJob],
    path: str,
    output: str,
    every: str | None = None,
    **options,
) -> DataFrame:
    stream = job(spark, output, **options)
    stream.start(
        read_file_stream(spark, path, stream.input_schema), every
    ).awaitTermination()
    return stream.result()


def _run_query(
    spark: SparkSession, job: Query, data: str, output: str | None
) -> DataFrame:
    return write_by_suffix(job(spark, data), output)


def _calibrate_alerts(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Compute and save the outlier thresholds for the alert stream that uses the same output path."""
    return OutlierAlertStream(spark, output).calibrate(read_hourly_series(spark, path))


def _train_for_stream(
    spark: SparkSession, path: str, output: str, start: str = SERVING_START
) -> DataFrame:
    """Train and save the model for the forecast stream that uses the same output path."""
    job = NextHourForecastStream(spark, output, start)
    job.train(read_hourly_series(spark, path))
    return job.result()


# Command -> (runner that reads the input, job, options other than --output).
COMMANDS = {
    "etl": (_run_on_trips, run_etl, ["source"]),
    "ingest": (_run_on_trips, run_ingest, ["source", "start", "end"]),
    "extract": (_run_on_trips, run_extract, ["source"]),
    "export": (_run_on_trips, run_export, ["source", "cutoff"]),
    "multi-month": (_run_on_trips, run_multi_month, ["source", "cutoff"]),
    "history": (_run_on_trips, run_history, ["source"]),
    "clean-history": (_run_on_output, clean_history, ["cutoff"]),
    "merge": (_run_on_trips, run_merge, ["source", "cutoff"]),
    "explore": (_run_on_trips, run_explore, ["source"]),
    "conform": (_run_on_trips, run_conforming, ["source"]),
    "validate": (_run_on_trips, run_validation, ["source", "zones"]),
    "land": (_run_on_trips, run_landing, ["source"]),
    "zone-demand": (_run_on_trips, run_zone_demand, ["source", "zones", "cutoff"]),
    "borough-etl": (_run_on_trips, run_borough_etl, ["source", "zones", "cutoff"]),
    "encode": (_run_on_trips, run_encoding, ["source", "retrain"]),
    "train-zones": (
        _run_on_trips,
        run_zone_training,
        ["source", "zones", "weather", "start", "split", "end"],
    ),
    "load-csv": (_run_on_exports, run_export_load, ["input"]),
    "study-csv": (_run_on_exports, run_export_study, ["input"]),
    "restudy-csv": (_run_on_output, study_clean_exports, []),
    "clean": (_run_on_lines, run_clean, ["input", "by", "time-format"]),
    "clean-basic": (
        _run_on_lines,
        run_basic_clean,
        ["input", "by", "cutoff", "time-format"],
    ),
    "analyze": (_run_on_series, run_analysis, ["input", "by", "time-format"]),
    "features": (_run_on_series, run_feature_table, ["input", "by"]),
    "cluster": (_run_on_series, run_clustering, ["input", "by"]),
    "pca": (_run_on_series, run_pca, ["input", "by"]),
    "train": (_run_on_series, run_training, ["input", "by"]),
    "tune": (_run_on_series, run_tuning, ["input", "by"]),
    "retrain": (_run_on_series, run_retraining, ["input", "by"]),
    "predict": (_run_on_series, run_prediction, ["input", "by"]),
    "forecast": (_run_on_series, run_forecast, ["input", "by", "retrain"]),
    "stream-etl": (_run_stream, DemandEtlStream, ["input", "every"]),
    "stream-hourly": (_run_stream, HourlyDemandStream, ["input", "every"]),
    "stream-hotspots": (_run_stream, ZoneHotspotStream, ["input", "zones", "every"]),
    "stream-rolling": (_run_stream, RollingDemandStream, ["input", "zones", "every"]),
    "stream-dedup": (_run_stream, DistinctTripStream, ["input", "every"]),
    "stream-fill": (_run_stream, ForwardFillStream, ["input", "every"]),
    "stream-late": (_run_stream, LateTripStream, ["input", "every"]),
    "stream-lines": (_run_stream, HourlyLineStream, ["input", "every"]),
    "calibrate-alerts": (_run_on_output, _calibrate_alerts, ["input"]),
    "stream-alerts": (_run_stream, OutlierAlertStream, ["input", "every"]),
    "train-stream": (_run_on_output, _train_for_stream, ["input", "start"]),
    "stream-forecast": (
        _run_stream,
        NextHourForecastStream,
        ["input", "start", "every"],
    ),
}
TABLE_OPTIONS = ("zones", "weather")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="curbpulse", description="Cab demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (runner, job, options) in COMMANDS.items():
        command = subparsers.add_parser(
            name, argument_default=argparse.SUPPRESS, **_build_help_kwargs(job)
        )
        command.set_defaults(runner=runner, job=job)
        for option in (*options, "output"):
            command.add_argument(f"--{option}", **OPTIONS[option])
    _add_query_subcommands(
        subparsers.add_parser(
            "query", help="Run one of the ready-made queries over a data folder."
        )
    )
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in sorted(catalog().items()):
        command = subparsers.add_parser(name, **_build_help_kwargs(query))
        command.set_defaults(runner=_run_query, job=query)
        command.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        command.add_argument(
            "--output", help="where to save the result, ending in .csv or .parquet"
        )


def _build_help_kwargs(job: Callable) -> dict[str, str]:
    description = re.sub(r":\w+:|`", "", job.__doc__)
    return {
        "help": description.splitlines()[0].replace("%", "%%"),
        "description": description,
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbpulse").setLevel(logging.INFO)
    spark = build_session()
    options |= {
        name: spark.read.parquet(options[name])
        for name in TABLE_OPTIONS
        if name in options
    }
    options.pop("runner")(spark, **options).show(5, truncate=False)
