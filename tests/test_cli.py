"""Tests for the command-line interface."""

import inspect

import pytest

from curbpulse.cli import COMMANDS, build_parser, main
from curbpulse.schema import SOURCE_FILE, TIMESTAMP, TRIP_FIELDS
from curbpulse.sources.tables import table_path
from curbpulse.streaming.demand import DemandEtlStream
from tests.support import hour, read_stored_rows, collect_tuples


@pytest.mark.parametrize("name", COMMANDS)
def test_options_map_to_runner_or_job_parameters(name):
    runner, job, options = COMMANDS[name]
    argv = [
        arg
        for option in (*options, "output")
        for arg in [f"--{option}", "x"][: 1 + (option != "retrain")]
    ]
    parsed_options = set(vars(build_parser().parse_args([name, *argv]))) - {"runner"}
    assert parsed_options <= {
        *inspect.signature(runner).parameters,
        *inspect.signature(job).parameters,
    }


def test_ingest_then_clean_matches_streaming_etl(spark, small, tmp_path, capsys):
    trips_path = table_path(small, "trips")
    main(["ingest", "--source", trips_path, "--output", f"{tmp_path}/steps"])
    main(
        [
            "clean",
            "--input",
            f"{tmp_path}/steps/hourly.parquet",
            "--output",
            f"{tmp_path}/steps",
        ]
    )
    main(["stream-etl", "--input", trips_path, "--output", f"{tmp_path}/stream"])
    streamed_df = DemandEtlStream(spark, f"{tmp_path}/stream").result()
    assert read_stored_rows(tmp_path / "steps" / "clean.parquet") == collect_tuples(
        streamed_df, SOURCE_FILE, TIMESTAMP
    )
    assert "passenger_demand" in capsys.readouterr().out


def test_query_command_lists_builtin_queries_and_writes_result(
    spark, small, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The five busiest pickup zones" in capsys.readouterr().out
    main(["query", "table_info", "--data", small, "--output", f"{tmp_path}/info.csv"])
    assert [row[0] for row in read_stored_rows(tmp_path / "info.csv")] == list(
        TRIP_FIELDS
    )


def test_clean_and_analyze_support_custom_time_format_and_fractional_values(
    spark, tmp_path
):
    lines = [f"06.01.2025 {i:02}:00,{12.5 + i},{i}.0" for i in range(3)]
    (tmp_path / "in.csv").write_text(
        "\n".join(["timestamp,passenger_demand,taxi_demand", *lines])
    )
    main(
        [
            "clean",
            "--input",
            f"{tmp_path}/in.csv",
            "--time-format",
            "dd.MM.yyyy HH:mm",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_stored_rows(tmp_path / "clean.parquet") == [
        (hour(i), 12.5 + i, i) for i in range(3)
    ]
    main(
        [
            "analyze",
            "--input",
            f"{tmp_path}/clean.parquet",
            "--output",
            f"{tmp_path}/study",
        ]
    )
    assert read_stored_rows(tmp_path / "study" / "summary.parquet")[0][
        :3
    ] == pytest.approx((3, 1.0, 12.5))
