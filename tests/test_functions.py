"""Tests for column expressions."""

import functools
import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from curbpulse.functions.clock import (
    calendar_fields,
    hour_start,
    minutes_between,
    month_end,
    quarter_end,
    timestamp_ntz_literal,
    week_end,
)
from curbpulse.functions.parsing import (
    month_in_name,
    parse_timestamp,
    try_parse_count,
    try_parse_iso,
    try_parse_timestamp,
)
from curbpulse.functions.values import whole_count, whole_total
from tests.support import ts


def evaluate(spark, dtype: str, values: list, column_fn) -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {dtype}")
    return [row[0] for row in df.orderBy("place").select(column_fn("value")).collect()]


def test_hour_start_handles_dst_and_pre_epoch_timestamps(spark):
    timestamps = [
        ts("2025-03-09 02:30"),
        ts("2025-11-02 01:59:59.999999"),
        ts("1969-12-31 23:59:59.5"),
        None,
    ]
    expected = [
        ts("2025-03-09 02:00"),
        ts("2025-11-02 01:00"),
        ts("1969-12-31 23:00"),
        None,
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, hour_start) == expected


def test_durations_are_wall_clock_minutes(spark):
    starts = [
        ts("2025-03-09 01:59:00.6"),
        ts("2025-03-09 02:30"),
        ts("2025-03-09 03:01:30.6"),
    ]
    end = timestamp_ntz_literal("2025-03-09 03:00:30.6")
    assert evaluate(
        spark, "timestamp_ntz", starts, lambda start: minutes_between(start, end)
    ) == [61.5, 30.51, -1]


def test_calendar_fields_and_period_ends_at_year_boundary(spark):
    def build_calendar_struct(column):
        calendar = calendar_fields(column, "dayofweek", "week_of_year", "dayofyear")
        return F.struct(
            *calendar.values(), week_end(column), month_end(column), quarter_end(column)
        )

    timestamps = [ts("2024-12-30"), ts("2025-01-05 23:00"), ts("2025-01-06")]
    assert evaluate(spark, "timestamp_ntz", timestamps, build_calendar_struct) == [
        (0, 1, 365, date(2025, 1, 5), date(2024, 12, 31), date(2024, 12, 31)),
        (6, 1, 5, date(2025, 1, 5), date(2025, 1, 31), date(2025, 3, 31)),
        (0, 2, 6, date(2025, 1, 12), date(2025, 1, 31), date(2025, 3, 31)),
    ]


def test_try_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    valid = ["2025-03-09 02:00:00", " 2025-03-09T02:00:00  "]
    invalid = [
        "2025-03-09",
        "now",
        "2025-02-30 00:00:00",
        "2025-03-09 02:00:00\n",
        "2025-03-09 02:00:00Z",
        "",
        None,
    ]
    parsed = evaluate(spark, "string", valid + invalid, try_parse_timestamp)
    assert parsed == [ts("2025-03-09 02:00")] * 2 + [None] * len(invalid)


def test_parses_custom_and_iso_timestamp_formats(spark):
    parse_day_first = functools.partial(
        try_parse_timestamp, time_format="dd.MM.yyyy HH:mm"
    )
    assert evaluate(spark, "string", ["09.03.2025 02:30", "x"], parse_day_first) == [
        ts("2025-03-09 02:30"),
        None,
    ]
    iso = evaluate(
        spark,
        "string",
        ["2025-03-09", "2025-03-09T02:30", "2025-03-09 02:30:00.25", "now"],
        try_parse_iso,
    )
    assert iso == [
        ts("2025-03-09"),
        ts("2025-03-09 02:30"),
        ts("2025-03-09 02:30:00.25"),
        None,
    ]


def test_parse_timestamp_allows_blanks_and_raises_on_invalid_input(spark):
    parsed = evaluate(
        spark,
        "string",
        ["2025-01-01 00:00:00.000001", "2025-01-02", " ", None],
        parse_timestamp,
    )
    assert parsed == [ts("2025-01-01 00:00:00.000001"), ts("2025-01-02"), None, None]
    with pytest.raises(PySparkException, match="Unreadable time: junk"):
        evaluate(spark, "string", ["junk"], parse_timestamp)


def test_parses_counts_from_strings(spark):
    raw_counts = ["12", " -3.0 ", "1.5", "1e3", "+1", "1" * 16, "", None]
    assert (
        evaluate(spark, "string", raw_counts, try_parse_count) == [12, -3] + [None] * 6
    )


def test_extracts_first_valid_month_from_filename(spark):
    filenames = [
        "a_2025-03_(march).parquet",
        "2025-13 2024-02 2023-01",
        "2025-1",
        "resent.parquet",
    ]
    assert evaluate(spark, "string", filenames, month_in_name) == [
        ts("2025-03-01"),
        ts("2024-02-01"),
        None,
        None,
    ]


def test_counts_are_truncated_toward_zero(spark):
    assert evaluate(
        spark, "double", [2.7, -1.5, math.nan, math.inf, None], whole_count
    ) == [2, -1, 0, 0, 0]


def test_whole_count_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="does not fit into 64 bits: 1.0E19"):
        evaluate(spark, "double", [1e19], whole_count)


def test_totals_are_exact_before_truncation(spark):
    cases = [
        ([0.1] * 10, 1),
        ([1.9999999999], 1),
        ([0.9999999999999999], 0),
        ([2.3, 0.7, math.nan, math.inf], 3),
        ([5.0, -0.5], 4),
        ([-4.2, 0.1], -4),
        ([9e18, 1.0], 9 * 10**18 + 1),
        ([None], 0),
    ]
    rows = [
        (case_id, value)
        for case_id, (values, _) in enumerate(cases)
        for value in values
    ]
    totals_df = (
        spark.createDataFrame(rows, "case int, value double")
        .groupBy("case")
        .agg(whole_total("value"))
    )
    assert [total for _, total in sorted(totals_df.collect())] == [
        total for _, total in cases
    ]
