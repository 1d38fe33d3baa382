"""Tests that each built-in query matches its reference SQL."""

import re
from collections import namedtuple
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from curbpulse.settings import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_SETTING
from tests.support import get_all_queries, assert_same_table, get_physical_plan, run_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, (_, sql) in QUERIES.items() if sql]

# These queries subtract large numbers, so results are only guaranteed to six decimal places.
SIX_DECIMAL_QUERIES = {
    "rolling_mean_std",
    "rolling_std",
    "trend_line",
    "seasonal_decomposition",
    "demand_feature_table",
}

# These queries also run with a low group limit, which splits nearly all groups across tasks.
GROUP_SPLITTING_QUERIES = [
    "acf_bartlett",
    "autocorrelation_full",
    "box_summary",
    "cleaning_audit",
    "demand_etl",
    "demand_feature_table",
    "describe_trips",
    "explore_trip_files",
    "export_hourly_month",
    "filter_trip_outliers",
    "forward_fill_trips",
    "impute_missing_trips",
    "land_trips_by_month",
    "letter_values",
    "resample_hourly_median",
    "series_gap_report",
    "stream_late_trips",
    "trip_feature_drift",
    "weekly_hour_profile",
]
# These queries also run on all-null and empty tables.
WITHOUT_VALUES = [
    "build_clean_history",
    "clean_and_analyze_exports",
    "cleaning_audit",
    "demand_etl",
    "describe_trips",
    "encode_scale_trips",
    "impute_missing_trips",
    "merge_monthly_demand",
    "stream_forward_fill",
    "table_info",
    "trip_feature_drift",
    "zone_hourly_demand",
]

Case = namedtuple("Case", "name folder group_limit")
CASES = [
    *(
        Case(name, folder, DEFAULT_GROUP_LIMIT)
        for name in WITH_SQL
        for folder in ("small", "awkward")
    ),
    *(Case(name, "awkward", 20) for name in GROUP_SPLITTING_QUERIES),
    *(
        Case(name, folder, DEFAULT_GROUP_LIMIT)
        for name in WITHOUT_VALUES
        for folder in ("hollow", "empty")
    ),
]


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[dict[Case, Future]]:
    """Map each selected case to a future of its result and plan. Small queries mostly wait, so run them concurrently."""

    def run_case(case: Case, data_dir: str) -> tuple[pa.Table, str]:
        session = spark.newSession()
        session.conf.set(GROUP_LIMIT_SETTING, case.group_limit)
        result_df = QUERIES[case.name][0](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(run_case, case, request.getfixturevalue(case.folder))
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: "-".join(map(str, case)))
def test_query_matches_reference_sql(outcomes, request, case):
    actual, plan = outcomes[case].result()
    expected = run_sql(request.getfixturevalue(case.folder), QUERIES[case.name][1])
    assert_same_table(
        actual, expected, 1e-6 if case.name in SIX_DECIMAL_QUERIES else 1e-9
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
