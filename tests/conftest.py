"""Shared fixtures for the Spark session and test datasets."""

import logging

import pytest
from pyspark.sql import DataFrameWriter

from curbpulse.session import build_session
from curbpulse.settings import GROUP_LIMIT_SETTING
from tests.awkward_tables import (
    write_edge_case_tables,
    write_empty_tables,
    write_null_tables,
)
from tests.support import get_data_dir, get_physical_plan

# Test queries are tiny and run once, so the JVM's optimizing JIT compiler would only add overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone that observes DST. Results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def limit_groups(spark):
    """Yield a function that lowers the row threshold for splitting groups for the rest of the test."""
    yield lambda threshold: spark.conf.set(GROUP_LIMIT_SETTING, threshold)
    spark.conf.unset(GROUP_LIMIT_SETTING)


@pytest.fixture(params=["whole groups", "split groups"])
def both_routes(request, limit_groups):
    """Run the test with the default group limit, and again with all but the smallest groups split across tasks."""
    if request.param == "split groups":
        limit_groups(8)


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or collected during the test."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    target if isinstance(target, df_class) else target._df
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    for cls, method_name in [
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "save"),
        (df_class, "collect"),
        (df_class, "toArrow"),
    ]:
        monkeypatch.setattr(
            cls, method_name, with_plan_capture(getattr(cls, method_name))
        )
    return plans


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="curbpulse")
    return caplog


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def hollow(tmp_path_factory) -> str:
    return write_null_tables(tmp_path_factory.mktemp("hollow"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_dir("sf0.01")
