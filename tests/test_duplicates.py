"""Tests for counting and removing duplicate rows, using a hash prefilter to avoid buffering unique rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.operators import duplicates
from curbpulse.sources.tables import create_small_table
from tests.support import get_physical_plan, collect_tuples

FIELDS = ["a", "b"]


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def rows(spark, request) -> DataFrame:
    """Return rows with duplicates within and across files, a file without duplicates, and a hash collision."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    duplicate_rows = [
        (1, "x", 0.0, None),
        (2, "x", -0.0, float("nan")),
        (3, None, 0.0, None),
    ]
    unique_rows = [(4, "x", 7.0, None), (5, None, None, 7.0), (6, "y", 1.0, 2.0)]
    df = create_small_table(
        session,
        duplicate_rows + unique_rows,
        "seq bigint, file string, a double, b double",
    )
    assert (
        df.filter("seq IN (4, 5)").select(F.xxhash64(*FIELDS)).distinct().count() == 1
    )
    return df


def has_semi_join_prefilter(df: DataFrame) -> bool:
    return "LeftSemi" in get_physical_plan(df).partition("partial_min")[2]


def test_counts_duplicates_per_file_with_hash_prefilter(rows):
    counts_df = duplicates.repeats_per_file(rows, "file", FIELDS, "seq")
    assert has_semi_join_prefilter(counts_df)
    assert collect_tuples(counts_df) == [
        (None, 2, 0, 1),
        ("x", 3, 1, 1),
        ("y", 1, 0, 0),
    ]


def test_removes_duplicates_with_hash_prefilter(rows):
    deduplicated_df = duplicates.distinct_rows(rows, FIELDS, "seq")
    assert has_semi_join_prefilter(deduplicated_df)
    assert collect_tuples(deduplicated_df) == [
        (1, "x", 0.0, None, 3),
        (4, "x", 7.0, None, 1),
        (5, None, None, 7.0, 1),
        (6, "y", 1.0, 2.0, 1),
    ]
