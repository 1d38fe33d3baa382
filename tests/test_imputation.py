"""Tests for mean, median and mode imputation of missing values."""

import pytest
from pyspark.sql import functions as F

from curbpulse.operators.missing import impute
from curbpulse.sources.tables import create_small_table

STRATEGIES = {"copies": "median", "whole": "mean", "known": "mode", "never": "median"}
SCHEMA = "id int, copies double, whole double, known string, never double"


def test_impute_applies_per_column_strategies(spark, both_routes):
    rows = [(n, float(min(n, 12)), float(n), "ba"[n % 2], None) for n in range(20)]
    rows += [
        (20, None, float("nan"), None, None),
        (21, float("inf"), 9.5, "", float("nan")),
    ]
    imputed_df = impute(
        create_small_table(spark, rows, SCHEMA).repartition(3), STRATEGIES
    ).orderBy("id")
    assert [tuple(row) for row in imputed_df.tail(3)] == [
        (19, 12.0, 19.0, "a", None, 1),
        (20, 9.5, 9.5, "a", None, 4),
        (21, 9.5, 9.5, "", None, 2),
    ]


@pytest.mark.parametrize(
    ("strategy", "expected"), [("mean", 3), ("median", 2), ("mode", 1)]
)
def test_impute_single_column_includes_duplicate_values(spark, strategy, expected):
    df = create_small_table(spark, [(1,), (1,), (3,), (7,), (None,)], "value bigint")
    assert (
        impute(df, {"value": strategy}).filter("n_missing = 1").first().value
        == expected
    )
    assert impute(df.limit(0), {"value": strategy}).collect() == []


def test_impute_computes_all_fill_values_in_one_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = (
        spark.range(100)
        .mapInArrow(count_rows, "id bigint")
        .withColumns(dict.fromkeys(STRATEGIES, F.col("id")))
    )
    impute(df, STRATEGIES)
    assert rows_scanned.value == 100


def test_impute_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="maximum"):
        impute(spark.range(1), {"id": "maximum"})
