"""Test exact deduplication on handwritten cases and against the reference SQL query."""

import re

import duckdb
from pyspark.sql import functions as F

from curbpulse.llm import rows as row_helpers
from curbpulse.llm.exact_dedup import (
    _is_duplicate_candidate,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from curbpulse.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_table, get_physical_plan

LONG_TEXT = generate_text(100_000, 1)
# doc_id, text, keep_id, group_size, kept
CASES = [
    (1, "a b", 2, 4, False),
    (2, "a\t\nb", 2, 4, True),
    (3, " ab\x0b", 2, 4, False),
    (None, "ab  ", 2, 4, False),
    (4, "a\xa0b", 4, 1, True),
    (5, "A b", 5, 1, True),
    (6, None, 8, 3, False),
    (7, "", 8, 3, False),
    (8, " ", 8, 3, True),
    (9, "twice", 9, 2, True),
    (9, "twice", 9, 2, False),
    (9, "same id, other text", 9, 1, True),
    (10, LONG_TEXT + "x", 10, 2, True),
    (11, LONG_TEXT + "y", 11, 1, True),
    (12, LONG_TEXT + "x", 10, 2, False),
]


def test_assigns_duplicate_groups_to_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        documents(spark, [case[:2] for case in CASES]), "kept", "precedence"
    )
    marked_df = mark_exact_duplicates(docs_df)
    assert marked_df.columns == [
        *docs_df.drop("kept").columns,
        "keep_id",
        "group_size",
        "kept",
    ]
    assert sorted_rows(
        marked_df.select("doc_id", "text", "keep_id", "group_size", "kept")
    ) == sorted_rows(CASES)


def test_deduplicates_and_preserves_columns_when_prefilter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(row_helpers, "MAX_SIEVE_BITS", 1)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else generate_text(5, doc_id))
        for doc_id in range(900)
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "kept")
    assert sorted_rows(drop_exact_duplicates(docs_df)) == sorted_rows(
        docs_df.where("doc_id = 0 OR doc_id % 3 > 0")
    )


def test_duplicate_candidates_must_share_length_and_prefix(spark):
    docs_df = documents(spark, [(1, "abcx"), (2, "abcy"), (3, "xbcx"), (4, "abcxy")])
    assert sorted_rows(
        docs_df.where(_is_duplicate_candidate(docs_df, prefix_chars=3)).select(
            F.col("doc_id")
        )
    ) == [(1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, medium):
    result_df = exact_copies(spark, medium)
    expected = duckdb.read_parquet(f"{medium}/documents.parquet").query(
        "documents", EXACT_COPIES_SQL
    )
    assert_same_table(result_df.toArrow(), expected.to_arrow_table())
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
