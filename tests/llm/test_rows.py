"""Tests for document lookup by key, with key counts within and beyond the bit array's capacity."""

import pytest
from pyspark.sql import functions as F

from curbpulse.llm import rows as row_helpers
from curbpulse.llm.rows import ROW, fetch_texts, select_keyed_texts, exclude_documents
from curbpulse.workspace import materialize
from tests.llm.support import documents, sorted_rows
from tests.support import get_physical_plan

MATCHING_ROWS = [
    (1, "wanted"),
    (1, "wanted"),
    (None, "wanted too"),
    (2, "wanted as well"),
]
NON_MATCHING_ROWS = [(1, "other"), (None, "other"), (3, None), (4, ""), (4, "")]


@pytest.mark.parametrize(
    ("sieve_bits", "scans"), [(row_helpers.MAX_SIEVE_BITS, 2), (3, 2), (2, 1)]
)
def test_bit_array_size_affects_scan_count_but_not_results(
    spark, monkeypatch, sieve_bits, scans
):
    monkeypatch.setattr(row_helpers, "MAX_SIEVE_BITS", sieve_bits)
    df = materialize(documents(spark, MATCHING_ROWS + NON_MATCHING_ROWS))
    texts_df = select_keyed_texts(df)
    keys_df = materialize(
        texts_df.filter(F.col("text").startswith("wanted")).select(ROW).distinct()
    )
    remaining_df = exclude_documents(df, keys_df)
    assert (
        get_physical_plan(remaining_df).count("struct<doc_id:bigint,text:string>")
        == scans
    )
    assert sorted_rows(remaining_df) == sorted_rows(NON_MATCHING_ROWS)
    assert sorted(
        row.text for row in fetch_texts(texts_df, keys_df).collect()
    ) == sorted({text for _, text in MATCHING_ROWS})
