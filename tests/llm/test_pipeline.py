"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbpulse.sources.tables import read_table
from curbpulse.workspace import materialize_result
from tests.llm.support import (
    documents,
    mutate_words,
    read_table_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def survivors(spark, small) -> dict:
    return {row.doc_id: row for row in corpus_pipeline.run(spark, small).collect()}


def test_pipeline_tokenizes_deduplicated_and_decontaminated_documents(survivors, small):
    texts = dict(read_table_rows(small, "documents", "doc_id", "text"))
    retained_texts = [texts[doc_id] for doc_id in survivors]
    assert (
        0.6 * len(texts)
        < len(set(retained_texts))
        == len(retained_texts)
        < 0.9 * len(texts)
    )
    assert not any(
        item in text
        for (item,) in read_table_rows(small, "benchmark", "text")
        for text in retained_texts
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in survivors.values()
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, survivors, small):
    texts = dict(read_table_rows(small, "documents", "doc_id", "text"))
    clean_texts = [text for doc_id, text in texts.items() if doc_id in survivors]
    low_quality_text = next(
        texts[doc_id]
        for doc_id, quality in read_table_rows(small, "labels", "doc_id", "quality")
        if quality == 0
    )
    text_a, text_b, text_c, text_d = [
        text for text in clean_texts if len(text) > 2000 and text.count(". ") > 15
    ][:4]
    benchmark_text = read_table(spark, small, "benchmark").agg(F.max("text")).first()[0]
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (3, text_b),
        (4, mutate_words(text_b, 2, 0)),
        (5, f"{text_c} {benchmark_text}"),
        (6, low_quality_text),
    ]
    rows += [(7, None), (8, ""), (None, f"{text_d} " * 200)]
    expected = [
        [1, 1, 2, 3, 4, 5, 7, 8],
        [1, 3, 4, 5, 7],
        [1, 3, 5, 7],
        [1, 3, 7],
        [1, 3, 7],
    ]

    df = input_df = with_clashing_columns(
        documents(spark, rows), "score", "kept", "bpe"
    )
    for (name, stage), expected_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, expected, strict=True
    ):
        assert df.dtypes == input_df.dtypes
        df = materialize_result(stage, spark, df, small)
        assert [
            row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()
        ] == [None, *expected_ids], name


def test_each_stage_handles_empty_input(spark, small):
    df = documents(spark, [])
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        df = materialize_result(stage, spark, df, small)
    assert df.collect() == []
