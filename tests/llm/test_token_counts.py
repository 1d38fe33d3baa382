"""Tests for unigram token counts against exhaustive segmentation and the tokenizers library."""

import math
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from curbpulse.llm.queries import (
    PIECE_FILE,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from curbpulse.llm.token_counts import UnigramVocabulary, count_tokens, token_totals
from tests.llm.support import (
    SYLLABLES,
    documents,
    sorted_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

# Use square roots of distinct primes so different combinations of pieces never have the same total score.
PRIMES = {
    " ": 2,
    "a": 3,
    "b": 5,
    "é": 7,
    " a": 11,
    "ab": 13,
    "ba": 17,
    "aab": 19,
    "bé": 23,
    "abab": 29,
}
SCORES = {piece: -math.sqrt(prime) for piece, prime in PRIMES.items()}
TOY_VOCABULARY = UnigramVocabulary(SCORES)


def enumerate_segmentations(word):
    if not word:
        yield 0.0, 0
    for piece, score in SCORES.items():
        if word.startswith(piece):
            yield from (
                (score + suffix_score, count + 1)
                for suffix_score, count in enumerate_segmentations(word[len(piece) :])
            )


@given(st.lists(st.text("abé ", max_size=12), min_size=1, max_size=12))
def test_counts_match_highest_scoring_segmentation(texts):
    for text, counts in zip(
        texts, TOY_VOCABULARY.count_batch(pa.array(texts)).to_pylist()
    ):
        score, n_tokens = max(enumerate_segmentations(text and f" {text}"))
        n_pretokens = len(text.split(" ")) if text else 0
        assert counts == {
            "n_pretokens": n_pretokens,
            "n_tokens": n_tokens,
            "log_probability": pytest.approx(score),
        }


def test_counts_match_tokenizers_unigram_model_with_byte_fallback():
    rng = random.Random(0)
    pieces = {"▁", *"".join(SYLLABLES), *SYLLABLES, *generate_text(300, 1).split()}
    pieces |= {f"▁{word}" for word in generate_text(300, 2).split()}
    scores = {piece: -rng.uniform(2, 12) for piece in sorted(pieces)}
    fallback_pieces = [
        ("<unk>", -2.0),
        *((f"<0x{byte:02X}>", -2.0) for byte in range(256)),
    ]
    reference_tokenizer = Tokenizer(
        models.Unigram([*fallback_pieces, *scores.items()], 0, True)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [generate_text(200, seed) + "\n漢字😀  x▁y" for seed in range(20)]
    counts = UnigramVocabulary(scores).count_batch(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == [
        len(encoding.ids) for encoding in reference_tokenizer.encode_batch(texts)
    ]


def test_tie_break_prefers_longer_last_piece():
    assert UnigramVocabulary({"a": -1.0, "aa": -2.0}).segment(
        pa.array(["aaaa", "aaa"])
    )[0].tolist() == [2, 2]


def test_counts_tokens_in_edge_case_rows_without_truncation(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "b"),
        (3, "é"),
        (3, "é"),
        (4, "é" * 3000),
        (5, "b " * 200_000 + "b"),
    ]
    df = with_clashing_columns(documents(spark, rows), "N_TOKENS", "counts")
    counts_df = count_tokens(df, TOY_VOCABULARY)
    assert counts_df.columns == [
        *df.drop("n_tokens").columns,
        "n_pretokens",
        "n_tokens",
        "log_probability",
    ]
    expected = [(1, 0), (2, 0), (None, 2), (3, 2), (3, 2), (4, 3001), (5, 400_002)]
    assert sorted_rows(counts_df.select("doc_id", "n_tokens")) == sorted_rows(expected)
    assert sorted_rows(
        token_totals(documents(spark, rows[2:5]), TOY_VOCABULARY, ["doc_id"])
    ) == [(3, 2, 4), (None, 1, 2)]
    assert sorted_rows(token_totals(documents(spark, []), TOY_VOCABULARY)) == [(0, 0)]


def test_unigram_token_counts_query_approximates_sentencepiece(spark, small):
    doc_ids, texts = zip(*read_table_rows(small, "documents", "doc_id", "text"))
    counts = dict(
        unigram_token_counts(spark, small).select("doc_id", "n_tokens").collect()
    )
    reference_encodings = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_FILE))
    ).encode(list(texts))
    assert set(counts) == set(doc_ids)
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, reference_encodings)), rel=0.03
    )
