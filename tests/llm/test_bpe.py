"""Test BPE encoding and decoding against the Hugging Face tokenizers library."""

import hashlib
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbpulse.llm.bpe import BytePairTokenizer
from curbpulse.llm.merge_tree import LOCKSTEP_BYTES, MergeRules, merge_words
from curbpulse.llm.queries import BPE_FILE, bpe_round_trip, resolve_tokenizer_path
from curbpulse.sources.tables import read_table
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *"'stdS1! \n\t\0\x1c\x85\xa0é漢٣😀　",
    "re",
    "ll",
    "  ",
    "<|",
    "<|endoftext|>",
    "ab" * 70,
]


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BPE_FILE)))


def encode_with_library(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("length", [2, 7, 8, LOCKSTEP_BYTES - 1, LOCKSTEP_BYTES, 700])
def test_merges_leftmost_lowest_rank_pair_first(length):
    rules = [(2, 0, 4), (0, 0, 2), (0, 1, 3), (2, 2, 5), (3, 4, 6), (1, 1, 7)]
    word = np.random.default_rng(length).integers(0, 2, length)
    expected = word.tolist()
    while matches := [
        (rule, i)
        for rule in rules
        for i in range(len(expected))
        if expected[i : i + 2] == [*rule[:2]]
    ]:
        rule, i = matches[0]
        expected[i : i + 2] = [rule[2]]
    assert (
        merge_words(word, np.array([0, length]), MergeRules(rules))[0].tolist()
        == expected
    )


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_encode_matches_library_and_round_trips(tokenizer, library, texts):
    encoded = tokenizer.encode_batch(pa.array(texts))
    assert encoded.to_pylist() == encode_with_library(library, texts)
    assert tokenizer.decode_batch(encoded).to_pylist() == texts


@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=8))
def test_decode_matches_library_for_arbitrary_ids(tokenizer, library, ids):
    decoded = tokenizer.decode_batch(
        pa.array([None, ids, [None, -1]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        "",
        library.decode(ids, skip_special_tokens=False),
        "",
    ]


def test_encodes_special_tokens_as_plain_text_when_matching_is_disabled():
    plain_tokenizer = BytePairTokenizer(
        resolve_tokenizer_path(BPE_FILE), match_special_tokens=False
    )
    assert plain_tokenizer.encode_batch(pa.array(["<|endoftext|>"])).to_pylist() == [
        [27, 91, 437, 1659, 5239, 91, 29]
    ]


def test_rejects_unsupported_tokenizer_config():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        BytePairTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_tokenizer_unpickles_on_executors_without_package_installed(tokenizer):
    script = "import pickle, sys; sys.modules['curbpulse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(tokenizer), check=True
    )


def test_encodes_edge_case_rows_without_truncation(spark, tokenizer, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a" * 100_000),
        (5, generate_text(100_000, 1)),
    ]
    encoded_df = with_clashing_columns(documents(spark, rows)).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    expected = encode_with_library(library, [text for _, text in rows])
    assert sorted_rows(
        encoded_df.withColumn("text", tokenizer.decode("ids"))
    ) == sorted_rows(
        (doc_id, ids, text or "") for (doc_id, text), ids in zip(rows, expected)
    )
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []
    assert (
        spark.range(1)
        .select(tokenizer.round_trip(F.lit(b"a\xff").cast("string")))
        .first()[0]
        .decoded
        == "a�"
    )


def test_round_trip_query_hashes_match_library_token_ids(spark, small, library):
    doc_ids, texts = zip(*read_table_rows(small, "documents", "doc_id", "text"))
    digests_df = bpe_round_trip(spark, small)
    assert sorted_rows(digests_df) == sorted_rows(
        (
            doc_id,
            len(tokens),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (",".join(map(str, tokens)), text)
            ),
        )
        for doc_id, text, tokens in zip(
            doc_ids, texts, encode_with_library(library, texts)
        )
    )


def test_round_trip_uses_one_python_udf_and_no_shuffle(spark, small, tokenizer):
    plan = get_physical_plan(
        read_table(spark, small, "documents")
        .select(tokenizer.round_trip("text").alias("b"))
        .select("b.*")
    )
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
