"""Tests for suffix arrays against naive sorting, and passage removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbpulse.llm.arrays import lengths_to_offsets
from curbpulse.llm.queries import repeated_passages
from curbpulse.llm.repeated_passages import remove_repeated_passages
from curbpulse.llm.suffix_array import find_repeated_windows, build_suffix_array
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    mutate_words,
    read_table_rows,
    with_clashing_columns,
)


def count_every_window(rows, length=400) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[start : start + length])
        for _, data in encoded_docs
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept_bytes,
            )
        )
    return sorted_rows(results)


def outcome(result_df) -> list[tuple]:
    return sorted_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result_df.collect()
    )


@settings(max_examples=600)
@given(
    st.integers(1, 6).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=40)
    ),
    st.integers(1, 4),
)
def test_suffix_array_sorts_all_suffixes(symbols, repeats):
    symbols = symbols * repeats + symbols[::2]
    assert build_suffix_array(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(
    st.lists(st.text("ab", min_size=8, max_size=30), min_size=1, max_size=12),
    st.integers(1, 4),
)
def test_repeated_windows_match_on_content_and_stride_alignment(segments, stride):
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    pivots = np.arange(len(segments)) % 5
    windows = {
        offset + start: (segment[start : start + 8], (start - pivot) % stride)
        for segment, offset, pivot in zip(segments, offsets, pivots)
        for start in range(len(segment) - 7)
    }
    counts = Counter(windows.values())
    actual = find_repeated_windows(
        np.frombuffer("".join(segments).encode(), np.uint8), offsets, pivots, 8, stride
    )
    assert actual.tolist() == [
        start for start, window in windows.items() if counts[window] > 1
    ]


@pytest.mark.parametrize("length, block_segments", [(400, 4096), (400, 6), (30, 20)])
def test_removal_matches_brute_force_with_skewed_anchors(spark, length, block_segments):
    rng = random.Random(0)
    passage = generate_text(150, 1)
    texts = [mutate_words(generate_text(400, 2), 3, seed) for seed in range(15)]
    excerpts = [
        passage[rng.randrange(300) : rng.randrange(500, 900)] for _ in range(60)
    ]
    texts += [
        generate_text(seed % 70, seed) + excerpt + generate_text(9, -seed)
        for seed, excerpt in enumerate(excerpts, 100)
    ]
    texts += [
        f"{generate_text(70, seed)} {passage[:500]} {generate_text(70, 2 * seed)}"
        for seed in range(200, 260)
    ]
    texts += [
        "ab" * 300,
        "x" + "ab" * 199,
        "-" * 400,
        "=" * 401,
        generate_text(80, 3) + "é" + generate_text(80, 3) + "è",
    ]
    result_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), length, block_segments
    )
    assert outcome(result_df) == count_every_window(enumerate(texts), length)


def test_searches_edge_case_rows_without_truncation(spark):
    digits = "".join(random.Random(0).choices("0123456789", k=1200))
    long_text = generate_text(100_000, 1)
    rows = [
        *[(1, None), (2, ""), (3, f"a{digits[:400]}b"), (None, f"c{digits[:400]}d")],
        *[
            (4, f"e{digits[400:799]}f"),
            (5, f"g{digits[400:799]}h"),
            (6, digits[800:1000]),
            (7, digits[1000:]),
        ],
        *[
            (8, digits[800:]),
            (9, generate_text(90, 2)),
            (9, generate_text(90, 2)),
            (9, generate_text(90, 3)),
        ],
        *[(10, long_text), (11, long_text[-450:] + "!"), (12, "z" * 100_000)],
    ]
    df = with_clashing_columns(documents(spark, rows), "kept_bytes")
    result_df = remove_repeated_passages(df)
    expected = count_every_window(rows)
    assert result_df.columns == [
        *df.drop("kept_bytes").columns,
        "removed_spans",
        "kept_bytes",
    ]
    assert (3, [(1, 401)], b"ab") in expected and (
        8,
        [],
        digits[800:].encode(),
    ) in expected
    assert outcome(result_df) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, small):
    texts = dict(read_table_rows(small, "documents", "doc_id", "text"))
    assert sorted_rows(repeated_passages(spark, small)) == sorted_rows(
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in count_every_window(texts.items())
    )
