"""Test the q-gram filter against brute-force edit distance, and decontamination on injected benchmark leaks."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from curbpulse.llm import qgram_filter
from curbpulse.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    iter_benchmark_blocks,
)
from curbpulse.llm.qgram_filter import PassageIndex, MatchTolerance
from curbpulse.llm.queries import benchmark_leaks
from curbpulse.sources.tables import create_small_table
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, generate_text(40, 1)),
    (2, generate_text(60, 2)),
    (2, generate_text(60, 2)),
    (None, generate_text(9, 3)),
    (4, None),
    (5, ""),
    (6, "ba"),
]
FIRST = BENCHMARK_ITEMS[0][1]
SECOND = BENCHMARK_ITEMS[1][1]
NAMELESS = BENCHMARK_ITEMS[3][1]
# doc_id, text, expected leaked item IDs. The benchmark excerpts are deliberately corrupted.
CASES = [
    (1, f"Intro: {FIRST}. End", [1]),
    (2, "!! ".join(SECOND.upper().split()), [2]),
    (3, "".join("x" if i % 15 == 7 else char for i, char in enumerate(FIRST)), [1]),
    (4, generate_text(100_000, 9) + SECOND[100:200], [2]),
    (None, f"{NAMELESS} {FIRST}", [None, 1]),
    (5, FIRST, [1]),
    (5, FIRST, [1]),
    (5, generate_text(50, 10), []),
    (6, FIRST[:50] + generate_text(50, 11), []),
    (7, None, []),
    (8, "", []),
]


def min_edit_distance(pattern: str, text: str) -> int:
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def corrupt_text(text: str, rng: random.Random) -> str:
    chars = list(text)
    for _ in range(rng.randrange(len(text) // 4 + 1)):
        i = rng.randrange(len(chars))
        chars[i] = rng.choice(["", "x", chars[i] + "y"])
    return "".join(chars)


@pytest.mark.parametrize("hits_per_step", [50, qgram_filter.HITS_PER_STEP])
@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(20, 3, 0.2, 3), MatchTolerance(12, 1, 0.0, 5)],
)
def test_filter_finds_exactly_the_windows_within_max_edit_distance(
    monkeypatch, tolerance, hits_per_step
):
    monkeypatch.setattr(qgram_filter, "HITS_PER_STEP", hits_per_step)
    rng, (window, stride, error_rate, q) = random.Random(hits_per_step), tolerance
    items = [
        "".join(rng.choices("abcd", k=rng.randint(2, window * 3 // 2)))
        for _ in range(6)
    ] + ["a" * window]
    noise = [
        "".join(rng.choices("abcd", k=rng.choice([0, 0, 5, 30]))) for _ in range(31)
    ]
    texts = [
        prefix + corrupt_text(rng.choice(items), rng) + suffix
        for prefix, suffix in zip(noise, noise[1:])
    ]
    expected = []
    for item_index, item in enumerate(items):
        width = min(window, len(item))
        starts = {*range(0, len(item) - width, stride), len(item) - width}
        for row_index, text in enumerate(texts):
            distances = [
                min_edit_distance(item[start : start + width], text) for start in starts
            ]
            if match_distances := [
                d
                for d in distances
                if d <= min(int(width * error_rate + 1e-9), width // q - 1)
            ]:
                expected.append(
                    (row_index, item_index, len(match_distances), min(match_distances))
                )
    matches = PassageIndex(pa.array(items), tolerance).search(pa.array(texts))
    assert sorted(tuple(row.values())[:4] for row in matches.to_pylist()) == sorted(
        expected
    )


def test_matches_do_not_cross_document_boundaries():
    assert (
        PassageIndex(pa.array([FIRST[:80]]), MatchTolerance()).search(
            pa.array([FIRST[:40], FIRST[40:80]])
        )
        is None
    )


@pytest.mark.parametrize("block_chars", [400, 10_000])
def test_flags_edge_case_rows_regardless_of_block_size(spark, block_chars):
    docs_df = with_clashing_columns(
        documents(spark, [case[:2] for case in CASES]), "item_id", "leaks"
    )
    benchmark_df = with_clashing_columns(
        create_small_table(spark, BENCHMARK_ITEMS, "item_id bigint, text string"),
        "doc_id",
    )
    rows = flag_contaminated(docs_df, benchmark_df, block_chars=block_chars).collect()
    assert sorted_rows(
        (row.doc_id, row.contaminated, [leak.item_id for leak in row.leaks])
        for row in rows
    ) == (
        sorted_rows((doc_id, bool(item_ids), item_ids) for doc_id, _, item_ids in CASES)
    )
    assert [tuple(row.leaks[0]) for row in rows if row.doc_id == 1] == [
        (1, 1.0, 0, 7, 7 + len(FIRST))
    ]


def test_benchmark_blocks_are_size_bounded_and_deduplicated(spark, both_routes):
    items = [(item_id, generate_text(12, item_id)) for item_id in range(30)] + [
        (None, generate_text(400, 30))
    ]
    benchmark_df = create_small_table(
        spark, items + items[:1] * 500, "item_id bigint, text string"
    ).repartition(3)
    blocks = [
        [tuple(item.values()) for item in block.to_pylist()]
        for block in iter_benchmark_blocks(benchmark_df, 500)
    ]
    assert sorted_rows(item for block in blocks for item in block) == sorted_rows(items)
    assert all(
        sum(sorted(len(text) for _, text in block)[:-1]) <= 500 for block in blocks
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = with_clashing_columns(documents(spark, [case[:2] for case in CASES]))
    benchmark_df = create_small_table(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(
        case[:2] for case in CASES if not case[2]
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(CASES)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize_text(text) for (text,) in read_table_rows(medium, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_table_rows(medium, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(benchmark_leaks(spark, medium).select("doc_id", "contaminated").collect())
        == expected
    )
