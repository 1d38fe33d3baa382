"""Tests for the prefix-tree join and connected components against a brute-force all-pairs reference."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbpulse.llm import jaccard_join
from curbpulse.llm.components import connected_components, find_local_roots
from curbpulse.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from curbpulse.llm.prefix_tree import PrefixTree
from curbpulse.llm.queries import near_copies
from curbpulse.sources.tables import create_small_table
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    mutate_words,
    read_table_rows,
    with_clashing_columns,
)

SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=15,
)


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            roots if low == high else [low if root == high else root for root in roots]
        )
    return roots


def compare_all_pairs(rows, n=5, threshold=Fraction(3, 4)) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    doc_words = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            b" ".join(words[i : i + n])
            for i in range(max(len(words) - n + 1, bool(words)))
        }
        for words in doc_words
    ]
    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(rows)), 2)
        if (overlap := len(shingles[i] & shingles[j]))
        and overlap >= threshold * (len(shingles[i]) + len(shingles[j]) - overlap)
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    roots = find_connected_components(len(rows), edges)
    return sorted_rows(
        (rows[i][0], len(shingles[i]), rows[roots[i]][0], degrees[i])
        for i in range(len(rows))
    )


@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]))
def test_prefix_tree_matches_exact_jaccard_similarity(
    indexed_sets, probe_sets, threshold
):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens, _ in sets], np.array(
            [len(tokens) + unshared for tokens, unshared in sets]
        )

    assert PrefixTree(*to_arrays(indexed_sets)).similar(
        *to_arrays(probe_sets), threshold
    ).tolist() == [
        [
            len(indexed & probe)
            >= threshold * (len(indexed | probe) + unshared + probe_unshared)
            for probe, probe_unshared in probe_sets
        ]
        for indexed, unshared in indexed_sets
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*itertools.pairwise(chain), *((99, leaf) for leaf in range(40, 100))]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = find_connected_components(200, edges)
    assert find_local_roots(200, *np.array(edges).T).tolist() == expected
    components_df = connected_components(
        create_small_table(spark, edges, "one bigint, other bigint")
    )
    assert sorted_rows(components_df) == sorted_rows(
        pair for pair in enumerate(expected) if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "n, threshold, tile_tokens", [(5, 0.75, 20_000), (2, 0.5, 1 << 18)]
)
def test_join_matches_brute_force_with_skew_chains_and_boilerplate(
    spark, n, threshold, tile_tokens
):
    words = generate_text(300, 1).split()
    boilerplate = generate_text(40, 2)
    texts = [mutate_words(generate_text(120, 3), seed % 6, seed) for seed in range(150)]
    texts += [" ".join(words[start : start + 80]) for start in range(0, 200, 8)]
    texts += [
        f"{boilerplate} {generate_text(seed % 30, seed)}" for seed in range(100, 200)
    ]
    texts += [
        " ".join(random.Random(seed).choices("ab", k=seed % 40)) for seed in range(150)
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), n, threshold, tile_tokens
    )
    assert sorted_rows(groups_df) == compare_all_pairs(
        enumerate(texts), n, Fraction(threshold)
    )


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_tiled = jaccard_join.tiled

    def tiled_spy(*args):
        tile_row_counts.append((tiles_df := original_tiled(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "tiled", tiled_spy)
    base_text = generate_text(200, 1)
    groups_df = find_near_duplicate_groups(
        documents(
            spark, [(seed, mutate_words(base_text, 2, seed)) for seed in range(6000)]
        )
    )
    assert sorted_rows(groups_df.groupBy("component_id", "n_links").count()) == [
        (0, 5999, 6000)
    ]
    assert tile_row_counts == [0]


def test_assigns_components_to_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "One TWO"),
            (5, "one\ttwo "),
            (6, "É"),
            (7, "é"),
            (None, "one two"),
        ],
        *[
            (-8, "a b c d e f g"),
            (9, "a b c d e f g h"),
            (10, "b c d e f g h i j"),
            (None, "no id and alone"),
        ],
        *[
            (11, "twice"),
            (11, "twice"),
            (11, "same id"),
            (12, long_text),
            (13, mutate_words(long_text, 1000, 1)),
        ],
    ]
    expected = compare_all_pairs(rows)
    assert {(9, 4, -8, 1), (2, 0, 2, 0), (None, 1, 4, 2)} <= set(expected)
    assert (
        sorted_rows(
            find_near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
        )
        == expected
    )


def test_deduplication_keeps_first_row_per_group_and_all_columns(spark):
    rows = [
        (3, generate_text(90, 1)),
        (2, mutate_words(generate_text(90, 1), 1, 1)),
        (4, generate_text(90, 2)),
        (5, None),
        (6, None),
    ]
    df = with_clashing_columns(documents(spark, rows), "root")
    assert sorted_rows(drop_near_duplicates(df)) == sorted_rows(
        df.filter("doc_id != 3")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_copies_query_matches_brute_force(spark, small):
    assert sorted_rows(near_copies(spark, small)) == compare_all_pairs(
        read_table_rows(small, "documents", "doc_id", "text")
    )
