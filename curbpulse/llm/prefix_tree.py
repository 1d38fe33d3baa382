"""A trie of globally ordered token sets, with batched Jaccard similarity search."""

import itertools
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from curbpulse.llm.arrays import lengths_to_segment_ids

# Limits the size of the token-by-probe membership matrix.
CELLS_PER_TRAVERSAL = 1 << 22


class Node(NamedTuple):
    """A path-compressed trie node. Its tokens are stored as ranks in the tree's sorted vocabulary."""

    tokens: np.ndarray
    ending: list[int]
    most_remaining: int
    smallest_size: int
    children: list["Node"]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class PrefixTree:
    """An index of token sets, each sorted ascending. A set's size may also count omitted tokens unique to that set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._sizes = sizes
        self._tokens = np.unique(np.concatenate(sets), return_counts=True)[0]
        paths = [np.searchsorted(self._tokens, tokens) for tokens in sets]
        order = sorted(
            range(len(sets)), key=lambda set_idx: paths[set_idx].astype(">u4").tobytes()
        )
        prefix_lengths = [
            _common_prefix_length(paths[left], paths[right])
            for left, right in itertools.pairwise(order)
        ]
        lengths = [len(paths[set_idx]) for set_idx in order]
        sizes = sizes[order].tolist()

        self._roots: list[Node] = []
        stack = [(self._roots, 0, len(order), 0)]
        while stack:
            siblings, lo, hi, parent_depth = stack.pop()
            depth = min(prefix_lengths[lo : hi - 1], default=lengths[lo])
            child_start = lo + lengths[lo:hi].count(depth)
            max_remaining = max(lengths[lo:hi]) - depth
            min_size = min(sizes[lo:hi])
            node = Node(
                paths[order[lo]][parent_depth:depth],
                order[lo:child_start],
                max_remaining,
                min_size,
                [],
            )
            siblings.append(node)
            splits = [
                i
                for i in range(child_start, hi)
                if i == child_start or prefix_lengths[i - 1] == depth
            ]
            stack.extend(
                (node.children, start, end, depth)
                for start, end in itertools.pairwise([*splits, hi])
            )

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a boolean set-by-probe matrix marking pairs with Jaccard similarity of at least ``threshold``."""
        batch_size = max(1, CELLS_PER_TRAVERSAL // len(self._tokens))
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(probes), batch_size)
        )
        return np.hstack(
            [
                self._traverse(probes[batch], sizes[batch], threshold)
                for batch in batches
            ]
        )

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * (threshold.denominator + threshold.numerator)
                >= size_sum * threshold.numerator
            )

        tokens = np.concatenate(probes)
        ranks = np.searchsorted(self._tokens, tokens)
        in_vocab = self._tokens.take(ranks, mode="clip") == tokens
        membership = np.zeros((len(self._tokens), len(probes)), np.int32)
        membership[
            ranks[in_vocab],
            lengths_to_segment_ids([len(probe) for probe in probes])[in_vocab],
        ] = 1
        cumulative_counts = membership.cumsum(axis=0, dtype=np.int32)
        remaining = cumulative_counts[-1] - cumulative_counts

        links = np.zeros((len(self._sizes), len(probes)), bool)
        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.tokens):
                # All sets in this subtree share the overlap so far. It can grow by at most the shorter remainder.
                overlap = (
                    overlap
                    + membership[node.tokens].sum(axis=0, dtype=np.int32)[active]
                )
                max_overlap = overlap + np.minimum(
                    remaining[node.tokens[-1], active], node.most_remaining
                )
                can_match = meets_threshold(
                    max_overlap, sizes[active] + node.smallest_size
                )
                active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_idx in node.ending:
                    links[set_idx, active] = meets_threshold(
                        overlap, sizes[active] + self._sizes[set_idx]
                    )
                stack.extend((child, active, overlap) for child in node.children)
        return links
