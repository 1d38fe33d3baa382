"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank * width + i`` for the pair starting at position ``i``, and each internal node holds the
minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves,
each in logarithmic time. Merging stops when the root no longer identifies a mergeable pair.
"""

import numpy as np
import pandas as pd

from curbpulse.llm.arrays import lengths_to_offsets, concat_ranges

# Short words are common, so their merges are vectorized with NumPy. Longer words are rare and merged one at a time.
LOCKSTEP_BYTES = 256
LOCKSTEP_LEAVES = 1 << 17

GAP = -1


class MergeRules:
    """BPE merge table: token id pairs in rank order, and the token each pair merges into."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        last_rank_by_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        table = np.array(rules, np.int64).reshape(-1, 3)[
            sorted(last_rank_by_pair.values())
        ]
        self.pairs = pd.Index(self.key(table[:, 0], table[:, 1]))
        self.results = table[:, 2]
        self.never = len(table)

    @staticmethod
    def key(left, right):
        """Pack a pair of ids (scalars or arrays) into one integer key, which is negative if either id is ``GAP``."""
        return left << 24 | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``never`` if it has no merge rule."""
        indices = self.pairs.get_indexer(self.key(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(indices < 0, self.never, indices)


def _build_trees(tokens: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Build one segment tree per row of tokens, with its root at index 1."""
    num_rows, width = tokens.shape
    trees = np.empty((num_rows, 2 * width), np.int64)
    trees[:, width:] = rules.ranks(
        tokens, np.roll(tokens, -1, axis=1)
    ) * width + np.arange(width)
    while width > 1:
        children = trees[:, width : 2 * width]
        width //= 2
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    return trees


def _merge_in_lockstep(grid: np.ndarray, rules: MergeRules) -> None:
    """Merge all rows in place, one merge per unfinished row per step. Each row must end with at least one ``GAP``."""
    num_rows, width = grid.shape
    tokens = grid.ravel()
    trees = _build_trees(grid, rules).ravel()
    indices = np.arange(grid.size).reshape(grid.shape)
    next_idx = np.roll(indices, -1, axis=1).ravel()
    prev_idx = np.roll(indices, 1, axis=1).ravel()
    row_starts = np.arange(num_rows) * width
    while len(
        row_starts := row_starts[trees[2 * row_starts + 1] < rules.never * width]
    ):
        rank, position = np.divmod(trees[2 * row_starts + 1], width)
        left = row_starts + position
        before, right = prev_idx[left], next_idx[left]
        after = next_idx[right]
        tokens[left], tokens[right] = rules.results[rank], GAP
        next_idx[left], prev_idx[after] = after, left
        changed = np.stack([before, left, right])
        node = changed - row_starts + width
        value = rules.ranks(tokens[changed], tokens[next_idx[changed]]) * width
        tree_starts = 2 * row_starts
        trees[tree_starts + node] = value + changed - row_starts
        for _ in range(width.bit_length() - 1):
            child = tree_starts + node
            node >>= 1
            trees[tree_starts + node] = np.minimum(trees[child], trees[child ^ 1])


def _merge_sequentially(grid: np.ndarray, rules: MergeRules) -> None:
    """Merge rows in place one at a time. Used for a few long rows, where NumPy's per-step overhead would dominate."""
    width = grid.shape[1]
    rank_by_key = dict(zip(rules.pairs.tolist(), range(rules.never)))
    results = rules.results.tolist()
    for row in grid:
        tokens = row.tolist()
        tree = _build_trees(row[None], rules)[0].tolist()
        next_idx = [*range(1, width), 0]
        prev_idx = [width - 1, *range(width - 1)]
        while tree[1] < rules.never * width:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            after = next_idx[right]
            tokens[left], tokens[right] = results[rank], GAP
            next_idx[left], prev_idx[after] = after, left
            for leaf in (prev_idx[left], left, right):
                value = (
                    rank_by_key.get(
                        rules.key(tokens[leaf], tokens[next_idx[leaf]]), rules.never
                    )
                    * width
                    + leaf
                )
                node = width + leaf
                while node and tree[node] != value:
                    tree[node] = value
                    value = min(value, tree[node ^ 1])
                    node = node >> 1
        row[:] = tokens


def merge_words(
    tokens: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to each word and return the new tokens and offsets. ``GAP`` tokens in the input are dropped."""
    tokens, lengths = tokens.copy(), np.diff(offsets)
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        merge = _merge_in_lockstep if width <= LOCKSTEP_BYTES else _merge_sequentially
        word_indices = np.flatnonzero(widths == width)
        batch_size = max(1, LOCKSTEP_LEAVES // width)
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            token_indices = concat_ranges(offsets[batch], lengths[batch])
            token_mask = np.arange(width) < lengths[batch, None]
            grid = np.full(token_mask.shape, GAP, np.int64)
            grid[token_mask] = tokens[token_indices]
            merge(grid, rules)
            tokens[token_indices] = grid[token_mask]
    keep_mask = tokens != GAP
    return tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets]
