"""Simple tree matching (Yang, 1991) of a page against a tree of template nodes (slots) learned from earlier pages.

Sibling lists are aligned in full. Short lists are compared pairwise. Long lists get the same matching from a dynamic
programming (DP) table that is computed one row at a time, with only a few checkpoint rows kept in memory.
"""

import functools
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from curbpulse.llm.page_trees import Node

# Up to this many sibling pairs, pairwise comparison is faster than setting up arrays.
FEW_PAIRS = 128
KEPT_ROWS = 128


class TemplateNode:
    """A page template node, with page vote counts for its texts and character counts for the node and its subtree."""

    def __init__(self, node: Node):
        self.tag, self.name = node.tag, node.name
        self.children: list[TemplateNode] = []
        self.votes: Counter[str] = Counter()
        self.pages = self.own_chars = self.varying_chars = 0


class Match(NamedTuple):
    """A tree matching: its size, and a map from each matched page child's index to its slot index and subtree match."""

    size: int
    children: dict[int, tuple[int, "Match"]]


NO_MATCH = Match(0, {})


def match_trees(slot: TemplateNode, node: Node) -> Match:
    """Return the maximum matching that preserves tags, parents and sibling order.

    A node scores extra if the slot has already seen its first text block. Sibling names must also match, unless
    neither name occurs on the other side, as with auto-generated names.
    """
    align = (
        _align_few
        if len(slot.children) * len(node.children) <= FEW_PAIRS
        else _align_many
    )
    children = (
        align(slot.children, node.children) if slot.children and node.children else {}
    )
    size = sum(child_match.size for _, child_match in children.values())
    return Match(
        size + 1 + any(block in slot.votes for block in node.blocks[:1]), children
    )


def _align_few(
    slots: list[TemplateNode], nodes: list[Node]
) -> dict[int, tuple[int, Match]]:
    common_names = {slot.name for slot in slots} & {node.name for node in nodes} | {""}

    def match_pair(slot: TemplateNode, node: Node) -> Match:
        names_compatible = slot.name == node.name or common_names.isdisjoint(
            (slot.name, node.name)
        )
        return (
            match_trees(slot, node)
            if slot.tag == node.tag and names_compatible
            else NO_MATCH
        )

    matches = [[match_pair(slot, node) for node in nodes] for slot in slots]
    dp = [[0] * (len(nodes) + 1) for _ in range(len(slots) + 1)]
    for i in reversed(range(len(slots))):
        for j in reversed(range(len(nodes))):
            dp[i][j] = max(
                dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + matches[i][j].size
            )
    children, i, j = {}, 0, 0
    while dp[i][j]:
        if matches[i][j].size and dp[i][j] == dp[i + 1][j + 1] + matches[i][j].size:
            children[j] = i, matches[i][j]
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1
    return children


def _align_many(
    slots: list[TemplateNode], nodes: list[Node]
) -> dict[int, tuple[int, Match]]:
    level = _Level([nodes])
    get_match_sizes = level.sizes_among(slots)
    children, cell = {}, len(nodes)
    for i, next_row in enumerate(
        _iter_suffix_dp_rows(slots, level.floor, get_match_sizes)
    ):
        sizes = get_match_sizes(slots[i])
        row = _compute_dp_row(next_row, sizes)
        while row[cell]:
            if sizes[cell] and row[cell] == next_row[cell - 1] + sizes[cell]:
                children[len(nodes) - cell] = i, match_trees(slots[i], nodes[-cell])
                cell -= 1
                break
            if row[cell] == next_row[cell]:
                break
            cell -= 1
    return children


def _compute_dp_row(row: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the DP row after prepending one slot, given that slot's match size for each cell."""
    return np.maximum.accumulate(
        np.maximum(row, np.concatenate([row[:1], row[:-1]]) + sizes)
    )


def _iter_suffix_dp_rows(
    slots: list[TemplateNode],
    last: np.ndarray,
    get_match_sizes: Callable[[TemplateNode], np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield, for each slot, the DP row of the slots after it.

    Rows are computed in reverse order, so a few are checkpointed and the rest are recomputed.
    """
    if len(slots) == 1:
        yield last
        return
    chunk_size = math.ceil(len(slots) / KEPT_ROWS)
    chunks = [
        slots[start : start + chunk_size] for start in range(0, len(slots), chunk_size)
    ]
    checkpoints = [last]
    for chunk in reversed(chunks[1:]):
        checkpoints.append(
            functools.reduce(
                _compute_dp_row, map(get_match_sizes, reversed(chunk)), checkpoints[-1]
            )
        )
    for chunk in chunks:
        yield from _iter_suffix_dp_rows(chunk, checkpoints.pop(), get_match_sizes)


class _Level:
    """Sibling groups flattened into one row of cells for vectorized comparison with a slot.

    Each group is stored as a sentinel cell followed by its nodes in reverse order. Its totals are offset by a
    ``floor`` that no earlier group can reach, so a single cumulative maximum covers all groups.
    """

    def __init__(self, sibling_groups: Sequence[list[Node]]):
        self._cells = [
            node for siblings in sibling_groups for node in (None, *reversed(siblings))
        ]
        widths = [len(siblings) + 1 for siblings in sibling_groups]
        self._family = np.repeat(np.arange(len(sibling_groups)), widths)
        self._ends = np.cumsum(widths) - 1
        self.floor = self._family << 32
        labels = {
            label for node in self._cells if node for label in (node.tag, node.name)
        }
        self._codes = {label: code for code, label in enumerate(labels, 1)}
        self._tags = np.array(
            [self._codes[node.tag] if node else 0 for node in self._cells], np.int32
        )
        self._names = np.array(
            [self._codes[node.name] if node else 0 for node in self._cells], np.int32
        )
        cells_by_text: dict[str, list[int]] = {}
        for cell, node in enumerate(self._cells):
            if node and node.blocks:
                cells_by_text.setdefault(node.blocks[0], []).append(cell)
        self._places = {text: np.array(cells) for text, cells in cells_by_text.items()}

    @functools.cached_property
    def _below(self) -> "_Level":
        return _Level([node.children for node in self._cells if node and node.children])

    @functools.cached_property
    def _parents(self) -> np.ndarray:
        return np.flatnonzero([bool(node and node.children) for node in self._cells])

    def sizes_among(
        self, slots: list[TemplateNode]
    ) -> Callable[[TemplateNode], np.ndarray]:
        """Return a function that computes the match size between one of these sibling slots and every cell."""
        has_unknown_name = ~np.isin(
            self._names,
            [
                self._codes.get(name, -1)
                for name in {"", *(sibling.name for sibling in slots)}
            ],
        )

        def get_match_sizes(slot: TemplateNode) -> np.ndarray:
            is_compatible = self._names == self._codes.get(slot.name, -1)
            if slot.name:
                name_match_counts = np.bincount(
                    self._family[is_compatible], minlength=len(self._ends)
                )
                is_compatible |= (
                    has_unknown_name & (name_match_counts == 0)[self._family]
                )
            is_compatible &= self._tags == self._codes.get(slot.tag, -1)
            sizes = np.ones(len(is_compatible), np.int64)
            for text in filter(self._places.__contains__, slot.votes):
                sizes[self._places[text]] += 1
            if slot.children and is_compatible[self._parents].any():
                sizes[self._parents] += self._below.totals(slot.children)
            return sizes * is_compatible

        return get_match_sizes

    def totals(self, slots: list[TemplateNode]) -> np.ndarray:
        """Return the size of the best alignment between these sibling slots and each sibling group."""
        row = functools.reduce(
            _compute_dp_row, map(self.sizes_among(slots), reversed(slots)), self.floor
        )
        return (row - self.floor)[self._ends]
