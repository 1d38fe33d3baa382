"""Build suffix arrays by grouping Lyndon prefixes (Baier, 2016) and use them to find repeated byte windows."""

import itertools

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbpulse.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_binary_array,
    concat_ranges,
    find_run_starts,
)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group and previous-smaller pointer (the nearest earlier suffix in a lower group, or -1).

    A group's id is its start index in the suffix array. Suffixes are initially grouped by first symbol, and groups
    are processed in descending order. A group's prefix is appended to the prefixes of the suffixes its members point
    to, which moves those into new groups just above their old ones. The last symbol must be the unique minimum.
    """
    order = np.argsort(symbols, kind="stable")
    bounds = [*find_run_starts(symbols[order]).tolist(), len(order)]
    initial_groups = np.empty(len(order), np.int64)
    initial_groups[order] = np.repeat(bounds[:-1], np.diff(bounds))
    group_ids, order = initial_groups.tolist(), order.tolist()
    members = {start: order[start:end] for start, end in itertools.pairwise(bounds)}
    end_by_group = dict(itertools.pairwise(bounds))
    group_by_end = dict(zip(bounds[1:], bounds))
    prev_smaller = [-1] * len(group_ids)

    current_group = len(group_ids)
    while current_group := group_by_end[current_group]:
        child_counts: dict[int, int] = {}
        for suffix in members.pop(current_group):
            if group_ids[suffix] == current_group:
                # Index -1 is the last suffix, whose group is the lowest, so the search ends there.
                parent = suffix - 1
                while group_ids[parent] >= current_group:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1
        child_counts.pop(-1, None)

        # The more times the prefix is appended to a parent, the higher the parent's new group.
        parents_to_move: dict[tuple[int, int], list[int]] = {}
        for parent, count in child_counts.items():
            parents_to_move.setdefault((-count, group_ids[parent]), []).append(parent)
        for (_, old_group), parents in sorted(parents_to_move.items()):
            end = end_by_group[old_group]
            new_group = end - len(parents)
            if new_group > old_group:
                (
                    end_by_group[old_group],
                    end_by_group[new_group],
                    group_by_end[new_group],
                    group_by_end[end],
                ) = (new_group, end, old_group, new_group)
                members[new_group] = sorted(parents)
                for parent in parents:
                    group_ids[parent] = new_group
    return group_ids, prev_smaller


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of non-negative ``symbols`` in lexicographic order, without recursion."""
    group_ids, prev_smaller = _group_by_lyndon_prefix(
        np.append(symbols.astype(np.int64), -1)
    )
    suffix_array = [len(symbols)] * len(group_ids)
    next_free = list(range(len(group_ids)))
    is_placed = [False] * len(symbols) + [True]

    # The suffixes whose Lyndon prefix ends just before the next smallest suffix come next in their groups.
    for next_smallest in suffix_array:
        suffix = next_smallest - 1
        while not is_placed[suffix]:
            is_placed[suffix] = True
            suffix_array[next_free[group_ids[suffix]]] = suffix
            next_free[group_ids[suffix]] += 1
            suffix = prev_smaller[suffix]
    return np.array(suffix_array[1:], np.int64)


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Return an integer code for each row of a byte matrix. Equal rows get the same code."""
    return distinct(
        to_binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    )[1]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, pivots: np.ndarray, length: int, stride: int
) -> np.ndarray:
    """Return the sorted start positions of all ``length``-byte windows that occur more than once in the segments.

    The suffix array is built over symbols of ``stride`` bytes, aligned to each segment's pivot, so equal windows
    must have the same alignment relative to their pivots; this always holds for a stride of 1. Adjacent suffix array
    entries identify equal runs of whole symbols, and a window's leading and trailing bytes are compared directly.
    """
    num_core_symbols = (length - stride + 1) // stride
    margin = length - num_core_symbols * stride
    aligned_starts = offsets[:-1] + pivots % stride
    symbol_counts = (offsets[1:] - aligned_starts) // stride
    segment_ids = lengths_to_segment_ids(symbol_counts)
    symbol_starts = aligned_starts[segment_ids] + stride * concat_ranges(
        0, symbol_counts
    )
    padded = np.pad(data, (stride, length))
    symbols = _factorize_rows(
        sliding_window_view(padded, stride)[symbol_starts + stride]
    )

    suffix_array = build_suffix_array(symbols)
    suffix_array = suffix_array[
        suffix_array + num_core_symbols
        <= lengths_to_offsets(symbol_counts)[segment_ids[suffix_array] + 1]
    ]
    matching_ranks = np.arange(1, len(suffix_array))
    for step in range(num_core_symbols):
        matching_ranks = matching_ranks[
            symbols[suffix_array[matching_ranks] + step]
            == symbols[suffix_array[matching_ranks - 1] + step]
        ]
    matches_previous = np.zeros(len(suffix_array) + 1, bool)
    matches_previous[matching_ranks] = True
    has_duplicate_core = matches_previous[:-1] | matches_previous[1:]
    run_ids = np.cumsum(~matches_previous[:-1])[has_duplicate_core]
    candidates = suffix_array[has_duplicate_core]

    core_starts = symbol_starts[candidates]
    segment_starts = offsets[segment_ids[candidates]]
    segment_ends = offsets[segment_ids[candidates] + 1]
    leading_bytes = sliding_window_view(padded, stride)[core_starts]
    trailing_bytes = sliding_window_view(padded, margin)[
        core_starts + (num_core_symbols + 1) * stride
    ]
    comparison_keys = np.hstack(
        [leading_bytes, run_ids[:, None].view(np.uint8), trailing_bytes]
    )
    is_repeated = np.zeros(len(data), bool)
    for shift in range(stride):
        in_bounds = (core_starts - shift >= segment_starts) & (
            core_starts - shift + length <= segment_ends
        )
        window_codes = _factorize_rows(
            comparison_keys[
                in_bounds, stride - shift : stride - shift + run_ids.itemsize + margin
            ]
        )
        is_repeated[
            core_starts[in_bounds][np.bincount(window_codes)[window_codes] > 1] - shift
        ] = True
    return np.flatnonzero(is_repeated)
