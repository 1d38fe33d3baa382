"""Approximate passage matching with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

An edit changes at most ``q`` of a passage's q-grams and shifts the others by at most one diagonal. If a passage
of ``w`` characters matches with at most ``k`` edits, at least ``w + 1 - q * (k + 1)`` of its q-grams therefore
fall on ``k + 1`` adjacent diagonals (the q-gram lemma). Hits are counted in overlapping diagonal bands, and only
bands that reach this threshold are aligned. There are no false negatives within the maximum edit distance.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from curbpulse.llm.arrays import (
    decode_code_points,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
    unpack_strings,
)

SPACE = ord(" ")
SIEVE_BITS = 20
HITS_PER_STEP = 1 << 18
ALIGNMENTS_PER_STEP = 1 << 13
ROWS_PER_CHECK = 8


class MatchTolerance(NamedTuple):
    """Match criteria: a ``window`` of an item matches if at most ``error_rate`` of its characters are edited.

    Windows start every ``stride`` characters, and the last one is aligned to the end of the item. A shorter item
    is a single window, with its edit distance capped so that at least one q-gram stays intact. Items shorter than
    ``q`` never match.
    """

    window: int = 80
    stride: int = 8
    error_rate: float = 0.1
    q: int = 8


class NormalizedTexts(NamedTuple):
    """Case-folded texts with each run of non-alphanumeric characters collapsed to a single space."""

    symbols: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray

    def origin(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalized symbol positions back to offsets in the original texts."""
        return (
            self.origins[positions.clip(self.offsets[text], self.offsets[text + 1] - 1)]
            - self.original_offsets[text]
        )


def fold(texts: pa.Array) -> NormalizedTexts:
    """Case-fold strings and collapse separators. The input must not contain nulls."""
    code_points = decode_code_points(unpack_strings(texts)[0])
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    char_map = np.full(max(0x80, code_points.max(initial=0) + 1), SPACE, np.uint32)
    for code_point in [
        *range(0x80),
        *pd.unique(code_points[code_points >= 0x80]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LMN":
            char_map[code_point] = ord(chr(code_point).casefold()[0])
    symbols = char_map.take(code_points)
    is_word_char = symbols != SPACE
    follows_word_char = np.concatenate([[False], is_word_char])
    follows_word_char[offsets] = False
    origins = np.flatnonzero(is_word_char | follows_word_char[:-1])
    return NormalizedTexts(
        symbols[origins], np.searchsorted(origins, offsets), origins, offsets
    )


class PassageIndex:
    """In-memory index of the q-grams and windows of a bounded set of items."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        window, stride, error_rate, q = tolerance
        self._q, (self._symbols, offsets, *_) = q, fold(items)
        lengths = np.diff(offsets)
        lengths[lengths > 0] -= self._symbols[offsets[1:][lengths > 0] - 1] == SPACE
        self._item_at = lengths_to_segment_ids(np.diff(offsets))

        widths = np.minimum(lengths, window)
        self.n_windows = np.where(widths >= q, -((widths - lengths) // stride) + 1, 0)
        self._budget = np.minimum(
            (widths * error_rate + 1e-9).astype(np.int64), widths // q - 1
        )
        self._needed = widths + 1 - q * (self._budget + 1)
        item_idx = lengths_to_segment_ids(self.n_windows)
        self._starts = offsets[item_idx] + np.minimum(
            concat_ranges(0, self.n_windows) * stride, (lengths - widths)[item_idx]
        )
        self._ends = self._starts + widths[item_idx]
        self._bin_width = int(self._budget.max(initial=0)) + 1
        self._reach = window + self._bin_width

        positions = concat_ranges(offsets[:-1], np.maximum(lengths - q + 1, 0))
        hashes = hash_ngrams(self._symbols, q)[positions]
        grams, self._counts = np.unique(hashes, return_counts=True)
        self._grams, self._first, self._places = (
            pd.Index(grams),
            lengths_to_offsets(self._counts),
            positions[np.argsort(hashes)],
        )
        self._sieve = np.zeros(1 << SIEVE_BITS, bool)
        self._sieve[grams >> (32 - SIEVE_BITS)] = True

    def search(self, texts: pa.Array) -> pa.Table | None:
        """Return one row per matching pair of ``text`` and ``item`` indices, or None if nothing matches.

        Each row has the number of matched ``windows``, their minimum ``edits``, and the ``start`` and ``end`` of
        the span that covers them in the original text.
        """
        normalized, alignments = fold(texts), []
        for text_pos, item_pos in self._hits(normalized.symbols):
            regions = self._regions(normalized, text_pos, item_pos)
            for batch_start in range(0, regions.shape[1], ALIGNMENTS_PER_STEP):
                alignments.append(
                    self._align(
                        normalized,
                        *regions[:, batch_start : batch_start + ALIGNMENTS_PER_STEP]
                    )
                )
        if not any(alignments):
            return None
        # Deduplicate matches from overlapping bands. Keep the best alignment, as a band may truncate the match.
        matches = pa.concat_tables(alignments).sort_by(
            [(name, "ascending") for name in ("text", "window", "edits", "end")]
        )
        best_matches = matches.take(
            find_run_starts(matches["text"].to_numpy(), matches["window"].to_numpy())
        )
        aggregations = [
            ("window", "count"),
            ("edits", "min"),
            ("start", "min"),
            ("end", "max"),
        ]
        summary = best_matches.group_by(["text", "item"], use_threads=False).aggregate(
            aggregations
        )
        return summary.rename_columns(
            ["text", "item", "windows", "edits", "start", "end"]
        )

    def _hits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of shared q-grams, in bounded batches that overlap by a full match length."""
        hashes = hash_ngrams(symbols, self._q)
        text_pos = np.flatnonzero(self._sieve.take(hashes >> (32 - SIEVE_BITS)))
        gram_idx = self._grams.get_indexer(hashes[text_pos])
        text_pos = text_pos[gram_idx >= 0]
        gram_idx = gram_idx[gram_idx >= 0]
        counts = self._counts[gram_idx]
        batch_starts = find_run_starts(lengths_to_offsets(counts)[:-1] // HITS_PER_STEP)
        for start, end in zip(batch_starts, [*batch_starts[1:], len(text_pos)]):
            batch = slice(
                start, np.searchsorted(text_pos, text_pos[end - 1] + self._reach)
            )
            yield np.repeat(text_pos[batch], counts[batch]), self._places[
                concat_ranges(self._first[gram_idx[batch]], counts[batch])
            ]

    def _regions(
        self, normalized: NormalizedTexts, text_pos: np.ndarray, place: np.ndarray
    ) -> np.ndarray:
        """Return the text, window and band of each candidate region that meets the q-gram threshold.

        ``place`` holds each hit's position in the indexed items. Band ``b`` spans bins ``b`` and ``b + 1``.
        """
        item_idx = self._item_at[place]
        bins = (text_pos - place) // self._bin_width

        # Most hits are isolated. Prune them cheaply with hashed counters per item and bin, which never undercount.
        n_buckets = 2 << len(text_pos).bit_length()
        bucket = ((item_idx * 0x9E3779B1 + bins) & (n_buckets - 1)) + 1
        counters = np.bincount(bucket, minlength=n_buckets + 2)
        is_candidate = (
            counters[bucket] + np.maximum(counters[bucket - 1], counters[bucket + 1])
            >= self._needed[item_idx]
        )
        text_pos = text_pos[is_candidate]
        place = place[is_candidate]
        bins = bins[is_candidate]

        first_window = np.searchsorted(self._ends, place + self._q)
        window_counts = np.searchsorted(self._starts, place, "right") - first_window
        text_idx = np.searchsorted(normalized.offsets, text_pos, "right") - 1
        votes = np.stack(
            [
                np.repeat(text_idx, window_counts),
                concat_ranges(first_window, window_counts),
                np.repeat(bins, window_counts),
            ]
        )
        votes = np.hstack([votes, votes - [[0], [0], [1]]])
        votes = votes[:, np.lexsort(votes)]
        run_starts = find_run_starts(*votes)
        min_hits = self._needed[self._item_at[self._starts[votes[1, run_starts]]]]
        return votes[
            :, run_starts[np.diff(run_starts, append=votes.shape[1]) >= min_hits]
        ]

    def _align(
        self,
        normalized: NormalizedTexts,
        text: np.ndarray,
        window: np.ndarray,
        band: np.ndarray,
    ) -> pa.Table:
        """Compute the banded edit distance for each region and return those within the window's edit limit.

        Each dynamic programming cell encodes ``edits * n_diagonals`` plus the alignment's starting diagonal.
        Every ``ROWS_PER_CHECK`` rows, regions whose cells all exceed the limit are pruned.
        """
        n_diagonals = 2 * self._bin_width
        start = self._starts[window]
        regions = np.stack(
            [
                text,
                window,
                start,
                self._ends[window] - start,
                start + band * self._bin_width,
            ]
        )
        text, window, start, width, band_start = regions
        edit_cost = np.int32(n_diagonals)
        cells = np.repeat(
            np.arange(n_diagonals, dtype=np.int32)[:, None], len(text), axis=1
        )
        for first_row in range(0, width.max(), ROWS_PER_CHECK):
            text_pos = (
                band_start
                + np.arange(first_row, first_row + ROWS_PER_CHECK + n_diagonals)[
                    :, None
                ]
            )
            in_bounds = (text_pos >= normalized.offsets[text]) & (
                text_pos < normalized.offsets[text + 1]
            )
            text_symbols = normalized.symbols.take(text_pos, mode="clip") * in_bounds
            for row in range(ROWS_PER_CHECK):
                item_symbols = self._symbols.take(start + first_row + row, mode="clip")
                next_cells = (
                    cells
                    + (text_symbols[row : row + n_diagonals] != item_symbols)
                    * edit_cost
                )
                np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
                for gap in (
                    1 << power for power in range(self._bin_width.bit_length())
                ):
                    np.minimum(
                        next_cells[gap:],
                        next_cells[:-gap] + gap * edit_cost,
                        out=next_cells[gap:],
                    )
                cells = np.where(first_row + row < width, next_cells, cells)
            within_limit = (
                cells.min(axis=0) // n_diagonals <= self._budget[self._item_at[start]]
            )
            regions = regions.compress(within_limit, axis=1)
            cells = cells.compress(within_limit, axis=1)
            text, window, start, width, band_start = regions
        edits, start_diagonal = np.divmod(
            cells.min(axis=0).astype(np.int64), n_diagonals
        )
        columns = {
            "text": text,
            "item": self._item_at[start],
            "window": window,
            "edits": edits,
            "start": normalized.origin(text, band_start + start_diagonal),
            "end": normalized.origin(
                text, band_start + width + cells.argmin(axis=0) - 1
            )
            + 1,
        }
        return pa.table(columns)
