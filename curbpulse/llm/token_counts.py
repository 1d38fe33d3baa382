"""Count tokens under a unigram vocabulary using dynamic programming over a trie.

Each task inserts the distinct pre-tokens of a batch of texts into a trie, one level at a time. A node's forward
score, the log-probability of the best segmentation of its prefix, is computed once for all pre-tokens with that
prefix. A pre-token's terminal node gives its token count, and a text's count is the sum over its pre-tokens.
Tokens are never materialized, and no shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import (
    distinct,
    lengths_to_segment_ids,
    to_binary_array,
    unpack_strings,
)
from curbpulse.llm.kernels import map_texts
from curbpulse.llm.rows import TEXT, flatten_struct

COUNTS_TYPE = "struct<n_pretokens: bigint, n_tokens: bigint, log_probability: double>"
COUNTING_SLICE_BYTES = 1 << 22

SPACE_MARK = "▁"
# An out-of-vocabulary character scores this much below the rarest piece and falls back to one token per byte.
FALLBACK_PENALTY = 10.0


class UnigramVocabulary:
    """A vocabulary of pieces and their log-probabilities. Spaces may be written literally or as U+2581."""

    def __init__(self, scores: Mapping[str, float]):
        fallback_score = min(scores.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {
            bytes([byte]): 0.0 if byte & 0xC0 == 0x80 else fallback_score
            for byte in range(256)
        }
        pieces |= {
            piece.replace(SPACE_MARK, " ").encode(): score
            for piece, score in scores.items()
        }
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        state_by_prefix = {
            prefix: state for state, prefix in enumerate([*prefixes, b""])
        }

        # Each state is a prefix of some piece. State -1 is the dead state, for bytes that match no prefix.
        self._start = state_by_prefix[b""]
        self._steps = pd.Index(
            [state_by_prefix[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._scores = np.array(
            [*(pieces.get(prefix, -np.inf) for prefix in prefixes), -np.inf]
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Self:
        """Load a vocabulary from a SentencePiece model file.

        BPE models store ranks instead of probabilities. Their probabilities are estimated from the ranks using
        Zipf's law, so the counts only approximate those of the original tokenizer.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        ids.sort(key=model.get_score, reverse=True)
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(dict(zip(model.id_to_piece(ids), scores.tolist())))

    def segment(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each pre-token's best segmentation. Ties favor the longer last piece."""
        data, offsets = unpack_strings(pretokens)
        final_counts = np.zeros(len(pretokens), np.int64)
        final_scores = np.zeros(len(pretokens))
        active_ids = np.flatnonzero(np.diff(offsets))
        positions = offsets[active_ids]
        nodes = np.zeros(len(active_ids), np.int64)

        # One row per trie node at the current level, and one column per ancestor where an unfinished piece may start.
        states = np.full((1, 1), self._start)
        scores = np.zeros((1, 1))
        counts = np.zeros((1, 1), np.int64)
        while len(active_ids):
            nodes, edges = pd.factorize(nodes * 256 + data[positions])
            parents, edge_bytes = np.divmod(edges, 256)
            states = states[parents]
            scores = scores[parents]
            counts = counts[parents]
            is_live = states >= 0
            states[is_live] = self._steps.get_indexer(
                (states * 256 + edge_bytes[:, None])[is_live]
            )
            candidate_scores = scores + self._scores[states]
            best_idx = np.arange(len(edges)), candidate_scores.argmax(axis=1)
            forward_scores = candidate_scores[best_idx]
            token_counts = counts[best_idx] + 1

            is_done = positions + 1 == offsets[active_ids + 1]
            final_counts[active_ids[is_done]], final_scores[active_ids[is_done]] = (
                token_counts[nodes[is_done]],
                forward_scores[nodes[is_done]],
            )
            active_ids = active_ids[~is_done]
            positions = positions[~is_done] + 1
            nodes = nodes[~is_done]
            has_live_state = (states >= 0).any(axis=0)
            states = np.column_stack(
                [states[:, has_live_state], np.full(len(edges), self._start)]
            )
            scores = np.column_stack([scores[:, has_live_state], forward_scores])
            counts = np.column_stack([counts[:, has_live_state], token_counts])
        return final_counts, final_scores

    def count_batch(self, texts: pa.Array) -> pa.StructArray:
        """Count tokens in an in-memory batch of texts. See :meth:`count`."""
        normalized = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = unpack_strings(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, normalized)
        )
        pretoken_offsets = np.append(np.flatnonzero(data == ord(" ")), len(data))
        pretokens, codes = distinct(to_binary_array(data, pretoken_offsets))
        n_pretokens = np.diff(np.searchsorted(pretoken_offsets, offsets))
        text_ids = lengths_to_segment_ids(n_pretokens)
        counts, scores = (
            np.bincount(text_ids, values[codes], len(texts))
            for values in self.segment(pretokens)
        )
        columns = [n_pretokens, counts.astype(np.int64), scores.astype(np.float64)]
        return pa.StructArray.from_arrays(
            columns, ["n_pretokens", "n_tokens", "log_probability"]
        )

    def count(self, text: Column | str) -> Column:
        """Return a struct column of ``n_pretokens``, ``n_tokens`` and ``log_probability``.

        A space is prepended to each non-empty text, and every space starts a new pre-token.
        """
        return map_texts(self.count_batch, text, COUNTS_TYPE, COUNTING_SLICE_BYTES)


def count_tokens(documents_df: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability`` to the documents, replacing columns of those names.

    Each row is counted independently and in full, regardless of its id or length. Null and empty texts give zeros.
    """
    counts_df = documents_df.select(
        F.struct("*").alias("document"), vocabulary.count(TEXT).alias("counts")
    )
    field_names = counts_df.schema["counts"].dataType.names
    return flatten_struct(
        counts_df, "document", **{name: F.col("counts")[name] for name in field_names}
    )


def token_totals(
    documents_df: DataFrame,
    vocabulary: UnigramVocabulary,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``n_documents`` and ``n_tokens`` by ``group_cols``, treating null as a regular grouping value."""
    aggregations = F.count("*").alias("n_documents"), F.coalesce(
        F.sum("n_tokens"), F.lit(0)
    ).alias("n_tokens")
    return (
        count_tokens(documents_df, vocabulary).groupBy(*group_cols).agg(*aggregations)
    )
