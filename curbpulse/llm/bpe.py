"""Byte-level BPE encoding and decoding as column functions.

No shuffle is required. Each task splits a slice of texts into pre-tokens, merges each distinct pre-token once using
the segment tree in :mod:`curbpulse.llm.merge_tree`, and gathers each text's token ids from the results.

Rows are processed independently, so duplicate rows give duplicate results and other columns are unaffected. A null
or empty text encodes to an empty list, and a null or empty list decodes to an empty string. Texts are never truncated.
"""

import itertools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from curbpulse.llm.arrays import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    unpack_strings,
)
from curbpulse.llm.kernels import make_batch_udf, map_texts
from curbpulse.llm.merge_tree import GAP, MergeRules, merge_words
from curbpulse.llm.pretokens import build_character_classes, mark_pretoken_starts

# Larger slices deduplicate more pre-tokens, but encoding a slice takes about 30 times its size in memory.
ENCODING_SLICE_BYTES = 1 << 20

# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        option
        for option in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if model.get(option)
    ]
    if model.get("type") != "BPE":
        unsupported.append("model")
    if config.get("normalizer"):
        unsupported.append("normalizer")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        unsupported.append("pre_tokenizer")
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ):
        unsupported.append("added_tokens")
    if unsupported:
        raise ValueError(
            f"Only plain byte-level BPE is supported, and this file differs in: {', '.join(unsupported)}"
        )


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file, which is only needed on the driver.

    Special token strings in the input are encoded as special tokens unless ``match_special_tokens`` is false.
    """

    def __init__(self, path: str | Path, match_special_tokens: bool = True):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        id_to_bytes = {token["id"]: token["content"].encode() for token in added_tokens}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )

        self._rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._classes = build_character_classes()
        self._added = {
            token["content"].encode(): token["id"]
            for token in added_tokens
            if match_special_tokens or not token["special"]
        }

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as an ``array<int>`` of token ids."""
        return map_texts(self.encode_batch, text, "array<int>", ENCODING_SLICE_BYTES)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        return make_batch_udf(self.decode_batch, "string")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single Python UDF call, returning a struct of ``token_ids`` and ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [token_ids, self.decode_batch(token_ids)], ["token_ids", "decoded"]
            )

        return map_texts(
            encode_and_decode,
            text,
            "struct<token_ids: array<int>, decoded: string>",
            ENCODING_SLICE_BYTES,
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an in-memory batch of texts. See :meth:`encode`."""
        data, offsets = unpack_strings(texts)
        added_matches = self._find_added(data.tobytes(), offsets)
        boundaries = np.array(
            [
                *offsets,
                *(position for match in added_matches for position in match.span()),
            ]
        )
        is_start = mark_pretoken_starts(data, boundaries, self._classes)
        for match in added_matches:
            is_start[match.start() + 1 : match.end()] = False
        split_offsets = np.flatnonzero(is_start)
        pretokens, pretoken_indices = distinct(to_binary_array(data, split_offsets))

        pretoken_bytes, pretoken_offsets = unpack_strings(pretokens)
        tokens = self._byte_ids[pretoken_bytes]
        for added_token, position in {
            match[0]: match.start() for match in added_matches
        }.items():
            start = pretoken_offsets[
                pretoken_indices[np.searchsorted(split_offsets, position)]
            ]
            tokens[start : start + len(added_token)] = GAP
            tokens[start] = self._added[added_token]
        encoded = to_list_array(
            *merge_words(tokens, pretoken_offsets, self._rules)
        ).take(pretoken_indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode an in-memory batch of token id lists. See :meth:`decode`."""
        unk_id = len(self._spellings) - 1
        flat_ids = token_ids.flatten().fill_null(unk_id).to_numpy()
        data, offsets = unpack_strings(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
            )
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(token_ids).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _find_added(self, data: bytes, offsets: np.ndarray) -> list[re.Match]:
        present_tokens = sorted(
            (token for token in self._added if token in data), key=len, reverse=True
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match
            for bounds in itertools.pairwise(offsets)
            for match in pattern.finditer(data, *bounds)
        ]
