r"""Vectorized pre-tokenization for byte-level BPE, computed over a whole buffer of texts at once.

The splits match the regex ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from curbpulse.llm.arrays import decode_code_points

OTHER, LETTER, NUMBER, BLANK = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Unicode has no letters, numbers or whitespace beyond its first four planes.
SCRIPT_PLANES_END = 0x40000


def build_character_classes() -> np.ndarray:
    """Build a lookup table of character classes by code point, using the ``tokenizers`` library's Unicode version."""
    all_chars = (
        np.arange(SCRIPT_PLANES_END, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="replace")
    )
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (BLANK, r"\s+"),
    ):
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(all_chars):
            char_classes[start:end] = char_class
    return char_classes


def mark_pretoken_starts(
    data: np.ndarray, boundaries: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Mark each byte that starts a pre-token, plus the end. Segments between ``boundaries`` are split independently."""
    byte_classes = char_classes.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    byte_classes[non_ascii] = char_classes[decode_code_points(data[non_ascii])][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last whitespace character before a word from its run. If it is a plain space, attach it to the word.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == BLANK) & (byte_classes[1:] != BLANK) & ~is_boundary[1:-1]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start
