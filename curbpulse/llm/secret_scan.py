"""Detect and redact credentials using a keyword prefilter, anchored regex matching and checksum validation.

A single Aho-Corasick pass over a batch of texts finds the keywords of all rules. A rule's pattern is tried only
where one of its keywords starts, and a match is reported only if it passes the rule's check. No shuffle is needed.

Rows are processed independently, so duplicate rows give duplicate results and other columns are unchanged. Null
and empty texts have no secrets. Texts and matches are never truncated.
"""

import bisect
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from curbpulse.llm.arrays import unpack_strings
from curbpulse.llm.checksums import has_base58check, has_bech32, has_crc32
from curbpulse.llm.kernels import map_texts

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Run(NamedTuple):
    """A prefilter for secrets with no fixed keyword: ``length`` consecutive characters from ``alphabet``."""

    alphabet: bytes
    length: int


class SecretRule(NamedTuple):
    """A detection rule. Each match of the ASCII ``pattern`` must start with a keyword (case-insensitive).

    ``check`` receives the named group ``value`` if the pattern defines it, otherwise the whole match.
    """

    kind: str
    keywords: tuple[str, ...] | Run
    pattern: bytes
    check: Callable[[bytes], bool]


def make_min_length_check(length: int) -> Callable[[bytes], bool]:
    """Return a minimum-length validator for secrets that have no checksum."""
    return lambda value: len(value) >= length


PLAIN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        make_min_length_check(6),
    ),
    SecretRule("access", ("AKIA",), rb"AKIA[A-Z0-9]+", make_min_length_check(20)),
    SecretRule(
        "hex", Run(b"0123456789abcdef", 24), rb"[0-9a-f]+", make_min_length_check(24)
    ),
)
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rb"gh[pousr]_[0-9A-Za-z]{36}",
        has_crc32,
    ),
    SecretRule("npm", ("npm_",), rb"npm_[0-9A-Za-z]{36}", has_crc32),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rb"[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}",
        has_base58check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rb"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        has_bech32,
    ),
)
RULES = PLAIN_RULES + CHECKSUM_RULES


class SecretScanner:
    """Scans text for secrets that match a list of rules."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern)) for rule in rules]
        self._runs = [
            (rule_idx, rule.keywords)
            for rule_idx, rule in enumerate(rules)
            if isinstance(rule.keywords, Run)
        ]
        self._keywords = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in () if isinstance(rule.keywords, Run) else rule.keywords:
                self._keywords[keyword.lower()].append(rule_idx)

    def find(self, text: Column | str) -> Column:
        """Return secrets as ``(kind, start, end)`` spans, ordered by start and then by rule.

        Offsets are in code points and the end is exclusive. Matches of the same kind are taken leftmost first and
        never overlap, even with matches that fail their check.
        """
        return map_texts(
            lambda texts: pa.array(self.find_batch(texts), _ARROW_SPANS),
            text,
            SPANS_TYPE,
        )

    def redact(self, text: Column | str, mask: str = "[REDACTED]") -> Column:
        """Replace each secret with ``mask``, merging overlapping secrets into a single mask."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            texts_with_spans = zip(texts.to_pylist(), self.find_batch(texts))
            return pa.array(
                [
                    mask.join(_iter_text_outside_spans(text, spans))
                    for text, spans in texts_with_spans
                ],
                pa.string(),
            )

        return map_texts(redact_batch, text, "string")

    def find_batch(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Find secrets in an in-memory batch of texts. See :meth:`find`."""
        buffer, offsets = unpack_strings(texts)
        data, bounds = buffer.tobytes(), offsets.tolist()
        hits = [[] for _ in range(len(texts))]
        for pos, rule_idx in sorted(self._hits(data, bounds)):
            row = bisect.bisect_right(bounds, pos) - 1
            hits[row].append((pos - bounds[row], rule_idx))
        return [
            list(self._confirm(data[bounds[row] : bounds[row + 1]], row_hits))
            for row, row_hits in enumerate(hits)
        ]

    def _hits(self, data: bytes, bounds: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the starting byte offset and rule index of each keyword hit."""
        if self._keywords:
            automaton = ahocorasick.Automaton()
            for keyword, rule_indices in self._keywords.items():
                automaton.add_word(keyword, (len(keyword), rule_indices))
            automaton.make_automaton()
            for last_pos, (length, rule_indices) in automaton.iter(
                data.lower().decode("latin-1")
            ):
                yield from (
                    (last_pos + 1 - length, rule_idx) for rule_idx in rule_indices
                )
        for rule_idx, run in self._runs:
            # Map alphabet bytes to 1 and all others to 0, so finding a run becomes a substring search.
            alphabet_mask = data.translate(
                bytes(byte in run.alphabet for byte in range(256))
            )
            keyword = b"\1" * run.length
            end = 0
            while (pos := alphabet_mask.find(keyword, end)) >= 0:
                yield pos, rule_idx
                text_end = bounds[bisect.bisect_right(bounds, pos)]
                run_end = alphabet_mask.find(b"\0", pos, text_end)
                end = text_end if run_end < 0 else run_end

    def _confirm(
        self, text: bytes, hits: list[tuple[int, int]]
    ) -> Iterator[tuple[str, int, int]]:
        last_match_end = [0] * len(self._rules)
        byte_offset = char_offset = 0
        for pos, rule_idx in hits:
            rule, pattern = self._rules[rule_idx]
            if pos < last_match_end[rule_idx] or not (
                match := pattern.match(text, pos)
            ):
                continue
            last_match_end[rule_idx] = match.end()
            if rule.check(match.groupdict().get("value", match[0])):
                char_offset += len(text[byte_offset:pos].decode())
                byte_offset = pos
                yield rule.kind, char_offset, char_offset + len(match[0].decode())


def _iter_text_outside_spans(
    text: str, spans: list[tuple[str, int, int]]
) -> Iterator[str]:
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
