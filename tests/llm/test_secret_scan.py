"""Tests for the secret scanner against a regex reference implementation. All credentials are fake."""

import hashlib
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbpulse.llm.checksums import BASE58, BASE62, has_base58check, has_bech32
from curbpulse.llm.queries import secret_report
from curbpulse.llm.secret_scan import SecretRule, SecretScanner, make_min_length_check
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

SCANNER = SecretScanner()
FRAGMENTS = [
    *"password PassWd secret TOKEN apikey api_key toKen AKIA akia ABCDEFGH12345678 0123456789ab xyz".split(),
    *"\"':= \n-é😀f",
]


def encode_base_n(value: int, alphabet: bytes, length: int) -> str:
    base = len(alphabet)
    return bytes(
        alphabet[value // base**power % base] for power in reversed(range(length))
    ).decode()


def make_crc32_token(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "x")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    return encode_base_n(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


def find_reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=12,
    )
)
def test_spans_match_full_regex_scan(texts):
    assert SCANNER.find_batch(pa.array(texts)) == [
        find_reference_spans(text) for text in texts
    ]


def test_matches_do_not_cross_text_boundaries():
    texts = ["a" * 20, "b" * 30, "c" * 5, "tok", "en=abcxyz", "token=abc", "xyz"]
    assert SCANNER.find_batch(pa.array(texts)) == [
        [],
        [("hex", 0, 30)],
        [],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", make_crc32_token("ghp_")),
        ("npm", make_crc32_token("npm_")),
        ("wallet", make_wallet_key()),
        # The key whose 32 bytes are all 0x42.
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
    ids=["github", "npm", "wallet", "age"],
)
def test_detects_secret_only_with_valid_checksum(kind, secret):
    corrupted_secret = f"{secret[:-9]}7{secret[-8:]}"
    assert SCANNER.find_batch(pa.array([f"é {secret}.", corrupted_secret])) == [
        [(kind, 2, 2 + len(secret))],
        [],
    ]


def test_checksums_accept_published_test_vectors():
    assert has_bech32(b"A12UEL5L") and has_bech32(
        b"abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert has_base58check(b"1111111111111111111114oLvT2")


def test_supports_custom_rules():
    scanner = SecretScanner(
        [SecretRule("ticket", ("tk-",), rb"tk-\d+", make_min_length_check(7))]
    )
    assert scanner.find_batch(pa.array(["tk-12 tk-1234 token=abcdefg"])) == [
        [("ticket", 6, 13)]
    ]


def test_scans_and_redacts_edge_case_rows_without_truncation(spark):
    long_text = generate_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, f"é token={'ab' * 15} ."),
        (3, "f" * 24),
        (3, "f" * 24),
    ]
    rows.append((4, f"{long_text} secret:123456"))
    df = with_clashing_columns(documents(spark, rows))
    actual = df.select(
        "text", SCANNER.find("text"), SCANNER.redact("text", "#")
    ).collect()
    assert all(
        list(map(tuple, spans)) == find_reference_spans(text or "")
        for text, spans, _ in actual
    )
    assert sorted(row[2] for row in actual) == sorted(
        ["", "", "é # .", "#", "#", f"{long_text} #"]
    )
    assert documents(spark, []).select(SCANNER.find("text")).collect() == []


def test_secret_report_query_lists_and_counts_spans_per_document(spark, medium):
    expected = []
    for doc_id, text in read_table_rows(medium, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(text)
        )
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted_rows(secret_report(spark, medium)) == sorted_rows(expected)
