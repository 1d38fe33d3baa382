"""Validate the checksums embedded in some secret formats, to filter out false positives."""

import hashlib
import zlib

# The alphabet of each encoding, ordered by digit value.
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Generator coefficients for the Bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _number(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def has_crc32(token: bytes) -> bool:
    """Check whether the last six Base62 digits of a ``prefix_body`` token match the CRC-32 of the rest of the body."""
    body = token.partition(b"_")[2]
    return _number(body[-6:], BASE62) == zlib.crc32(body[:-6])


def has_base58check(key: bytes) -> bool:
    """Check whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _number(key, BASE58)
    decoded = bytes(len(key) - len(key.lstrip(b"1"))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32(key: bytes) -> bool:
    """Check whether a key of the form ``<prefix>1<data>`` has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition(b"1")
    values = [
        *(char >> 5 for char in prefix),
        0,
        *(char & 31 for char in prefix),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1
