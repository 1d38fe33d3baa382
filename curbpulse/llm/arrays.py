"""NumPy and Arrow helpers shared by the text kernels, which process a batch of texts as one byte buffer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed overhead added to each row's size, so that a slice of empty texts is also bounded.
ROW_BYTES = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_bounded_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_size`` bytes or list items. An oversized row gets its own slice."""
    is_list = isinstance(values, pa.ListArray | pa.LargeListArray)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array. The array must not contain nulls."""
    _, offsets_buffer, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    dtype = (
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the array, returning the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each pair of 64-bit hashes into one order-sensitive 64-bit hash."""
    return mix64(first * _HASH_MULTIPLIER + second)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            mix64(uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_extra) + 8 * concat_ranges(1, n_extra)
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(positions, np.repeat(ends[long_spans], n_extra) - positions),
        lengths_to_offsets(n_extra)[:-1],
    )
    return hashes


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 32-bit hash of each n-gram, for filters where collisions affect speed but not correctness."""
    hashes = symbols.astype(np.uint32)
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        combined = hashes[:-step] * np.uint32(0x9E3779B1)
        combined ^= combined >> 15
        combined += hashes[step:]
        combined *= np.uint32(0x85EBCA6B)
        hashes = combined
        current_size = current_size + step
    return hashes


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, returning the words' start and end offsets and each text's word count."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    mid_word = is_word_byte[:-1] & is_word_byte[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~mid_word)
    ends = np.flatnonzero(is_word_byte[:-1] & ~mid_word)
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
