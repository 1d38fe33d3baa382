"""Build word shingle sets and the corpus-wide statistics needed for a similarity join.

A shingle is identified by a 64-bit hash. Corpus-wide counts use truncated hashes. Collisions can only overestimate
a shingle's frequency, so they never cause a matching pair to be missed.
"""

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_binary_array,
    concat_ranges,
    find_run_starts,
    hash_spans,
    unpack_strings,
    find_word_spans,
)
from curbpulse.llm.kernels import flat_map_texts
from curbpulse.llm.parcels import (
    BUCKET,
    choose_bucket_count,
    assign_buckets,
    group_by_bucket,
    unpack_column,
    pack_by_bucket,
)
from curbpulse.llm.rows import ROW, ROW_TYPE, TEXT
from curbpulse.settings import get_shuffle_partition_count

# A sketch extends the standard prefix-filter prefix by this fraction of the set size.
SKETCH_MARGIN = Fraction(1, 8)
SKETCH_SLICE_BYTES = 1 << 22

# A token packs the bit length of a shingle's frequency above its hash bits, so rare tokens sort first.
HASH_BITS = 58
MAX_LEVEL = 31

_NO_OWNER_ID = np.iinfo(np.int64).min


def ceil_fraction(sizes: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Return ``ceil(fraction * sizes)`` using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but fewer than ``n``
    produces a single shingle.
    """
    data, offsets = unpack_strings(pc.ascii_lower(texts))
    starts, ends, word_counts = find_word_spans(data, offsets)
    padded_offsets = lengths_to_offsets(word_counts + n)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts, ends
    )
    hashes = padded
    for step in range(1, n):
        hashes = combine_hashes(hashes[:-1], padded[step:])
    sizes = np.maximum(word_counts - n + 1, word_counts > 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], sizes)]
    bounds = lengths_to_offsets(sizes)
    for start, end in itertools.pairwise(bounds.tolist()):
        hashes[start:end].sort()
    unique_indices = find_run_starts(hashes, lengths_to_segment_ids(sizes))
    return hashes[unique_indices], np.searchsorted(unique_indices, bounds)


def sketch(texts_df: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return the ``size`` and ``digest`` of each row's shingle set, and its smallest hashes as a packed ``sketch``."""

    def sketch_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        hashes, offsets = build_shingle_sets(batch[TEXT], n)
        sizes = np.diff(offsets)
        sketch_sizes = np.minimum(
            sizes,
            sizes
            - ceil_fraction(sizes, threshold)
            + ceil_fraction(sizes, SKETCH_MARGIN),
        )
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        sketches = to_binary_array(
            hashes[concat_ranges(offsets[:-1], sketch_sizes)],
            lengths_to_offsets(sketch_sizes),
        ).cast(pa.binary())
        return [
            pa.record_batch(
                {ROW: batch[ROW], "size": sizes, "digest": digests, "sketch": sketches}
            )
        ]

    return flat_map_texts(
        texts_df,
        sketch_batch,
        f"{ROW} {ROW_TYPE}, size bigint, digest binary, sketch binary",
    )


def passes_sketch_filter(shared_col: str, size_col: str, threshold: Fraction) -> Column:
    """Return whether a set shares enough sketch hashes to be a match candidate.

    The k-th smallest common hash of two matching sets is at most k positions past the number of hashes that either
    may leave unmatched. A matching set is at least ``threshold`` times as large, so that fraction of the margin
    appears in both sketches.
    """
    min_fraction = threshold * SKETCH_MARGIN
    return (
        F.col(shared_col) * min_fraction.denominator
        >= F.col(size_col) * min_fraction.numerator
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning the code of each key and the distinct keys."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def count_shared_sketch_hashes(sketches_df: DataFrame) -> DataFrame:
    """Count the hashes ``shared`` with another sketch for each ``id``, omitting ids that have none.

    A hash that repeats within a batch is resolved locally and shuffled only once. This avoids skew, since no bucket
    receives a hot shingle once per document.
    """
    [(total_bytes,)] = sketches_df.agg(F.sum(F.octet_length("sketch"))).collect()
    num_buckets = choose_bucket_count(sketches_df.sparkSession, (total_bytes or 0) // 8)

    def bucket_hashes(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        data, offsets = unpack_strings(batch[TEXT])
        hashes = data.view(np.uint64)
        ids = np.repeat(batch["id"].to_numpy(), np.diff(offsets) // 8)
        codes, unique_hashes = _factorize_keys(hashes)
        has_duplicates = np.bincount(codes) > 1
        is_resolved = has_duplicates[codes]
        lookup_hashes = np.concatenate(
            [hashes[~is_resolved], unique_hashes[has_duplicates]]
        )
        owner_ids = np.concatenate(
            [ids[~is_resolved], np.full(has_duplicates.sum(), _NO_OWNER_ID)]
        )
        lookups = pack_by_bucket(
            assign_buckets(lookup_hashes, num_buckets),
            keys=lookup_hashes.astype(np.uint32),
            ids=owner_ids,
        )
        resolved = pack_by_bucket(
            assign_buckets(mix64(ids[is_resolved].view(np.uint64)), num_buckets),
            ids=ids[is_resolved],
        )
        return pa.concat_tables(
            [lookups, resolved], promote_options="default"
        ).to_batches()

    def count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        lookups = bucket.filter(pc.field("keys").is_valid())
        resolved = bucket.filter(pc.field("keys").is_null())
        codes, _ = _factorize_keys(unpack_column(lookups, "keys", np.uint32))
        matched_ids = unpack_column(lookups, "ids", np.int64)[
            np.bincount(codes)[codes] > 1
        ]
        ids, counts = np.unique(
            np.concatenate([matched_ids, unpack_column(resolved, "ids", np.int64)]),
            return_counts=True,
        )
        return pack_by_bucket(
            assign_buckets(mix64(ids.view(np.uint64)), num_buckets),
            ids=ids,
            counts=counts.astype(np.int32),
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        codes, ids = _factorize_keys(unpack_column(bucket, "ids", np.int64))
        shared_counts = np.bincount(codes, unpack_column(bucket, "counts", np.int32))
        return pa.table({"id": ids, "shared": shared_counts.astype(np.int64)})

    input_df = sketches_df.select(f"{ROW}.id", F.col("sketch").alias(TEXT))
    bucketed_df = flat_map_texts(
        input_df,
        bucket_hashes,
        f"{BUCKET} int, keys binary, ids binary",
        SKETCH_SLICE_BYTES,
    )
    partial_counts_df = group_by_bucket(bucketed_df).applyInArrow(
        count_shared_in_bucket, f"{BUCKET} int, ids binary, counts binary"
    )
    return group_by_bucket(partial_counts_df).applyInArrow(
        sum_partial_counts, "id bigint, shared bigint"
    )


def build_ordered_token_sets(
    texts_df: DataFrame, total_shingles: int, n: int, threshold: Fraction
) -> DataFrame:
    """Convert ``(row, copies, text)`` rows to sets of ``tokens`` in a global order, with rare shingles first.

    A shingle unique to one set counts toward ``size`` but gets no token, and sets with too few tokens to match are
    dropped. Matching sets share a ``prefix`` token. The ``family`` is the first of the prefix's most frequent
    tokens, which is usually the same for near-duplicates.

    Each bucket of sets looks up the frequency of each distinct shingle once, however many sets contain it.
    """
    num_buckets = choose_bucket_count(texts_df.sparkSession, total_shingles)

    def build_frequency_requests(documents: pa.Table) -> pa.Table:
        codes, unique_hashes = _factorize_keys(
            build_shingle_sets(documents[TEXT].combine_chunks(), n)[0]
        )
        order = np.argsort(unique_hashes)
        unique_hashes = unique_hashes[order]
        counts = np.bincount(codes).astype(np.int32)[order]
        requests = pack_by_bucket(
            assign_buckets(unique_hashes, num_buckets),
            keys=unique_hashes.astype(np.uint32),
            counts=counts,
        )
        return requests.append_column(
            "sender", pa.repeat(documents[BUCKET][0], len(requests))
        )

    def compute_frequency_levels(requests: pa.Table) -> pa.Table:
        codes, _ = _factorize_keys(unpack_column(requests, "keys", np.uint32))
        levels = np.minimum(
            np.frexp(np.bincount(codes, unpack_column(requests, "counts", np.int32)))[
                1
            ],
            MAX_LEVEL,
        )
        offsets = lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy() // 4)
        packed_levels = to_binary_array(levels.astype(np.uint8)[codes], offsets).cast(
            pa.binary()
        )
        return pa.table(
            {
                BUCKET: requests["sender"],
                "sender": requests[BUCKET],
                "levels": packed_levels,
            }
        )

    def build_token_sets(documents: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = build_shingle_sets(documents[TEXT].combine_chunks(), n)
        codes, unique_hashes = _factorize_keys(hashes)
        order = np.argsort(unique_hashes)
        levels = np.empty(len(unique_hashes), np.uint64)
        request_order = order[
            np.argsort(assign_buckets(unique_hashes[order], num_buckets), kind="stable")
        ]
        levels[request_order] = unpack_column(
            responses.sort_by("sender"), "levels", np.uint8
        )
        tokens = (levels << HASH_BITS | unique_hashes >> (64 - HASH_BITS)).astype(
            np.int64
        )[codes]
        row_indices = []
        token_sets = []
        prefixes = []
        families = []
        for row_idx, row_tokens in enumerate(np.split(tokens, offsets[1:-1])):
            shared_tokens = np.sort(row_tokens[row_tokens >> HASH_BITS > 1])
            if (
                prefix_length := len(shared_tokens)
                - ceil_fraction(len(row_tokens), threshold)
                + 1
            ) > 0:
                row_indices.append(row_idx)
                token_sets.append(shared_tokens.tobytes())
                prefixes.append(shared_tokens[:prefix_length])
                families.append(
                    shared_tokens[
                        np.searchsorted(
                            shared_tokens,
                            shared_tokens[prefix_length - 1] >> HASH_BITS << HASH_BITS,
                        )
                    ]
                )
        row_indices = np.array(row_indices, np.int64)
        return pa.table(
            {
                ROW: documents[ROW].take(row_indices),
                "copies": documents["copies"].take(row_indices),
                "size": np.diff(offsets)[row_indices],
                "tokens": pa.array(token_sets, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "family": pa.array(families, pa.int64()),
            }
        )

    row_bucket = F.pmod(F.xxhash64(ROW), F.lit(num_buckets)).cast("int")
    bucketed_df = texts_df.withColumn(BUCKET, row_bucket).repartition(
        get_shuffle_partition_count(texts_df.sparkSession), BUCKET
    )
    requests_df = bucketed_df.groupBy(BUCKET).applyInArrow(
        build_frequency_requests,
        f"{BUCKET} int, keys binary, counts binary, sender int",
    )
    responses_df = group_by_bucket(requests_df).applyInArrow(
        compute_frequency_levels, f"{BUCKET} int, sender int, levels binary"
    )
    schema = f"{ROW} {ROW_TYPE}, copies bigint, size bigint, tokens binary, prefix array<bigint>, family bigint"
    return (
        bucketed_df.groupBy(BUCKET)
        .cogroup(responses_df.groupBy(BUCKET))
        .applyInArrow(build_token_sets, schema)
    )
