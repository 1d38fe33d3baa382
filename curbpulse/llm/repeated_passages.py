"""Exact substring deduplication: remove all repeated passages from a corpus using bounded-size suffix arrays.

Each byte window has an anchor (minimizer): its substring with the smallest hash. Identical windows have identical
anchors, so the corpus is split into overlapping segments, one per run of windows with the same anchor, and a window
can only repeat in segments that share its anchor. Only fingerprints are shuffled until a segment's bytes are needed:

- A segment with a unique anchor has no duplicates.
- Identical segments are removed entirely, and only one representative is searched.
- Distinct segments that share an anchor are fetched and searched, with one suffix array per block of anchors.
- Hot anchors with too many distinct segments are split using longer anchors, up to the full window length.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.llm.arrays import (
    hash_ngrams,
    lengths_to_segment_ids,
    find_run_starts,
    unpack_strings,
)
from curbpulse.llm.kernels import flat_map_texts
from curbpulse.llm.rows import (
    ROW,
    ROW_TYPE,
    TEXT,
    skew_aware_join,
    fetch_texts,
    select_keyed_texts,
    might_contain,
    flatten_struct,
    text_or_empty,
    join_document_results,
)
from curbpulse.llm.suffix_array import find_repeated_windows
from curbpulse.settings import get_shuffle_partition_count
from curbpulse.workspace import materialize, temporary_table

PASSAGE_BYTES = 400
BLOCK_SEGMENTS = 4096
SYMBOL_BYTES = 16
WINDOWS_PER_STEP = 1 << 16

_SEGMENT_LOCATION_COLUMNS = ["id", "tag", "offset", "start", "length", "pivot"]


def _find_anchor_positions(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the start position of each window's anchor, breaking hash ties by leftmost position."""
    anchor_positions = np.empty(max(0, len(data) - window_bytes + 1), np.uint32)
    for batch_start in range(0, len(anchor_positions), WINDOWS_PER_STEP):
        hashes = hash_ngrams(
            data[batch_start : batch_start + WINDOWS_PER_STEP + window_bytes - 1],
            anchor_bytes,
        )
        minimizers = hashes.astype(np.uint64) << 32 | np.arange(
            batch_start, batch_start + len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, window_bytes - anchor_bytes + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        anchor_positions[batch_start : batch_start + WINDOWS_PER_STEP] = minimizers
    return anchor_positions


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    buffer = data.tobytes()
    digests = [
        xxhash.xxh3_64_digest(buffer[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64)


def _build_segments(
    chunks: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split ``(row, offset, text)`` chunks into segments and return their location, ``anchor`` and ``fingerprint``.

    In a run of a single repeated byte, every window is its own segment. Consecutive identical segments are
    collapsed into one row, with their count in ``copies`` and the ``end`` of the last one.
    """

    def segment_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        data, offsets = unpack_strings(batch[TEXT])
        anchor_positions = _find_anchor_positions(data, window_bytes, anchor_bytes)
        starts = np.union1d(
            find_run_starts(anchor_positions), offsets[offsets < len(anchor_positions)]
        )
        chunk_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(anchor_positions)) + window_bytes - 1,
            offsets[chunk_idx + 1],
        )
        has_full_window = ends - starts >= window_bytes
        starts = starts[has_full_window]
        ends = ends[has_full_window]
        chunk_idx = chunk_idx[has_full_window]
        fingerprints = _compute_fingerprints(data, starts, ends)
        run_starts = find_run_starts(fingerprints, chunk_idx)
        run_lengths = np.diff(run_starts, append=len(starts))
        start = starts[run_starts]
        chunk_idx = chunk_idx[run_starts]
        anchor_pos = anchor_positions[starts[run_starts]].astype(np.int64)
        columns = {
            "id": batch[ROW].field("id").take(chunk_idx),
            "tag": batch[ROW].field("tag").take(chunk_idx),
            "offset": batch["offset"].take(chunk_idx),
            "start": start - offsets[chunk_idx],
            "length": ends[run_starts] - start,
            "pivot": anchor_pos - start,
            "end": ends[run_starts + run_lengths - 1] - offsets[chunk_idx],
            "copies": run_lengths,
            "anchor": _compute_fingerprints(
                data, anchor_pos, anchor_pos + anchor_bytes
            ),
            "fingerprint": fingerprints[run_starts],
        }
        return [pa.record_batch(columns)]

    schema = ", ".join(
        f"{name} bigint"
        for name in [
            *_SEGMENT_LOCATION_COLUMNS,
            "end",
            "copies",
            "anchor",
            "fingerprint",
        ]
    )
    return flat_map_texts(
        chunks.filter(F.octet_length(TEXT) >= window_bytes), segment_batch, schema
    )


def _fetch_segment_bytes(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Fetch each segment as a ``(row, offset, text)`` chunk of its document, with its ``anchor`` and ``pivot``."""

    def extract_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = unpack_strings(batch[TEXT])
        buffer = data.tobytes()
        all_slices = batch["cuts"].flatten()
        chunk_indices = lengths_to_segment_ids(batch["cuts"].value_lengths())
        for batch_start in range(0, len(chunk_indices), BLOCK_SEGMENTS):
            slices, chunk_idx = (
                all_slices[batch_start : batch_start + BLOCK_SEGMENTS],
                chunk_indices[batch_start : batch_start + BLOCK_SEGMENTS],
            )
            start = slices.field("start").to_numpy()
            spans = zip(
                (offsets[chunk_idx] + start).tolist(),
                slices.field("length").to_numpy().tolist(),
            )
            columns = {
                ROW: batch[ROW].take(chunk_idx),
                "offset": batch["offset"].to_numpy()[chunk_idx] + start,
                TEXT: pa.array(
                    [buffer[pos : pos + size] for pos, size in spans], pa.binary()
                ),
            }
            yield pa.record_batch(
                columns | {name: slices.field(name) for name in ("anchor", "pivot")}
            )

    slices_col = F.collect_list(F.struct("start", "length", "anchor", "pivot")).alias(
        "cuts"
    )
    slices_by_chunk = materialize(
        segments.groupBy(F.struct("id", "tag").alias(ROW), "offset").agg(slices_col)
    )
    schema = (
        f"{ROW} {ROW_TYPE}, offset bigint, {TEXT} binary, anchor bigint, pivot bigint"
    )
    return flat_map_texts(
        fetch_texts(chunks, slices_by_chunk, [ROW, "offset"]), extract_segments, schema
    )


def _search_segments(
    segments: DataFrame, n_blocks: int, window_bytes: int
) -> DataFrame:
    """Return the ``(row, start, end)`` spans covered by repeated windows in the fetched segments."""

    def search_block(block: pa.Table) -> pa.Table:
        data, offsets = unpack_strings(block[TEXT].combine_chunks())
        stride = max(1, min(SYMBOL_BYTES, window_bytes // 8))
        windows = find_repeated_windows(
            data, offsets, block["pivot"].to_numpy(), window_bytes, stride
        )
        segment_idx = np.searchsorted(offsets, windows, "right") - 1
        run_starts = find_run_starts(windows - np.arange(len(windows)), segment_idx)
        segment_idx = segment_idx[run_starts]
        start = (
            windows[run_starts]
            - offsets[segment_idx]
            + block["offset"].to_numpy()[segment_idx]
        )
        end = start + np.diff(run_starts, append=len(windows)) + window_bytes - 1
        return pa.table({ROW: block[ROW].take(segment_idx), "start": start, "end": end})

    n_blocks = max(n_blocks, get_shuffle_partition_count(segments.sparkSession))
    blocked = segments.withColumn(
        "block", F.pmod("anchor", F.lit(n_blocks)).cast("int")
    ).drop("anchor")
    grouped = blocked.repartitionById(
        get_shuffle_partition_count(segments.sparkSession), "block"
    ).groupBy("block")
    return grouped.applyInArrow(
        search_block, f"{ROW} {ROW_TYPE}, start bigint, end bigint"
    )


def _find_repeated_spans(
    documents: DataFrame, window_bytes: int, segments_per_block: int
) -> DataFrame:
    """Return ``(row, start, end)`` spans whose union covers exactly the repeated windows."""
    chunks = select_keyed_texts(documents).select(
        ROW, F.lit(0).cast("bigint").alias("offset"), F.col(TEXT).cast("binary")
    )
    segment_keys = ["anchor", "fingerprint"]
    span_dfs = []
    for anchor_bytes in sorted(
        {max(1, window_bytes // 6), window_bytes - window_bytes // 25, window_bytes}
    ):
        with temporary_table(
            _build_segments(chunks, window_bytes, anchor_bytes)
        ) as all_segments:
            shared_anchors = materialize(
                all_segments.groupBy("anchor")
                .agg(F.sum("copies").alias("n"))
                .filter("n > 1")
                .drop("n")
            )
            segments = materialize(
                all_segments.filter(might_contain(shared_anchors, F.col("anchor")))
            )
        location_aggs = (
            F.first(name).alias(name) for name in _SEGMENT_LOCATION_COLUMNS
        )
        distinct_segments = materialize(
            segments.groupBy(segment_keys).agg(
                F.sum("copies").alias("n"), *location_aggs
            )
        )
        duplicate_segments = segments.join(
            distinct_segments.filter("n > 1").select(segment_keys),
            segment_keys,
            "left_semi",
        )
        bounds = (
            (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
        )
        span_dfs.append(
            duplicate_segments.select(F.struct("id", "tag").alias(ROW), *bounds)
        )

        anchor_counts = materialize(
            distinct_segments.groupBy("anchor")
            .agg(F.count("*").alias("rivals"))
            .filter("rivals > 1")
        )
        is_hot = F.col("rivals") > segments_per_block
        counts_by_hot_flag = dict(anchor_counts.groupBy(is_hot).sum("rivals").collect())
        if False in counts_by_hot_flag:
            candidates = _fetch_segment_bytes(
                chunks, distinct_segments.join(anchor_counts.filter(~is_hot), "anchor")
            )
            span_dfs.append(
                _search_segments(
                    candidates,
                    math.ceil(counts_by_hot_flag[False] / segments_per_block),
                    window_bytes,
                )
            )
        if True not in counts_by_hot_flag:
            break
        hot_segments = _fetch_segment_bytes(
            chunks,
            skew_aware_join(distinct_segments, anchor_counts.filter(is_hot), "anchor"),
        )
        chunks = materialize(hot_segments.select(ROW, "offset", TEXT))
    return functools.reduce(lambda acc, df: acc.union(df), span_dfs)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted list per ``row``."""
    window_spec = Window.partitionBy(ROW).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("run", F.count_if("opens").over(window_spec))
    merged = numbered.groupBy(ROW, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(ROW).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` outside the given sorted spans."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.octet_length(content).cast("bigint"))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def remove_repeated_passages(
    documents: DataFrame,
    window_bytes: int = PASSAGE_BYTES,
    segments_per_block: int = BLOCK_SEGMENTS,
) -> DataFrame:
    """Add ``removed_spans`` and the remaining ``kept_bytes`` to each document, replacing columns of the same name.

    A byte of the UTF-8 encoded text is removed if it is in a substring of ``window_bytes`` bytes that also occurs
    at another position, in the same or any other document. All occurrences are removed, so no tie-breaking is
    needed and duplicate rows lose their entire text. Matches never cross document boundaries, but may end inside
    a multi-byte character. Spans are the maximal removed byte ranges, with exclusive ends. Texts are never
    truncated. Null text is treated as empty, and a null id is treated like any other id.
    """
    if window_bytes < 1:
        raise ValueError("A passage has at least one byte.")
    joined = join_document_results(
        documents,
        materialize(
            _merge_overlapping_spans(
                _find_repeated_spans(documents, window_bytes, segments_per_block)
            )
        ),
    )
    content = text_or_empty(F.col("document")[TEXT]).cast("binary")
    spans = F.col("spans")
    kept_bytes = F.when(spans.isNull(), content).otherwise(
        _remove_spans(content, spans)
    )
    return flatten_struct(
        joined,
        "document",
        removed_spans=F.coalesce(spans, F.array()),
        kept_bytes=kept_bytes,
    )
