"""Detect benchmark contamination in documents, including partial, case-insensitive and fuzzy matches.

The benchmark is indexed in size-bounded blocks, and each block is matched against all texts without shuffling them
(see :mod:`curbpulse.llm.qgram_filter`). Each block's matches are materialized before the next block is read, so
neither memory use nor the query plan grows with the benchmark. Only the matches are shuffled.

Texts and benchmark items are never truncated. Null or empty texts and items never match. Duplicate documents or
items, and those with a null id, are reported like any others. Only the id and ``text`` columns are read.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.kernels import flat_map_texts
from curbpulse.llm.qgram_filter import PassageIndex, MatchTolerance
from curbpulse.llm.rows import (
    DOC_ID,
    ROW,
    ROW_TYPE,
    TEXT,
    skew_aware_join,
    doc_id_from_key,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from curbpulse.operators.running import running_sum, with_running_aggregates
from curbpulse.workspace import materialize, materialize_sequentially

ITEM_ID = "item_id"
BLOCK_CHARS = 1 << 20

_CONTAMINATION_FIELDS = (
    f"{ITEM_ID} bigint, coverage double, edits bigint, start bigint, end bigint"
)


def iter_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Yield the benchmark in one or more blocks, each exceeding ``block_chars`` characters by at most one item."""
    items = benchmark.select(
        F.col(ITEM_ID).cast("bigint"), F.make_valid_utf8(text_or_empty()).alias(TEXT)
    )
    item_chars = F.length(TEXT) + 1
    [(total_chars,)] = items.agg(F.sum(item_chars)).collect()
    if (total_chars or 0) <= block_chars:
        yield items.toArrow()
        return
    distinct_items = materialize(
        items.distinct().withColumn("turn", F.monotonically_increasing_id())
    )
    with_offsets = with_running_aggregates(
        distinct_items, [], ["turn"], before=running_sum(item_chars)
    ).fillna({"before": 0})
    with_blocks = materialize(
        with_offsets.select(
            ITEM_ID, TEXT, F.floor(F.col("before") / block_chars).alias("block")
        )
    )
    for (block_id,) in with_blocks.select("block").distinct().collect():
        yield with_blocks.filter(F.col("block") == block_id).drop("block").toArrow()


def _search_benchmark_block(
    texts: DataFrame, items: pa.Table, tolerance: MatchTolerance
) -> DataFrame:
    index = PassageIndex(items[TEXT].combine_chunks(), tolerance)
    item_ids = items[ITEM_ID].combine_chunks()

    def search_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        if (matches := index.search(batch[TEXT])) is None:
            return []
        item_indices = matches["item"].to_numpy()
        match_columns = {
            ROW: batch[ROW].take(matches["text"].to_numpy()),
            ITEM_ID: item_ids.take(item_indices),
            "coverage": matches["windows"].to_numpy() / index.n_windows[item_indices],
        }
        return pa.table(
            match_columns | {name: matches[name] for name in ("edits", "start", "end")}
        ).to_batches()

    return flat_map_texts(
        texts, search_batch, f"{ROW} {ROW_TYPE}, {_CONTAMINATION_FIELDS}"
    )


def _find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_chars: int,
) -> DataFrame:
    texts = select_keyed_texts(documents).withColumn(TEXT, F.make_valid_utf8(TEXT))
    return materialize_sequentially(
        _search_benchmark_block(texts, items, tolerance)
        for items in iter_benchmark_blocks(benchmark, block_chars)
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, a ``contaminated`` flag and its benchmark matches.

    ``leaks`` lists the distinct matches, sorted by ``item_id``. Each has the fraction of the item's windows that
    matched (``coverage``), their minimum edit distance (``edits``), and the ``start`` and ``end`` code point offsets
    of the span containing them.
    """
    matches = _find_contamination(documents, benchmark, tolerance, block_chars)
    matches_by_doc = matches.groupBy(ROW).agg(
        F.sort_array(F.collect_set(F.struct(matches.drop(ROW).columns))).alias("leaks")
    )
    return skew_aware_join(
        select_keyed_texts(documents).select(ROW), matches_by_doc, ROW, "left"
    ).select(
        doc_id_from_key(ROW).alias(DOC_ID),
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving the input columns."""
    return exclude_documents(
        documents,
        _find_contamination(documents, benchmark, tolerance, block_chars)
        .select(ROW)
        .distinct(),
    )
