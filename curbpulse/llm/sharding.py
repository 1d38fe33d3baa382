"""Balance shards by byte size with Karmarkar-Karp differencing, keeping each group in a single shard.

Differencing is sequential, so it runs on blocks of bounded size. Groups too large to balance within a block are
assigned first, using the same procedure. Each block of remaining groups then includes its share of the existing
shard loads as an extra partial partition, so the blocks collectively offset the skew from the large groups.
"""

import heapq
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.rows import (
    DOC_ID,
    TEXT,
    skew_aware_join,
    flatten_struct,
    text_or_empty,
)
from curbpulse.operators.ordering import with_position
from curbpulse.workspace import materialize, temporary_tables

ROW_OVERHEAD_BYTES = 16
BLOCK_GROUPS = 20_000


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> np.ndarray:
    """Return the shard index of each item, given the existing shard ``loads``.

    Each item starts as its own partial partition. The two partitions with the largest spread are merged repeatedly,
    pairing the largest subset of one with the smallest of the other. A subset is stored as (total, representative).
    """
    num_shards = len(loads)
    parents = np.arange(len(sizes) + num_shards)
    tiebreaker = itertools.count()

    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple:
        subsets.sort(reverse=True)
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == num_shards else 0)
        return -spread, next(tiebreaker), subsets

    heap = [
        make_heap_entry([(size, num_shards + item)]) for item, size in enumerate(sizes)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        # Empty subsets are not stored. Subsets that pair with an empty one carry over, and only the rest are merged.
        subsets = left[: num_shards - len(right)] + right[: num_shards - len(left)]
        for (left_total, left_root), (right_total, right_root) in zip(
            left[num_shards - len(right) :], reversed(right)
        ):
            parents[max(left_root, right_root)] = min(left_root, right_root)
            subsets.append((left_total + right_total, min(left_root, right_root)))
        heapq.heappush(heap, make_heap_entry(subsets))
    while (parents >= num_shards).any():
        parents = parents[parents]
    return parents[num_shards:]


def _assign_groups_to_shards(
    groups_df: DataFrame, num_shards: int, block_groups: int
) -> DataFrame:
    """Assign a ``shard`` to each ``(group, size)`` row."""
    [(num_groups, total_size)] = groups_df.agg(F.count("*"), F.sum("size")).collect()
    num_blocks = max(1, math.ceil(num_groups / block_groups))
    loads = np.zeros(num_shards)
    large_groups_df = None
    if num_blocks > 1:
        # At most 4 * num_shards * num_blocks groups can be this large, which is under half of all groups.
        is_large = F.col("size") > total_size / (4 * num_shards * num_blocks)
        large_groups_df = materialize(
            _assign_groups_to_shards(
                groups_df.filter(is_large), num_shards, block_groups
            )
        )
        for shard, load in large_groups_df.groupBy("shard").sum("size").collect():
            loads[shard] = load / num_blocks
        groups_df = groups_df.filter(~is_large)

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "size"]).sort_by("group")
        return block.append_column(
            "shard",
            pa.array(
                partition_by_differencing(block["size"].to_pylist(), loads.tolist()),
                pa.int32(),
            ),
        )

    blocks_df = groups_df.withColumn(
        "block", F.pmod(F.xxhash64("group"), F.lit(num_blocks))
    )
    assignments_df = blocks_df.groupBy("block").applyInArrow(
        assign_block, "group binary, size bigint, shard int"
    )
    return (
        assignments_df
        if large_groups_df is None
        else assignments_df.union(large_groups_df)
    )


def assign_shards(
    documents_df: DataFrame,
    num_shards: int,
    group_key: Column | str = TEXT,
    columns: Sequence[str] = ("*",),
    block_groups: int = BLOCK_GROUPS,
) -> DataFrame:
    """Return each document's ``columns`` plus ``size``, ``shard`` and ``slot``, replacing columns of those names.

    The size is the UTF-8 length of the full text plus ``ROW_OVERHEAD_BYTES``, with null text treated as empty. Rows
    with the same ``group_key`` share a shard; null and the empty string are the same key. A group larger than the
    average shard gets its own shard. Slots number each shard's rows from 0 in a deterministic pseudorandom order.
    Duplicate rows and rows without an id get distinct slots, and ties never make the result depend on the input
    partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows_df = materialize(
        documents_df.select(
            F.struct(*columns).alias("document"),
            F.unhex(F.sha2(F.concat_ws("", group_key), 256)).alias("group"),
            (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.xxhash64(DOC_ID).alias("turn"),
        )
    )
    groups_df = materialize(rows_df.groupBy("group").agg(F.sum("size").alias("size")))
    assignments_df = _assign_groups_to_shards(
        groups_df, num_shards, max(block_groups, 16 * num_shards)
    )
    sharded_df = materialize(
        skew_aware_join(rows_df, assignments_df.drop("size"), "group")
    )
    numbered_df = with_position(sharded_df, ["shard"], ["turn", "group"], "slot")
    return flatten_struct(
        numbered_df,
        "document",
        **{name: F.col(name) for name in ("size", "shard", "slot")},
    )


def write_shards(
    documents_df: DataFrame, path: str, num_shards: int, group_key: Column | str = TEXT
) -> None:
    """Write the documents to new Parquet partitions ``shard=<n>``, whose file names sort in slot order."""
    with temporary_tables():
        partitioned_df = assign_shards(
            documents_df, num_shards, group_key
        ).repartitionByRange("shard", "slot")
        partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
