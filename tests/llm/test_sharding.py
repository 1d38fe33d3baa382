"""Tests for Karmarkar-Karp differencing against a naive reference, and for the resulting shards."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbpulse.llm.queries import balanced_shards
from curbpulse.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def validate_and_measure_shards(rows) -> Counter:
    """Return total bytes per shard, asserting that slots are contiguous and duplicate texts share a shard."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for text, size, shard, slot in rows:
        assert size == len((text or "").encode()) + 16
        assert shard_by_text.setdefault(text or "", shard) == shard
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_textbook_example_partition_sums_differ_by_two():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]


@pytest.mark.parametrize(
    "items, shards", [(0, 3), (2, 5), (9, 1), (30, 2), (50, 7), (200, 40)]
)
def test_differencing_matches_reference_implementation(items, shards):
    sizes = np.random.default_rng(items).integers(1, 10**12, items).tolist()
    partitions = [[0] * shards, *([0] * (shards - 1) + [size] for size in sizes)]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: sums[-1] - sums[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert (
        sorted(
            np.bincount(partition_by_differencing(sizes, [0] * shards), sizes, shards)
        )
        == partitions[0]
    )


def test_balances_skewed_groups_regardless_of_input_partitioning(spark):
    texts = [generate_text(1 + seed % 60, seed) for seed in range(1500)]
    texts += [generate_text(30, 0)] * 900 + [
        generate_text(9000, 1),
        generate_text(4000, 2),
    ]
    results = [
        sorted_rows(
            assign_shards(
                documents(spark, enumerate(texts), num_partitions), 5, block_groups=200
            )
        )
        for num_partitions in (1, 4)
    ]
    assert results[0] == results[1]
    *balanced_sizes, skewed_size = sorted(
        validate_and_measure_shards(row[1:] for row in results[0]).values()
    )
    assert skewed_size == 900 * (len(generate_text(30, 0).encode()) + 16)
    assert (
        len(balanced_sizes) == 4
        and balanced_sizes[-1] - balanced_sizes[0] < 0.002 * balanced_sizes[0]
    )


def test_assigns_slots_to_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, "b"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(100_000, 1)),
    ]
    df = with_clashing_columns(documents(spark, rows), "shard", "turn")
    sharded_df = assign_shards(df, 40)
    assert sharded_df.columns == [
        *df.drop("size", "shard").columns,
        "size",
        "shard",
        "slot",
    ]
    actual = sharded_df.select("doc_id", "text", "size", "shard", "slot").collect()
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(rows)
    assert len(validate_and_measure_shards(row[1:] for row in actual)) == 5
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, generate_text(9, doc_id)) for doc_id in range(90)]),
        f"{tmp_path}/out",
        3,
        "doc_id",
    )
    shard_slots = [
        [
            slot
            for part_file in sorted(shard_dir.glob("part-*"))
            for slot in pq.ParquetFile(part_file).read()["slot"].to_pylist()
        ]
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert len(shard_slots) == 3 and sum(map(len, shard_slots)) == 90
    assert all(slots == list(range(len(slots))) for slots in shard_slots)


def test_balanced_shards_query_returns_forty_evenly_sized_shards(spark, medium):
    texts = dict(read_table_rows(medium, "documents", "doc_id", "text"))
    rows = balanced_shards(spark, medium).collect()
    assert sorted_rows(
        (row.doc_id, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == sorted_rows(
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    )
    shard_sizes = validate_and_measure_shards(
        (texts[row.doc_id], row.size, row.shard, row.slot) for row in rows
    )
    assert set(shard_sizes) == set(range(40)) and max(
        shard_sizes.values()
    ) < 1.005 * min(shard_sizes.values())
