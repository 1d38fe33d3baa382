"""Low-overhead shuffling of many small numeric values: each task emits one row of packed arrays per bucket."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from curbpulse.llm.arrays import to_binary_array, find_run_starts, unpack_strings
from curbpulse.settings import get_shuffle_partition_count

BUCKET = "address"
ITEMS_PER_BUCKET = 1 << 20


def choose_bucket_count(spark: SparkSession, num_items: int | None) -> int:
    """Return a bucket count large enough to keep the cluster busy and bound the size of each bucket."""
    return max(
        get_shuffle_partition_count(spark),
        math.ceil((num_items or 0) / ITEMS_PER_BUCKET),
    )


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket 64-bit hashes by their high 32 bits, leaving the low 32 bits to distinguish them within a bucket."""
    return ((hashes >> 32).astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )


def pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack the columns into one row per bucket, sorted by bucket id and preserving item order within each bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    packed = {
        name: to_binary_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    schema = pa.schema({BUCKET: pa.int32()} | dict.fromkeys(packed, pa.binary()))
    return pa.table({BUCKET: bucket_ids[order[starts]]} | packed).cast(schema)


def unpack_column(table: pa.Table, name: str, dtype: type[np.generic]) -> np.ndarray:
    """Concatenate the packed arrays in a column into a single NumPy array."""
    chunks = [unpack_strings(chunk)[0] for chunk in table[name].chunks]
    return np.concatenate([np.empty(0, np.uint8), *chunks]).view(dtype)


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group rows by bucket, distributing the buckets evenly across partitions."""
    return df.repartitionById(
        get_shuffle_partition_count(df.sparkSession), BUCKET
    ).groupBy(BUCKET)
