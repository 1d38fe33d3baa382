"""Helpers for running NumPy kernels over texts inside Spark tasks, in slices of bounded size."""

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import iter_bounded_slices
from curbpulse.llm.rows import TEXT, text_or_empty

SLICE_BYTES = 1 << 19


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if at least half would be idle. Only small tables are affected."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused and would otherwise accumulate every kernel's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_with_memory_cleanup[T](batches: Iterator[T]) -> Iterator[T]:
    """Garbage-collect models left by earlier tasks, then yield the batches, releasing memory after each one."""
    gc.collect()
    _release_memory()
    for batch in batches:
        yield batch
        _release_memory()


def make_batch_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``kernel`` on slices of bounded size, without splitting any value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_cleanup(batches):
            for row_slice in iter_bounded_slices(batch, slice_bytes):
                yield kernel(batch[row_slice])

    return F.arrow_udf(apply, result_type)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column, first replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_batch_udf(kernel, result_type, slice_bytes)(
        F.make_valid_utf8(text_or_empty(text))
    )


def flat_map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``kernel`` over slices of the DataFrame, each bounded by the size of its ``text`` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_with_memory_cleanup(batches):
            for row_slice in iter_bounded_slices(batch[TEXT], slice_bytes):
                yield from kernel(batch[row_slice])

    return df.mapInArrow(apply, schema)
