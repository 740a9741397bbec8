"""Helpers for processing Arrow batches in Python and materializing intermediate results to survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airledger.session import configure_session, new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Approximate number of input bytes converted to Python objects at a time.
_SLICE_BYTES = 2 << 20


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared scratch directory and reading it back.

    The table survives executor loss. Its size is known, so Spark broadcasts it only when it is small.
    """
    spark = configure_session(df.sparkSession)
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest values of the 64-bit hash ``hash_col``.

    Rows are prefiltered by a hash threshold; otherwise every partition would send its own top ``max_rows``.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    candidates_df = (
        df if fraction >= 1 else df.where(hash_col < int(fraction * 2**64) - 2**63)
    )
    return candidates_df.orderBy(hash_col).limit(max_rows)


def map_values(
    column: Column, function: Callable[..., object], result_type: str
) -> Column:
    """Apply ``function`` to each value of a string or binary column, in bounded memory."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(batch: pa.Array) -> pa.Array:
        results = (
            map(function, batch[row_slice].to_pylist())
            for row_slice in slice_by_bytes(batch)
        )
        return pa.chunked_array(
            [pa.array(chunk, arrow_type) for chunk in results], arrow_type
        ).combine_chunks()

    return apply(column)


def slice_by_bytes(
    values: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``slice_bytes`` over a string or binary array. A single value is never split."""
    start = size = 0
    for stop, length in enumerate(pc.binary_length(values).to_pylist(), 1):
        size += length or 0
        if size >= slice_bytes or stop == len(values):
            yield slice(start, stop)
            start, size = stop, 0
            _release_unused_memory()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key_column: str) -> Batches:
    """Rebatch input sorted by the integer ``key_column`` so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key_column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
    _release_unused_memory()


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _release_unused_memory() -> None:
    """Release freed memory retained by the allocators, so reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
