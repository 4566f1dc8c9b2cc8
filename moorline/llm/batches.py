"""Helpers for operators that process size-bounded Arrow batches with NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from moorline.scratch import ship_package

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 << 20


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def map_text_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``batch_bytes`` of text, or one oversized text.

    Before ``func`` is called, null texts become empty strings and invalid UTF-8 becomes U+FFFD.
    """
    ship_package(df.sparkSession)
    clean_df = df.withColumn(column, make_valid_utf8(text_or_empty(column)))
    return clean_df.mapInArrow(
        lambda batches: func(_split_batches(batches, column, batch_bytes)), schema
    )


def _split_batches(batches: Batches, column: str, batch_bytes: int) -> Batches:
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts, lengths = runs(end_offsets // batch_bytes)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)
        # Otherwise Arrow's pool retains freed memory while the worker is reused for other stages.
        pa.default_memory_pool().release_unused()


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets, from 0 through the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each list."""
    return np.asarray(pc.list_value_length(lists))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)
