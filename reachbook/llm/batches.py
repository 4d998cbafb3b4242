"""Helpers for processing Arrow text batches in blocks, keeping temporary arrays small."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Item = TypeVar("Item")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already sets a batch size.

    Each task holds several off-heap copies of a batch, which is costly at Spark's default size.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, str(8 * BLOCK_BYTES)),
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each string, or empty bytes for null."""
    for text in texts:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def batch_by_size(
    items: Iterable[Item],
    size_fn: Callable[[Item], int],
    target_size: int = BLOCK_BYTES,
) -> Iterator[list[Item]]:
    """Yield lists of consecutive items, ending each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def slice_by_size(
    values: Rows, sizes: pa.Array, target_size: int = BLOCK_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices, ending each once the sum of its sizes reaches ``target_size``."""
    start = 0
    for batch in batch_by_size(sizes.fill_null(0).to_pylist(), int, target_size):
        yield values.slice(start, len(batch))
        start += len(batch)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a large binary array. Inverse of :func:`to_binary_array`."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
