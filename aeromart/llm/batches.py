"""Array helpers for processing Arrow batches inside Spark tasks."""

import ctypes
import platform
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Chunk size in bytes, small enough for temporary arrays to stay in the CPU cache.
HASH_CHUNK_BYTES = 1 << 15
# An odd 64-bit multiplier: the fractional part of the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.PCG64(0).random_raw(256)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Each batch is copied several times off-heap, where executor memory is limited.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, None) or "4m"
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that all but the last contain at least ``min_bytes`` bytes."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending = [pa.concat_batches([*pending, batch]) if pending else batch]
        if pending[0].nbytes >= min_bytes:
            yield pending.pop()
    yield from pending


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array and its offsets, treating nulls as empty strings."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and its offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def subdivide_offsets(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Add split points to ascending offsets so that no segment exceeds ``max_length``."""
    chunk_counts = -(-np.diff(offsets) // max_length)
    starts = np.repeat(offsets[:-1], chunk_counts) + max_length * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return np.append(starts, offsets[-1])


def iter_batch_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over index ranges that group segments into batches of about ``target_size``.

    Segments are never split, so a long segment can produce a larger batch.
    """
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*batch_starts.tolist(), len(offsets) - 1])


def release_memory() -> None:
    """Return freed memory to the OS so that reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every byte n-gram by repeatedly doubling the window."""
    hashes = BYTE_CODES.take(data)
    window_size = 1
    multiplier = GOLDEN_RATIO_64
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        next_hashes = hashes[:-step] * np.uint64(multiplier)
        next_hashes += hashes[step:]
        hashes = next_hashes
        window_size = window_size + step
        multiplier = multiplier * multiplier % 2**64
    return hashes
