"""NumPy and Arrow helpers for use inside Spark tasks."""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return prefix sums from zero: the start offset of each range, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split `values` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of `texts`, which must be non-null, and their offsets in it."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return item index ranges spanning about `chunk_size` offset units, without splitting items."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def group_into_lists(key_column: str, group_keys: np.ndarray, **columns) -> pa.Table:
    """Return one row per distinct key, collecting each column's values into a list.

    This lets Spark shuffle a few large rows instead of many small ones.
    """
    order = np.argsort(group_keys, kind="stable")
    offsets = run_offsets(group_keys[order])
    grouped = {
        name: lists(pa.array(items).take(order), offsets)
        for name, items in columns.items()
    }
    return pa.table(
        {key_column: group_keys[order[offsets[:-1]]].astype(np.int64), **grouped}
    )


def flatten_list_column(table: pa.Table, column: str) -> pa.Array:
    """Flatten a list column into a single array, in row order."""
    return table[column].combine_chunks().flatten()


def repeat_per_item(table: pa.Table, column: str, list_column: str) -> np.ndarray:
    """Repeat each value of a scalar column once per element of that row's `list_column`."""
    counts = table[list_column].combine_chunks().value_lengths().to_numpy()
    return np.repeat(table[column].to_numpy(), counts)
