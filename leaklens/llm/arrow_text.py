"""Helpers for tasks that work on Arrow batches of texts with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    The arrays that a task derives from a text are several times its size, so
    memory follows this limit and the longest single text, not the batch.
    """
    if batch.num_rows == 0:
        return
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    slot = (np.cumsum(size) - size) // limit
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def returns_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator]) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """``work`` on Arrow batches, which gives its memory back to the system when its task ends.

    Spark keeps Python workers for later tasks.  Without this, idle ones hold what
    their largest task took, while the JVM beside them needs it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()  # NumPy's arrays too

    return run


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row offsets (from 0) and the flat values of a list column without nulls."""
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    return offsets - offsets[0], lists.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``flat[start:start + size]``."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


def hash_strings(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string, equal in every task and run."""
    from pandas.util import hash_array

    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (an invertible mix of shifts and products)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
