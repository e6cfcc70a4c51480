"""Flat NumPy representations of Arrow columns, for vectorized processing of thousands of texts per call."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaybook.runtime.in_tasks import Batches

# Approximate amount of text a task processes at a time, regardless of Spark's batch size. Longer texts are not split.
CHUNK_BYTES = 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> RaggedArray:
        """Build from a string or binary column without nulls, viewing its bytes as `dtype`."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets_buffer, data_buffer = column.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            bounds[0] : bounds[-1]
        ].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build from a numeric list column, treating null lists as empty."""
        sizes = pc.list_value_length(column).fill_null(0)
        return cls(
            np.asarray(pc.list_flatten(column)), sizes_to_offsets(np.asarray(sizes))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def part(self, row_slice: slice) -> RaggedArray:
        """Return a slice of consecutive rows without copying their values."""
        bounds = self.bounds[row_slice.start : row_slice.stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row boundaries and the given values."""
        return RaggedArray(values, self.bounds)

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self))
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        offsets_buffer = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )


def iter_run_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    boundaries = (
        [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        if len(keys)
        else []
    )
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_chunk_slices(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows, each totaling about `size` bytes or list elements."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return iter_run_slices(
        sizes_to_offsets(np.asarray(lengths.fill_null(0)))[:-1] // size
    )


def iter_chunks(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with about `size` bytes or list elements in `column`."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_chunk_slices(batch[column], size)
        )
        _release_free_memory()


def _release_free_memory() -> None:
    """Release unused memory to the OS. Python workers outlive tasks, and their allocators would retain peak memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
