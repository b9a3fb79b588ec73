"""Ragged arrays: variable-length rows in one flat NumPy array, used to process Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``; the rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split values into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """View texts as rows of UTF-8 bytes, treating nulls as empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """View an Arrow array of numeric lists, treating nulls as empty rows."""
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row_slice: slice) -> RaggedArray:
        bounds = self.bounds[row_slice.start : row_slice.stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.bounds[:-1]

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def positions(self) -> np.ndarray:
        """Return each value's position within its row."""
        return concat_ranges(0, self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row bounds and the given values."""
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build new rows from slices of the flat values."""
        return RaggedArray.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index."""
        return self.cut(
            self.bounds[indices], self.bounds[indices + 1] - self.bounds[indices]
        )

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row to a single value, returning zero for empty rows."""
        result = np.zeros(len(self), self.values.dtype)
        is_nonempty = self.sizes > 0
        result[is_nonempty] = ufunc.reduceat(self.values, self.starts[is_nonempty])
        return result

    def to_arrow(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return as_lists(as_arrow(self.values), self.bounds)

    def to_binary(self) -> pa.Array:
        """Return rows of bytes as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def as_arrow(values: np.ndarray | RaggedArray | pa.Array) -> pa.Array:
    """Convert values to Arrow, viewing uint64 as int64 because Spark has no unsigned types."""
    if isinstance(values, RaggedArray):
        return values.to_arrow()
    if isinstance(values, np.ndarray):
        return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
    return values


def as_lists(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_structs(**fields: np.ndarray | RaggedArray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(
        [as_arrow(field) for field in fields.values()], list(fields)
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` over all starts and sizes."""
    output_offsets = np.cumsum(sizes) - sizes
    return np.repeat(starts - output_offsets, sizes) + np.arange(sizes.sum())


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``; an oversized item gets its own."""
    cum_weights, start = np.cumsum(weights), 0
    while start < len(cum_weights):
        cutoff = cum_weights[start] - weights[start] + max_weight
        stop = max(start + 1, int(np.searchsorted(cum_weights, cutoff, "right")))
        yield slice(start, stop)
        start = stop


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Hashes are compared by their upper 32 bits, with ties broken by the lowest index.
    """
    min_keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_width += step
    return (min_keys & np.uint64(0xFFFFFFFF)).view(np.int64)
