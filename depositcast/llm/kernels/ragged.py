"""Ragged arrays: variable-length rows stored as a flat values array and row offsets."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Create a view of an Arrow string or binary column. The column must not contain nulls."""
        _, offsets_buffer, data_buffer = (
            large_column := column.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            large_column.offset : large_column.offset + len(large_column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """Create a ragged array from an Arrow column of numeric lists."""
        return cls.from_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    @classmethod
    def concat(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values = np.concatenate([part.values for part in parts])
        return cls.from_lengths(
            values, np.concatenate([part.lengths for part in parts])
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self.offsets) - 1, self.values.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        return sums

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        return gather_slices(self.values, starts, self.offsets[indices + 1] - starts)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(
            values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def to_bytes(self) -> pa.Array:
        """Return an Arrow binary column containing the raw bytes of each row."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in the flat array to row indices."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Gather slices of `values` into a ragged array with one row per slice."""
    return Ragged.from_lengths(values[concat_ranges(starts, lengths)], lengths)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list-of-structs column from row offsets and one flat array per field."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
