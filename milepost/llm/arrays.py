"""NumPy helpers for hashing and for ragged arrays (variable-length segments stored in one flat array)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def seed_increments(start: int, stop: int) -> np.ndarray:
    """Return the increments to add to a hash before `mix64`, one per independent random draw."""
    return np.arange(start + 1, stop + 1, dtype=np.uint64) * SPLITMIX_INCREMENT


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    segment_ids = parent_indices(lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def reduce_each(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with `operation`, returning 0 for empty segments."""
    reduced = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced[is_nonempty] = operation.reduceat(values, offsets[:-1][is_nonempty])
    return reduced


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Presorting the high bits packed with the index makes it twice as fast."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    presort_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return presort_order[np.argsort(hashes[presort_order], kind="stable")]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array. Spark has no unsigned types, so uint64 is bit-cast to int64."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), signed)


def from_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list in a numeric Arrow list array."""
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_numpy()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of an Arrow string or binary column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
