"""Helpers for variable-length segments stored contiguously in flat arrays.

``offsets`` always has one more element than there are segments: segment ``i`` spans
``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids_and_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    order = np.argsort(values)
    run_offsets = find_run_offsets(values[order])
    indices = np.empty_like(order)
    indices[order] = np.repeat(
        np.minimum.reduceat(order, run_offsets[:-1]), np.diff(run_offsets)
    )
    return indices


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on large arrays."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def flatten(
    values: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of non-null strings, with ``terminator`` appended to each."""
    values = values.cast(pa.binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if terminator:
        values = pc.binary_join_element_wise(values, b"", terminator)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` as an Arrow binary array with one value per segment, without copying it."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
