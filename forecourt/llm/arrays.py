"""Helpers for ragged arrays, stored as flat values plus row start offsets and a final end offset."""

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Compute row offsets from row sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_arrow_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow string, binary or list array into its underlying buffer."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offset_dtype = (
        np.int64 if is_large or pa.types.is_large_list(values.type) else np.int32
    )
    offsets = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )
    return offsets[values.offset :].astype(np.int64)


def row_indices_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_from_sizes(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def from_binary(
    values: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of a string or binary array, and its row offsets."""
    offsets = get_arrow_offsets(values)
    flat = np.frombuffer(values.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's bytes."""
    byte_offsets = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
