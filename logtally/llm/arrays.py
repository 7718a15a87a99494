"""NumPy helpers for vectorised processing within a task.

Variable-length rows are stored as a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def enable_memory_reuse() -> None:
    """Make later temporary arrays reuse freed memory instead of page faulting on every allocation.

    The C allocator retains freed blocks up to the size of the largest block freed so far, capped at 32 MB.
    """
    np.empty(31 << 20, np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_nonempty), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_padded_matrix(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the rows as a matrix, truncated or zero-padded to ``width``."""
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    Key and index are packed into one integer when they fit, which is much faster than an argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        sort_order = np.argsort(keys)
        return keys.take(sort_order), sort_order
    packed = np.sort(
        keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    )
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def get_byte_offsets(texts: pa.Array) -> np.ndarray:
    """Return the offsets of a string or binary array's values in its data buffer."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the row offsets."""
    offsets = get_byte_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a list array, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from columns of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each byte offset, including one past the end. The data is zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte slice."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    values = (
        sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return row_sums(
        mix64(values + remaining.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts),
        np.uint64,
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each index pair (union-find). ``roots`` maps each index to the smallest index in its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left, right = left[unmerged], right[unmerged]
        pair_roots = (roots[left], roots[right])
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
