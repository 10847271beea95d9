"""Vectorized NumPy helpers for processing batches of documents.

A batch's values are stored in one flat array. ``bounds`` is an offsets array with one more entry
than there are documents: the values of document ``i`` are ``values[bounds[i]:bounds[i + 1]]``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` consecutive hashes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_size += step
    return hashes


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to their bounds."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column; the first is True."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each group. Empty groups sum to 0, and unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, size: int
) -> pa.ListArray:
    """Group values into ``size`` lists. The input must be sorted by ``group_ids``."""
    bounds = np.searchsorted(group_ids, np.arange(size + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each group's values into one binary value."""
    offsets = pa.array(bounds * values.dtype.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into values and bounds. Nulls become empty groups."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.dtype.itemsize


def compress_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each group like :func:`pack_binary_array`, with Zstandard compression.

    Each group is byte-transposed first (all first bytes, then all second bytes, and so on), which
    compresses small or sorted numbers far better than Spark's shuffle compression.
    """
    byte_matrix = (
        np.ascontiguousarray(values)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    frames = [
        compress(byte_matrix[start:end].T.tobytes()) for start, end in pairwise(bounds)
    ]
    return pa.array(frames, pa.binary())


def decompress_binary_array(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a column produced by :func:`compress_binary_array` into values and bounds."""
    decompress = zstandard.ZstdDecompressor().decompress
    itemsize = np.dtype(dtype).itemsize
    frames = column.to_pylist()
    bounds = counts_to_bounds(
        [zstandard.frame_content_size(frame) // itemsize for frame in frames]
    )
    byte_matrix = np.empty((bounds[-1], itemsize), np.uint8)
    for frame, (start, end) in zip(frames, pairwise(bounds)):
        byte_matrix[start:end] = (
            np.frombuffer(decompress(frame), np.uint8).reshape(itemsize, end - start).T
        )
    return byte_matrix.reshape(-1).view(dtype), bounds
