"""Small NumPy and Arrow helpers for executor-side code."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the offsets of their boundaries."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given item sizes, return each element's item index and its position within that item."""
    item_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(sizes)[item_indices],
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous chunks that exceed `target_size` by at most their last item."""
    starts = np.flatnonzero(
        flag_run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


class HashCache:
    """A fixed-size, direct-mapped cache of a few integers per hash. Collisions evict old entries."""

    def __init__(self, slots: int, num_columns: int) -> None:
        self._rows = np.zeros((slots, 1 + num_columns), np.int64)
        # To avoid false hits, an empty slot must hold a key that maps to a different slot.
        self._rows[0, 0] = 1

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache-hit mask for `keys` and the value columns, which are valid only for hits."""
        rows = self._rows.take(keys % len(self._rows), axis=0)
        return rows[:, 0] == keys, rows[:, 1:].T

    def note(self, keys: np.ndarray, *columns: np.ndarray) -> None:
        """Store the value columns for the given keys."""
        slots, first_indices = np.unique(keys % len(self._rows), return_index=True)
        self._rows[slots] = np.column_stack([keys, *columns])[first_indices]
