"""Ragged-array utilities for code that runs on executors.

Lists are stored contiguously in one flat array; list `i` spans `[offsets[i], offsets[i + 1])`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of `width` elements that fits within a single list."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True within each list."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def portions(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices that batch consecutive lists, with at most `max_elements` elements per batch.

    A list that exceeds the limit gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(get_parent_indices(offsets[start] + max_elements, offsets)), start + 1
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` hashes, by upper 32 bits.

    Ties go to the leftmost position, so identical windows always select the same element.
    """
    minima = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the bytes in which element `i` is the `dtype` value at byte offset `i`."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` lists. The values must be sorted by parent index."""
    return to_list_array(
        lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists)), values
    )
