"""NumPy and Arrow helpers for processing ragged arrays within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always flagged."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and its position within that segment."""
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(counts)[segment_indices],
    )


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split rows into consecutive ranges by size. A range may exceed ``limit`` by less than its last row's size."""
    starts = np.flatnonzero(
        flag_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a 64-bit avalanche mix so that every output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
