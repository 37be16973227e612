"""Utilities for ragged arrays: variable-length sequences stored in one flat NumPy array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in ``sorted_values``, which must be sorted and non-empty."""
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``max_size``, or of one oversized item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert flat values to an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class TimeMajorLayout:
    """A packed layout that vectorizes each step of a recurrence across all sequences.

    Elements are grouped by time step. Sequences are sorted by descending length, so those active at
    each step are a prefix of those active at the previous step.
    """

    def __init__(self, lengths: np.ndarray):
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._widths = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        self._bounds = lengths_to_offsets(self._widths)
        self.slots = self._bounds[concat_ranges(0, lengths)] + np.repeat(
            length_ranks, lengths
        )
        self.first = slice(0, int(self._widths[0]))

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Reorder flat values into time-major order. Index the result with ``slots`` to unpack."""
        packed = np.empty_like(values)
        packed[self.slots] = values
        return packed

    def predecessors(self) -> np.ndarray:
        """For each slot after ``first``, return the slot of its sequence's previous element."""
        later_slots = np.arange(self.first.stop, len(self.slots))
        return later_slots - np.repeat(self._widths[:-1], self._widths[1:])

    def steps(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield the (predecessor, current) slot slices for each time step after the first."""
        offsets = self._bounds.tolist()
        time_steps = range(1, len(self._widths))
        for step in reversed(time_steps) if backward else time_steps:
            prev_start, start, stop = offsets[step - 1 : step + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)
