"""Small NumPy helpers that the operators' tasks share."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of unsigned 64-bit values."""
    return mix64(first * GOLDEN + second)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size - 1``, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most. A larger item stands alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, whose hash table is far slower than a sort when most values differ."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of those ``wanted`` that are among the sorted ``keys``, and their places there."""
    places = np.searchsorted(keys, wanted)
    inside = np.flatnonzero(places < len(keys))
    found = inside[keys[places[inside]] == wanted[inside]]
    return found, places[found]


class KeySet:
    """Sorted hashes behind a presence table, for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._present = np.zeros(16 << len(keys).bit_length(), bool)
        self._present[self._slots(keys)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``find_sorted``."""
        likely = np.flatnonzero(self._present[self._slots(wanted)])
        found, places = find_sorted(self.keys, wanted[likely])
        return likely[found], places

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._present) - 1)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
