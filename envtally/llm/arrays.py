"""NumPy helpers for ragged arrays and hashing.

A ragged array is a flat array plus ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return well-distributed 64-bit hashes of integers. ``seed`` selects the hash function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(_SPLITMIX_GAMMA) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per row of equal-length integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    indices = np.repeat(starts - sizes.cumsum() + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    boundaries = np.append(is_run_start, True).nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row of a ragged array, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
