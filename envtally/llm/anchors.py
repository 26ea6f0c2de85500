"""Content-defined anchors (minimizers), which give identical byte windows the same partition key.

A window's anchor is its fixed-size substring with the minimum hash (Schleimer et al.,
"Winnowing", 2003). It depends only on the window's bytes, and adjacent windows usually share
it, so a text has far fewer anchors than windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from envtally.llm.arrays import run_start_mask, splitmix64

_POSITION_BITS = 24
_WINDOWS_PER_BLOCK = 1 << 16


class Segments(NamedTuple):
    """Runs of windows that share an anchor, starting at ``[start, stop)`` in row ``text``.

    ``key`` is the anchor's hash. The anchor is at a different offset in each window of a segment,
    so no two of those windows are equal.
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Segments:
    """Group the sliding windows of a ragged array into segments by anchor. Sizes are in bytes."""
    text_starts = offsets[:-1][np.diff(offsets) >= window_size]
    if not len(text_starts):
        return Segments(*[text_starts] * 4)
    window_starts, anchor_positions, keys = map(
        np.concatenate, zip(*_iter_anchor_changes(data, window_size, anchor_size))
    )
    starts = np.sort(
        np.concatenate([window_starts[run_start_mask(anchor_positions)], text_starts])
    )
    starts = starts[run_start_mask(starts)]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - window_size + 1
    )
    text_indices, starts, stops = (
        values[starts < stops] for values in (text_indices, starts, stops)
    )
    keys = keys[np.searchsorted(window_starts, starts, "right") - 1].view(np.int64)
    return Segments(
        text_indices,
        starts - offsets[text_indices],
        stops - offsets[text_indices],
        keys,
    )


def _iter_anchor_changes(
    data: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (window starts, anchor positions, anchor hashes) of each block's anchor changes."""
    for block_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_substrings(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + window_size - 1],
            anchor_size,
        )
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        for shift in _iter_doubling_shifts(window_size - anchor_size + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        starts = np.flatnonzero(run_start_mask(minimizers))
        positions = (minimizers[starts] % (1 << _POSITION_BITS)).astype(np.int64)
        yield block_start + starts, block_start + positions, hashes[positions]


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    shifts = list(_iter_doubling_shifts(size))
    for shift, multiplier in zip(shifts, splitmix64(np.arange(len(shifts))) | 1):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return splitmix64(hashes)


def _iter_doubling_shifts(size: int) -> Iterator[int]:
    """Yield shifts that grow a window from one element to ``size``, at most doubling each time."""
    width = 1
    while width < size:
        yield min(width, size - width)
        width *= 2
