"""Hashed feature counts of texts, stored as the rows of a sparse matrix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from envtally.llm.arrays import run_start_mask, row_sums, runs


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. Row ``i`` has ``values`` at distinct ``columns`` in ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(
        cls, features: Iterable[tuple[np.ndarray, np.ndarray]], num_rows: int, bits: int
    ) -> SparseRows:
        """Count features, given as arrays of (row index, 64-bit hash), in ``2 ** bits`` columns."""
        dtype = np.min_scalar_type(num_rows << bits)
        flat_indices = np.concatenate(
            [
                row_idx.astype(dtype) << bits | (hashes >> 64 - bits).astype(dtype)
                for row_idx, hashes in features
            ]
        )
        flat_indices.sort()
        run_starts, counts = runs(run_start_mask(flat_indices))
        flat_indices = flat_indices[run_starts]
        offsets = np.searchsorted(
            flat_indices, np.arange(num_rows + 1, dtype=dtype) << bits
        )
        return cls((flat_indices & (1 << bits) - 1).astype(np.int32), counts, offsets)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self.bounds):
            yield self.columns[start:stop], self.values[start:stop]

    def root_shares(self) -> SparseRows:
        """Return the square roots of the relative frequencies, giving each row unit L2 norm."""
        totals = np.repeat(row_sums(self.values, self.bounds), np.diff(self.bounds))
        return replace(self, values=np.sqrt(self.values / totals).astype(np.float32))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights[self.columns] * self.values, self.bounds)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
