"""Word shingle sets, their similarity sketches, and exact comparison within a small batch."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from envtally.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    hash_columns,
    splitmix64,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
    runs,
)
from envtally.llm.words import EncodedWords

_ROUND_BITS = 16
_EMPTY_BIN = np.iinfo(np.uint64).max
_CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sets of distinct 64-bit shingle hashes. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build each text's set of ``shingle_size``-word shingles, lowercasing ASCII letters.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        words = EncodedWords.of(texts, lower=True)
        words = words.padded(
            np.where(words.counts > 0, np.maximum(words.counts, shingle_size), 0)
        )
        text_idx, starts = words.windows(shingle_size)
        word_hashes = words.vocabulary_hashes()[words.codes]
        hashes = hash_columns(
            word_hashes[starts + offset] for offset in range(shingle_size)
        )
        dedup_keys = hashes ^ splitmix64(text_idx)
        order = np.argsort(dedup_keys)
        keep_mask = np.empty(len(dedup_keys), bool)
        keep_mask[order] = run_start_mask(dedup_keys[order])
        return cls(
            hashes[keep_mask],
            sizes_to_offsets(np.bincount(text_idx[keep_mask], minlength=len(texts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return an order-independent hash of each set."""
        return row_sums(self.hashes.view(np.int64), self.bounds)

    def sketches(self, num_bins: int) -> np.ndarray:
        """Return similarity sketches as a (set, bin) array.

        Two sets match in a given bin with probability equal to their Jaccard similarity.

        See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). In each of the first
        ``num_bins`` rounds, every element is hashed to a random bin. The next ``num_bins`` rounds
        assign all elements to each bin in turn, so that no bin stays empty. A bin keeps the minimum
        value from its earliest round. A set is done once all its bins are filled, which for a large
        set takes a single round.
        """
        sketches = np.full((len(self.sizes), num_bins), _EMPTY_BIN)
        pending = np.flatnonzero(self.sizes)
        rounds_done = 0
        while len(pending):
            rounds = np.arange(
                rounds_done, min(rounds_done + rounds_done // 2 + 1, 2 * num_bins)
            )[:, None]
            sizes = self.sizes[pending]
            round_hashes = splitmix64(
                self.hashes[concat_ranges(self.bounds[pending], sizes)]
                ^ splitmix64(rounds)
            )
            random_bins = ((round_hashes & 0xFFFFFFFF) * num_bins >> 32).view(np.int64)
            bins = np.where(rounds < num_bins, random_bins, rounds - num_bins)
            values = (
                rounds.astype(np.uint64) << 64 - _ROUND_BITS
                | round_hashes >> _ROUND_BITS
            )
            flat_indices = np.repeat(pending * num_bins, sizes) + bins
            np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
            pending = pending[(sketches[pending] == _EMPTY_BIN).any(axis=1)]
            rounds_done += len(rounds)
        return sketches

    def overlaps(self) -> np.ndarray:
        """Return the exact pairwise intersection sizes as a (set, set) array."""
        num_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        run_starts, set_counts = runs(run_start_mask(self.hashes[order]))
        run_starts = run_starts[set_counts > 1]
        set_counts = set_counts[set_counts > 1]
        set_idx = sizes_to_row_indices(self.sizes)[order]
        chunk_size = max(1, _CELLS_PER_CHUNK // num_sets)
        overlaps = np.zeros((num_sets, num_sets), np.int64)
        for offset in range(0, len(run_starts), chunk_size):
            starts = run_starts[offset : offset + chunk_size]
            sizes = set_counts[offset : offset + chunk_size]
            incidence = np.zeros((len(starts), num_sets), np.float32)
            incidence[
                sizes_to_row_indices(sizes), set_idx[concat_ranges(starts, sizes)]
            ] = 1
            overlaps += (incidence.T @ incidence).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps

    def groups(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets are adjacent if their Jaccard similarity is at least ``threshold``.
        """
        overlaps = self.overlaps()
        unions = self.sizes + self.sizes[:, None] - overlaps
        adjacency = overlaps * threshold.denominator >= unions * threshold.numerator
        labels = np.arange(len(adjacency))
        while True:
            min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
            if (min_labels == labels).all():
                return labels
            labels = min_labels[min_labels]
