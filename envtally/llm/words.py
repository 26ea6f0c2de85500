"""Dictionary-encoded words for a batch of texts split on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from envtally.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges


@dataclass(frozen=True)
class EncodedWords:
    """Text ``i`` consists of the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> EncodedWords:
        """Split non-null texts into words. ``lower`` lowercases ASCII letters only."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike the codes, hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def padded(self, target_counts: np.ndarray) -> EncodedWords:
        """Pad each text to its target word count with the empty string, which is never a word."""
        offsets = sizes_to_offsets(target_counts)
        codes = np.full(offsets[-1], len(self.vocabulary))
        codes[concat_ranges(offsets[:-1], self.counts)] = self.codes
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return EncodedWords(vocabulary, codes, offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset in ``codes`` of every ``size``-word window."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return sizes_to_row_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def window_keys(
        self, group_ids: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return integer keys that match if and only if windows have the same group and words."""
        keys, base = group_ids, len(self.vocabulary)
        for offset in range(size):
            if (int(keys.max(initial=0)) + 1) * base >= 2**63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * base + self.codes[starts + offset]
        return keys
