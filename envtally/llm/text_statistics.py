"""Word, symbol and repetition counts per text, and the basic quality rule that uses them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from envtally.llm.arrays import run_start_mask, row_sums
from envtally.llm.batches import to_utf8_bytes
from envtally.llm.words import EncodedWords

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class BaseQualityRule:
    """Quality rule that rejects texts that are too short or too repetitive."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def compute_text_statistics(
    texts: pa.Array, words: EncodedWords
) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS_SCHEMA`` columns from texts and their encoded words."""
    data, offsets = to_utf8_bytes(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths[words.codes], words.bounds),
        "n_symbols": row_sums(_IS_SYMBOL[data], offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    text_idx = pc.list_parent_indices(lines).to_numpy().astype(np.int64)
    keys = np.sort(
        (text_idx << 32 | lines.values.dictionary_encode().indices.to_numpy())[has_word]
    )
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def _count_words_in_repeated_windows(words: EncodedWords) -> np.ndarray:
    text_idx, starts = words.windows(_REPEAT_WINDOW)
    keys = words.window_keys(text_idx, starts, _REPEAT_WINDOW)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
    repeated_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(is_covered, words.bounds)
