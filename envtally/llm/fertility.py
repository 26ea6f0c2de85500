"""Quality rules based on tokenizer fertility: how efficiently a public vocabulary encodes a text.

Prose has a stable number of characters per token. Encoded data and symbol noise have far fewer,
broken encodings trigger byte fallback, and menus or repeated phrases use few distinct tokens.
Normal ranges depend on the writing system, so thresholds are set per script or language.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log2, when

from envtally.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
    runs,
)
from envtally.llm.batches import add_text_features, to_code_points
from envtally.llm.text_statistics import (
    STATISTICS_SCHEMA,
    BaseQualityRule,
    compute_text_statistics,
)
from envtally.llm.vocabularies import Tokenizer, Vocabulary
from envtally.llm.words import EncodedWords

OTHER_SCRIPT = "Other"
_METRICS_SCHEMA = (
    f"{STATISTICS_SCHEMA}, script string, n_tokens long, "
    "chars_per_token double, fallback_share double, token_entropy double"
)
# Each distinct word is tokenized once per chunk, so larger chunks save work.
_CHUNK_BYTES = 2 << 20
_MAX_LETTER_CODE_POINT = 0x3FFFF


@dataclass(frozen=True)
class FertilityThresholds:
    """The accepted range of each metric.

    ``min_entropy`` is in bits and applies to long texts. Short texts cannot contain as many
    distinct tokens, so the required perplexity never exceeds two thirds of the token count.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float

    def objection(self) -> Column:
        """Return the name of the first out-of-range metric, or null if all pass."""
        in_range = col("chars_per_token").between(
            self.min_chars_per_token, self.max_chars_per_token
        )
        entropy_floor = -log2(2**-self.min_entropy + 1.5 / greatest("n_tokens", lit(1)))
        return (
            when(col("fallback_share") > self.max_fallback_share, "fallback_share")
            .when(~in_range, "chars_per_token")
            .when(col("token_entropy") < entropy_floor, "token_entropy")
        )


# Thresholds for the default vocabulary, keyed by Unicode script name. It encodes most non-Latin
# scripts per character or per byte, so their prose has fewer characters per token and less entropy.
SCRIPT_THRESHOLDS = {
    "Latin": FertilityThresholds(1.8, 7.0, 0.1, 6.4),
    "Cyrillic": FertilityThresholds(1.4, 6.0, 0.1, 6.0),
    "Greek": FertilityThresholds(0.7, 4.0, 0.3, 3.8),
    "Arabic": FertilityThresholds(0.7, 4.0, 0.4, 3.6),
    "Hebrew": FertilityThresholds(0.6, 4.0, 0.5, 3.6),
    "Devanagari": FertilityThresholds(0.5, 4.0, 0.6, 3.8),
    "Thai": FertilityThresholds(0.5, 4.0, 0.6, 3.8),
    "Hangul": FertilityThresholds(0.5, 3.0, 0.8, 4.5),
    "Han": FertilityThresholds(0.4, 3.0, 0.8, 5.0),
    "Hiragana": FertilityThresholds(0.5, 3.0, 0.7, 5.0),
    "Katakana": FertilityThresholds(0.5, 3.0, 0.7, 5.0),
    OTHER_SCRIPT: FertilityThresholds(0.25, 7.0, 1.0, 2.5),
}


@dataclass(frozen=True)
class _Scripts:
    """Script lookup: ``numbers`` maps code points to indices in ``names``, 0 for non-letters."""

    names: np.ndarray
    numbers: np.ndarray

    @classmethod
    def named(cls, script_names: list[str]) -> "_Scripts":
        all_chars = "".join(map(chr, range(_MAX_LETTER_CODE_POINT + 1)))
        script_ids = np.zeros(len(all_chars), np.uint8)
        patterns = [
            r"\p{L}",
            *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in script_names),
        ]
        for script_id, pattern in enumerate(patterns, 1):
            for match in regex.finditer(f"{pattern}+", all_chars, regex.V1):
                script_ids[match.start() : match.end()] = script_id
        return cls(np.array([None, OTHER_SCRIPT, *script_names]), script_ids)

    def commonest(self, texts: pa.Array) -> np.ndarray:
        """Return each text's dominant script by letter count, or None if it has no letters."""
        code_points, offsets = to_code_points(texts)
        n_scripts = len(self.names)
        bins = sizes_to_row_indices(np.diff(offsets)) * n_scripts + self.numbers.take(
            code_points, mode="clip"
        )
        letter_counts = np.bincount(bins, minlength=len(texts) * n_scripts).reshape(
            -1, n_scripts
        )
        letter_counts[:, 0] = 0
        return self.names[letter_counts.argmax(axis=1)]


def judge_quality(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    *,
    script_bands: Mapping[str, FertilityThresholds] = SCRIPT_THRESHOLDS,
    language_bands: Mapping[str, FertilityThresholds] | None = None,
    base_rule: BaseQualityRule = BaseQualityRule(),
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Evaluate each full text and add a ``kept`` flag, with any failure reason in ``rejected_by``.

    Also adds the counts from ``compute_text_statistics``, ``base_failed``, the dominant ``script``,
    ``n_tokens``, ``chars_per_token``, ``fallback_share`` and ``token_entropy`` in bits. Each word
    is measured with a single leading space, so indentation has no effect.

    A document uses its language's thresholds if present in ``language_bands``, otherwise those of
    its dominant script; ties go to the script listed first. A text without letters has no script
    and is rejected. A null or empty text scores 0 on every metric and fails the base rule. Rows are
    evaluated independently, without a shuffle.
    """
    vocabulary = vocabulary or Vocabulary.read()
    scripts = _Scripts.named([name for name in script_bands if name != OTHER_SCRIPT])
    metrics_df = add_text_features(
        docs,
        text_column,
        _METRICS_SCHEMA,
        lambda: partial(_measure, vocabulary.load(), scripts),
        _CHUNK_BYTES,
    )
    reason = when(base_rule.failed(), "base").when(col("script").isNull(), "script")
    for language, thresholds in (language_bands or {}).items():
        reason = reason.when(docs[language_column] == language, thresholds.objection())
    for script, thresholds in script_bands.items():
        reason = reason.when(col("script") == script, thresholds.objection())
    return metrics_df.withColumns(
        {
            "base_failed": base_rule.failed(),
            "kept": reason.isNull(),
            "rejected_by": reason,
        }
    )


def _measure(
    tokenizer: Tokenizer, scripts: _Scripts, texts: pa.Array
) -> dict[str, np.ndarray]:
    words = EncodedWords.of(texts)
    stats = compute_text_statistics(texts, words)
    tokens, offsets = _tokenize(tokenizer, words)
    n_tokens = np.diff(offsets)
    divisor = np.maximum(n_tokens, 1)

    keys = np.sort(sizes_to_row_indices(n_tokens) << 32 | tokens)
    run_starts, token_counts = runs(run_start_mask(keys))
    text_indices = keys[run_starts] >> 32
    token_probs = token_counts / divisor[text_indices]
    return stats | {
        "script": scripts.commonest(texts),
        "n_tokens": n_tokens,
        "chars_per_token": (stats["word_chars"] + stats["n_words"]) / divisor,
        "fallback_share": row_sums(tokenizer.is_fallback[tokens], offsets) / divisor,
        "token_entropy": np.bincount(
            text_indices, -token_probs * np.log2(token_probs), len(texts)
        ),
    }


def _tokenize(
    tokenizer: Tokenizer, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token ids as a ragged array, encoding each distinct word only once."""
    word_tokens = tokenizer.encode(
        words.vocabulary.to_numpy(zero_copy_only=False).tolist()
    )
    sizes = np.fromiter(map(len, word_tokens), np.int64, len(word_tokens))
    token_ids = np.fromiter(chain.from_iterable(word_tokens), np.int32, sizes.sum())
    starts = sizes_to_offsets(sizes)[words.codes]
    sizes = sizes[words.codes]
    return (
        token_ids[concat_ranges(starts, sizes)],
        sizes_to_offsets(sizes)[words.bounds],
    )
