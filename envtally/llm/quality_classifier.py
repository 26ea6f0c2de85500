"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

N-grams are computed over both words and word shapes, so a few examples of all-caps text, markup or
repeated words generalize to any vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from envtally.llm.arrays import (
    run_start_mask,
    hash_columns,
    splitmix64,
    sizes_to_row_indices,
)
from envtally.llm.batches import add_text_features, to_code_points, iter_text_chunks
from envtally.llm.ftrl import FtrlOptimizer
from envtally.llm.sampling import Sample, draw_stratified_sample
from envtally.llm.sparse import SparseRows, sigmoid
from envtally.llm.words import EncodedWords


@dataclass(frozen=True)
class WordNgramHasher:
    """Hashes word and word-shape n-grams of length 1 to ``longest`` into ``2 ** bits`` features."""

    longest: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> SparseRows:
        counts = SparseRows.count(
            self._occurrences(EncodedWords.of(texts)), len(texts), self.bits
        )
        return counts.root_shares()

    def _occurrences(
        self, words: EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sequences = words.vocabulary_hashes()[words.codes], _hash_word_shapes(words)
        for n in range(1, self.longest + 1):
            text_indices, starts = words.windows(n)
            for sequence in sequences:
                yield text_indices, hash_columns(
                    sequence[starts + offset] for offset in range(n)
                )


def _hash_word_shapes(words: EncodedWords) -> np.ndarray:
    """Hash each word's first and last character class and whether it repeats the previous word."""
    code_points, offsets = to_code_points(words.vocabulary)
    boundary_chars = code_points[np.stack([offsets[:-1], offsets[1:] - 1])]
    unique_chars = np.unique(boundary_chars)
    char_classes = np.array(
        [ord(_get_char_class(chr(code_point))) for code_point in unique_chars], np.int64
    )
    shape_hashes = hash_columns(
        char_classes[np.searchsorted(unique_chars, boundary_chars)]
    )
    is_repeat = ~(
        run_start_mask(words.codes) | run_start_mask(sizes_to_row_indices(words.counts))
    )
    return splitmix64(shape_hashes[words.codes] + is_repeat)


def _get_char_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character


@dataclass(frozen=True)
class QualityModel:
    grams: WordNgramHasher
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.grams.of(texts).dot(self.weights) + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    label_column: str = "quality",
    max_sample_bytes: int = 16 << 20,
    grams: WordNgramHasher = WordNgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train on a sample of at most ``max_sample_bytes``, split equally between labels 0 and 1.

    The label column comes from ``labels``, joined by id, or from ``docs`` if ``labels`` is omitted.
    Rows with a null label are skipped. If no rows are labelled, every text scores 0.5. The id is
    never used as a feature.
    """
    sample = draw_stratified_sample(
        docs, labels, max_sample_bytes, label_column, id_column, text_column
    )
    return _fit(sample, grams, optimizer, seed)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, computed from the full text.

    A null or empty text has no features, so its score depends only on the intercept. Rows are
    scored independently. The model sent to tasks has ``2 ** grams.bits`` weights regardless of
    data size.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"quality_score": model.scores(texts)}

    return add_text_features(
        docs, text_column, "quality_score double", lambda: score_batch
    )


def _fit(
    sample: Sample, grams: WordNgramHasher, optimizer: FtrlOptimizer, seed: int
) -> QualityModel:
    feature_rows = [
        row for texts in iter_text_chunks(sample.texts) for row in grams.of(texts)
    ]
    weights = optimizer.fit(feature_rows, sample.labels == 1, 1 << grams.bits, seed)
    return QualityModel(grams, weights[:-1].astype(np.float32), float(weights[-1]))
