"""Toxicity classifier using character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). The ratios upweight the few discriminative
n-grams, so a linear model can learn them from little data. Character n-grams also match inflected
and obfuscated spellings of a word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from envtally.llm.arrays import splitmix64, sizes_to_row_indices, concat_ranges
from envtally.llm.batches import add_text_features, to_code_points, iter_text_chunks
from envtally.llm.ftrl import FtrlOptimizer
from envtally.llm.sampling import Sample, draw_stratified_sample
from envtally.llm.sparse import SparseRows, sigmoid
from envtally.llm.words import EncodedWords

DEFAULT_OPTIMIZER = FtrlOptimizer(alpha=50.0, beta=0.05, l1=0.1, l2=0.0001)
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes the character n-grams of lowercased, space-padded words into ``2 ** bits`` columns."""

    shortest: int = 3
    longest: int = 6
    bits: int = 20

    def of(self, texts: pa.Array) -> SparseRows:
        words = EncodedWords.of(pc.utf8_lower(texts))
        return SparseRows.count(
            self._occurrences(words), len(texts), self.bits
        ).root_shares()

    def _occurrences(
        self, words: EncodedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        padded_words = pc.binary_join_element_wise(
            "", words.vocabulary.cast(pa.string()), "", " "
        )
        code_points, offsets = to_code_points(padded_words)
        text_idx = sizes_to_row_indices(words.counts)
        starts = offsets[words.codes]
        hashes = np.zeros(len(code_points), np.uint64)
        for n in range(1, self.longest + 1):
            last_chars = code_points[n - 1 :]
            hashes = splitmix64(hashes[: len(last_chars)] ^ last_chars)
            if n >= self.shortest:
                ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)[words.codes]
                yield np.repeat(text_idx, ngram_counts), hashes[
                    concat_ranges(starts, ngram_counts)
                ]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose ``weights`` are the learned weights times the log-count ratios."""

    grams: CharNgramHasher
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.grams.of(texts).dot(self.weights) + self.intercept)


def log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in toxic versus clean texts.

    Both frequencies get the same prior, equal to ``smoothing`` counts in the smaller class, so an
    unseen n-gram has a log ratio of 0 regardless of class imbalance.
    """
    totals = max(1, toxic_counts.sum()), max(1, clean_counts.sum())
    prior = smoothing / min(totals)
    return np.log(
        (toxic_counts / totals[0] + prior) / (clean_counts / totals[1] + prior)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    label_column: str = "toxic",
    max_sample_bytes: int = 8 << 20,
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 2.0,
    optimizer: FtrlOptimizer = DEFAULT_OPTIMIZER,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a classifier for labels 0 and 1 on at most ``max_sample_bytes``, half for each label.

    Labels are joined from ``labels`` by id if given, otherwise read from ``docs``. Rows with a null
    label are skipped. With no labelled rows, every text scores 0.5. The id is never a feature.
    """
    sample = draw_stratified_sample(
        docs, labels, max_sample_bytes, label_column, id_column, text_column
    )
    return _fit(sample, grams, smoothing, optimizer, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity_score``, the probability of label 1, computed from the full text.

    Null or empty text has no features and is scored from the intercept alone. Rows are scored
    independently. The model sent to tasks has ``2 ** grams.bits`` weights regardless of the data.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"toxicity_score": model.scores(texts)}

    return add_text_features(
        docs, text_column, "toxicity_score double", lambda: score_batch, _CHUNK_BYTES
    )


def _fit(
    sample: Sample,
    grams: CharNgramHasher,
    smoothing: float,
    optimizer: FtrlOptimizer,
    seed: int,
) -> ToxicityModel:
    rows = [
        row
        for texts in iter_text_chunks(sample.texts, _CHUNK_BYTES)
        for row in grams.of(texts)
    ]
    is_toxic = sample.labels == 1
    num_features = 1 << grams.bits
    doc_freqs = np.zeros((2, num_features), np.int32)
    for (columns, _), label in zip(rows, is_toxic):
        doc_freqs[int(label), columns] += 1
    ratios = log_count_ratios(doc_freqs[1], doc_freqs[0], smoothing)

    for columns, values in rows:
        values *= ratios[columns]
    weights = optimizer.fit(rows, is_toxic, num_features, seed)
    return ToxicityModel(
        grams, (weights[:-1] * ratios).astype(np.float32), float(weights[-1])
    )
