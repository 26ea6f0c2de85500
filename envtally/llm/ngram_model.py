"""An interpolated modified Kneser-Ney n-gram model, for ranking documents by perplexity.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998)::

    P(word | context) = (count - discount(count) + freed * P(word | shorter context)) / total

Below the highest order, an n-gram's ``count`` is its continuation count: the number of distinct
words that precede it. A context's ``total`` sums the counts of the n-grams that extend it, and
``freed`` sums their discounts (the backoff mass).

Each order is counted in one pass over the texts, highest order first. Sums over *distinct*
higher-order n-grams need no second aggregation: an n-gram with k occurrences in the completed
table contributes 1/k per occurrence. As a result only hashes are shuffled, and a word's successors
never have to be collected in a single task.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from envtally.files.location import Location
from envtally.files.scratch import ScratchDir
from envtally.llm.arrays import splitmix64, row_sums
from envtally.llm.batches import (
    ROW_OVERHEAD_BYTES,
    add_text_features,
    iter_row_chunks,
    sanitize_text,
)
from envtally.llm.hash_table import Entries, HashTable, Lookup
from envtally.llm.words import EncodedWords
from envtally.settings import eager_shuffle_cleanup

# Column indices of an n-gram table. The highest-order table has only the first two.
_SEEN, _COUNT, _TOTAL, _FREED = range(4)
# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_START_TOKEN = 0
_CHUNK_BYTES = 4 << 20
_SHARD_BYTES = 10 << 20


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order. ``census`` holds their totals and counts of counts 1 to 4."""

    table: HashTable
    census: Counter

    @property
    def discounts(self) -> tuple[float, ...]:
        count_freqs = [0, *(self.census[f"count {count}"] for count in range(1, 5))]
        if not all(count_freqs[1:]):
            return _FALLBACK_DISCOUNTS
        scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        estimates = [
            k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
        ]
        return (0.0, *estimates) if min(estimates) > 0 else _FALLBACK_DISCOUNTS

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts, counts.astype(np.int64), mode="clip")

    @property
    def freed(self) -> float:
        """The total backoff mass: the sum of the discounts of all n-grams."""
        n1 = self.census["count 1"]
        n2 = self.census["count 2"]
        return float(
            np.dot(self.discounts[1:], [n1, n2, self.census["grams"] - n1 - n2])
        )


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model. ``orders`` holds one table per order, starting with unigrams."""

    orders: tuple[NgramTable, ...]

    @property
    def tokens(self) -> int:
        return self.orders[0].census["seen"]

    @property
    def vocabulary_size(self) -> int:
        return self.orders[0].census["grams"]


class _Tokens:
    """Texts tokenized as a start token, lowercased words and an end token, with n-gram hashes.

    ``grams[n - 1]`` holds the hash of the n-gram ending at each position. Short contexts are
    padded with start tokens.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = EncodedWords.of(texts, lower=True)
        words = words.padded(words.counts + 1)
        hashes = np.insert(
            words.vocabulary_hashes()[words.codes], words.bounds[:-1], _START_TOKEN
        )
        self.counts = words.counts
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.is_token = np.ones(len(hashes), bool)
        self.is_token[self.bounds[:-1]] = False
        self.grams = [hashes]
        for _ in range(order - 1):
            ngram_hashes = splitmix64(np.roll(self.grams[-1], 1)) ^ hashes
            self.grams.append(np.where(self.is_token, ngram_hashes, _START_TOKEN))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return row_sums(values * self.is_token, self.bounds)


def fit_ngram_model(
    docs: DataFrame,
    path: str | None = None,
    *,
    order: int = 3,
    text_column: str = "text",
) -> NgramModel:
    """Count all n-grams in the full texts, without pruning, and write the tables under ``path``.

    ``path`` defaults to a new directory in ``spark.checkpoint.dir``. If workers have it mounted
    they memory-map the files in place; for any other storage, Spark sends each executor a copy.
    Words are split on ASCII whitespace and A-Z is lowercased. A null or empty text contributes
    only an end token, and duplicate rows are counted each time. ``docs`` is read once per order
    and must not change between passes.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    root = Location(spark, path) if path else ScratchDir(spark, "ngrams")
    texts = docs.select(sanitize_text(docs[text_column]).alias("text"))
    total_bytes = (
        texts.select(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // _SHARD_BYTES)
    )

    orders: list[NgramTable] = []
    for length in range(order, 0, -1):
        higher_order = orders[0] if orders else None
        table_dir = root / f"{length}-grams-{uuid.uuid4().hex}"
        num_columns = 4 if higher_order else 2
        with eager_shuffle_cleanup(spark):
            entries_fn = partial(_iter_ngram_entries, length, higher_order)
            table, stats = HashTable.build(
                texts, entries_fn, _finalize_counts, table_dir, num_shards, num_columns
            )
        orders.insert(0, NgramTable(table, Counter(stats)))
    return NgramModel(tuple(orders))


def score_perplexity(
    docs: DataFrame,
    model: NgramModel,
    *,
    smoothing: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``log10_probability`` and ``perplexity`` of each full text, without a shuffle.

    Also adds ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training) and
    ``unigram_log10_probability``, a unigram baseline with additive ``smoothing``. All
    out-of-vocabulary words are treated as one unknown token. A null or empty text is scored as a
    single end token, and rows are scored independently. A model trained on an empty corpus assigns
    probability 1 to every text.
    """
    return add_text_features(
        docs,
        text_column,
        "n_tokens long, n_known long, unigram_log10_probability double, "
        "log10_probability double, perplexity double",
        lambda: partial(
            _score_texts,
            model,
            [order.table.open() for order in model.orders],
            smoothing,
        ),
        _CHUNK_BYTES,
    )


def _iter_ngram_entries(
    length: int, higher_order: NgramTable | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Entries]:
    """Yield n-gram hashes with the values that each occurrence adds to its table row."""
    lookup = higher_order and higher_order.table.open()
    for chunk in iter_row_chunks(batches, "text", _CHUNK_BYTES):
        tokens = _Tokens(chunk["text"], length + bool(higher_order))
        if higher_order:
            stats = lookup(tokens.grams[length])
            weight = tokens.is_token / np.maximum(stats[_SEEN], 1)
            total = weight * stats[_COUNT]
            backoff_mass = weight * higher_order.discount(stats[_COUNT])
            values = [
                tokens.is_token,
                weight,
                np.roll(total, -1),
                np.roll(backoff_mass, -1),
            ]
        else:
            values = [tokens.is_token, tokens.is_token]
        yield tokens.grams[length - 1], values


def _finalize_counts(sums: np.ndarray) -> tuple[np.ndarray, dict[str, int]]:
    """Round off floating-point error in the fractional sums and compute summary statistics."""
    sums[:_FREED] = np.rint(sums[:_FREED])
    sums[_FREED:] = sums[_FREED:].astype(np.float32)
    counts = sums[_COUNT]
    stats = {
        "seen": sums[_SEEN].sum(),
        "total": counts.sum(),
        "grams": (counts > 0).sum(),
    }
    stats |= {f"count {count}": (counts == count).sum() for count in range(1, 5)}
    return sums, {name: int(value) for name, value in stats.items()}


def _score_texts(
    model: NgramModel, lookups: list[Lookup], smoothing: float, texts: pa.Array
) -> dict[str, np.ndarray]:
    tokens = _Tokens(texts, len(model.orders))
    vocab_size = model.vocabulary_size + 1
    probability, unigram_counts = 1 / vocab_size, None
    total = model.orders[0].census["total"]
    backoff_mass = model.orders[0].freed
    for order, lookup, ngram_hashes in zip(model.orders, lookups, tokens.grams):
        stats = lookup(ngram_hashes)
        discounted_counts = stats[_COUNT] - order.discount(stats[_COUNT])
        interpolated = (discounted_counts + backoff_mass * probability) / np.maximum(
            total, 1
        )
        probability = np.where(total > 0, interpolated, probability)
        unigram_counts = stats[_SEEN] if unigram_counts is None else unigram_counts
        if order is not model.orders[-1]:
            total = np.roll(stats[_TOTAL], 1)
            backoff_mass = np.roll(stats[_FREED], 1)

    unigram_probability = (unigram_counts + smoothing) / (
        model.tokens + smoothing * vocab_size
    )
    log_probability = tokens.sums(np.log10(probability))
    return {
        "n_tokens": tokens.counts,
        "n_known": tokens.sums(unigram_counts > 0),
        "unigram_log10_probability": tokens.sums(np.log10(unigram_probability)),
        "log10_probability": log_probability,
        "perplexity": 10 ** (-log_probability / tokens.counts),
    }
