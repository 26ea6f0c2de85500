"""Language identification with a byte-level bidirectional recurrent network.

Texts are split into consecutive windows for both training and inference, so a long text becomes
many short sequences. The network classifies every byte, and a document's probabilities are the
mean over all of its bytes. See Kocmi and Bojar, "LanideNN" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from envtally.llm import gru
from envtally.llm.arrays import run_start_mask, sizes_to_row_indices, concat_ranges
from envtally.llm.batches import add_text_features, to_utf8_bytes
from envtally.llm.sampling import Sample, draw_stratified_sample

UNDETERMINED = "und"
_WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 1024
_TRAIN_BATCH_SIZE = 128
_TRUNCATED_FRACTION = 0.25
_LEARNING_RATE = 0.03


class _Windows:
    """Fixed-size byte windows over a batch of texts.

    For each window, ``text`` holds the index of its text, ``starts`` its byte offset, and
    ``stops`` the offset at which its text ends.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._data, offsets = to_utf8_bytes(texts)
        window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
        self.text = sizes_to_row_indices(window_counts)
        self.starts = offsets[self.text] + _WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        self.stops = offsets[self.text + 1]

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        """Return the selected windows as a padded (time step, window) array."""
        positions = self.starts[indices] + np.arange(_WINDOW_BYTES)[:, None]
        symbols = self._data.take(positions, mode="clip").astype(np.intp)
        symbols[positions >= self.stops[indices]] = gru.PAD
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: gru.BidirectionalGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) array whose rows sum to 1, or to 0 for an empty text."""
        windows = _Windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(windows.text), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            window_sums = self.network.probabilities(windows.symbols(batch)).sum(axis=1)
            text_starts = np.flatnonzero(run_start_mask(windows.text[batch]))
            sums[windows.text[batch][text_starts]] += np.add.reduceat(
                window_sums.T, text_starts, dtype=float
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs = self.probabilities(texts.filter(has_letters))
            language[has_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            score[has_letters] = probs.max(axis=1)
        return {"lang_pred": language, "lang_score": score}


def fit_language_model(
    labelled_df: DataFrame,
    label_column: str = "lang",
    *,
    max_sample_bytes: int = 8 << 20,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train on a stratified sample of at most ``max_sample_bytes``, split equally by language.

    Rows with a null language, or a null or empty text, are ignored. The id is only used for
    sampling. ``hidden_size`` is the number of units per direction: inference cost grows with it,
    and more than a handful of languages need more units and ``steps``.
    """
    sample = draw_stratified_sample(
        labelled_df, None, max_sample_bytes, label_column, id_column, text_column
    )
    return _fit(sample, hidden_size, steps, np.random.default_rng(seed))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, averaged over every byte of the text.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model was
    trained on no languages. Ties go to the language that sorts first. Rows are scored
    independently.
    """
    return add_text_features(
        docs, text_column, "lang_pred string, lang_score double", lambda: model.predict
    )


def _fit(
    sample: Sample, hidden_size: int, steps: int, rng: np.random.Generator
) -> LanguageModel:
    windows = _Windows(sample.texts)
    languages, labels = np.unique(
        sample.labels[windows.text].astype(str), return_inverse=True
    )
    network = gru.BidirectionalGru.random(hidden_size, len(languages), rng)

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Sample languages in proportion to the square root of their share to upsample rare ones.
        weights = sample.weights[windows.text]
        sampling_weights = weights / np.sqrt(np.bincount(labels, weights))[labels]
        for indices in rng.choice(
            len(labels),
            (steps, _TRAIN_BATCH_SIZE),
            p=sampling_weights / sampling_weights.sum(),
        ):
            symbols = windows.symbols(indices)
            # Randomly truncate some windows so the network learns to handle one- or two-word texts.
            lengths = rng.integers(
                2, _WINDOW_BYTES / _TRUNCATED_FRACTION, _TRAIN_BATCH_SIZE
            )
            symbols[np.arange(_WINDOW_BYTES)[:, None] >= lengths] = gru.PAD
            yield symbols, labels[indices]

    if len(languages) > 1:
        gru.train(
            network,
            iter_batches(),
            np.linspace(_LEARNING_RATE, 0, steps, endpoint=False),
        )
    return LanguageModel(tuple(languages.tolist()), network)
