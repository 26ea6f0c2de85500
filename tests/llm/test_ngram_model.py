"""Test the Kneser-Ney model against a reference implementation of the textbook recursion."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from envtally.llm.hash_table import HashTable, _compress_entries, _decompress_entries
from envtally.llm.ngram_model import fit_ngram_model, score_perplexity
from tests.llm.brute_force import KneserNey
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_document_rows
from tests.support import physical_plan, rows

SCORE_COLUMNS = "n_tokens", "n_known", "unigram_log10_probability", "log10_probability"


def random_walk_text(seed, length=60):
    """Generate text by a random walk over the vocabulary, mostly in small forward steps."""
    rng, word_index, words = Random(seed), 0, []
    for _ in range(length):
        word_index = (word_index + int(rng.paretovariate(1))) % 300
        words.append(f"W{word_index}")
    return " ".join(words)


TRAINING_ROWS = (
    make_document_rows([random_walk_text(seed) for seed in range(120)]) + EDGE_CASE_ROWS
)
HELD_OUT_ROWS = make_document_rows(
    [
        random_walk_text("new"),
        "w1 unknown w2 W3",
        " ".join(reversed(random_walk_text("new").split())),
    ]
)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    model = fit_ngram_model(make_documents_df(spark, TRAINING_ROWS), order=order)
    reference = KneserNey([text for _, text, *_ in TRAINING_ROWS], order)
    scored_df = score_perplexity(
        make_documents_df(spark, TRAINING_ROWS + HELD_OUT_ROWS), model
    )

    assert (model.tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )
    assert model.orders[-1].discounts != (0, 0.5, 1, 1.5)
    assert "Exchange" not in physical_plan(scored_df)
    actual = rows(scored_df, "text", *SCORE_COLUMNS)
    assert len(actual) == len(TRAINING_ROWS + HELD_OUT_ROWS)
    for text, *scores in actual:
        assert scores == pytest.approx(reference.scores(text), rel=1e-6)


def test_reference_model_probabilities_sum_to_one():
    model = KneserNey([random_walk_text(seed) for seed in range(120)], 3)
    for context in [
        (model.START, model.START),
        ("w1", "w2"),
        ("unknown", "w2"),
        ("w2", "unknown"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_shards_are_sorted_and_perplexity_depends_on_word_order(spark, tmp_path):
    model = fit_ngram_model(
        make_documents_df(spark, TRAINING_ROWS[:120]), str(tmp_path / "my model 100%")
    )
    forward_row, _, reversed_row = sorted(
        rows(score_perplexity(make_documents_df(spark, HELD_OUT_ROWS), model))
    )
    assert 5 * forward_row[-1] < reversed_row[-1]

    files = Path(model.orders[-1].table.folder).iterdir()
    shards = [
        pa.ipc.open_file(file).get_batch(0)["entries"].values.to_numpy()
        for file in files
    ]
    assert len(shards) > 1 and all((keys[1:] > keys[:-1]).all() for keys in shards)


def test_model_fit_on_empty_corpus_assigns_probability_one(spark):
    scored_df = score_perplexity(
        make_documents_df(spark, HELD_OUT_ROWS[1:2]),
        fit_ngram_model(make_documents_df(spark, [])),
    )
    assert rows(scored_df, *SCORE_COLUMNS, "perplexity") == [(5, 0, 0.0, 0.0, 1.0)]


def test_lookup_raises_when_table_directory_is_missing(tmp_path):
    lookup = HashTable(str(tmp_path / "not mounted"), 1, 2).open()
    with pytest.raises(FileNotFoundError):
        lookup(np.array([1], np.uint64))


@pytest.mark.parametrize("shards", [1, 3])
def test_lookup_distinguishes_keys_differing_by_one_bit(tmp_path, shards):
    table = HashTable(str(tmp_path), shards, 1)
    base_key = 0x0123456789ABCDE0
    entries = {base_key + 2 * i: i + 1.0 for i in range(300)}
    table._write(
        0, np.array(list(entries), np.uint64), np.array([list(entries.values())])
    )

    lookup_keys = [*entries, *(base_key ^ 1 << bit for bit in range(64))]
    (actual,) = table.open()(np.array(lookup_keys, np.uint64))
    assert actual.tolist() == [entries.get(key, 0) for key in lookup_keys]


def test_entry_compression_is_lossless_and_close_to_key_size():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 2**57, 10_000, np.uint64))
    values = rng.random((4, 300))[:, rng.integers(0, 300, len(keys))]
    compressed = _compress_entries(keys, values)

    decoded_keys, decoded_values = _decompress_entries(pa.py_buffer(compressed), 4)
    assert np.array_equal(decoded_keys, keys) and np.array_equal(decoded_values, values)
    assert len(compressed) < 8.2 * len(keys)
