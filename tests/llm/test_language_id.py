"""Tests for GRU gradients and language identification."""

import numpy as np
import pytest

from envtally.llm import gru
from envtally.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    make_document_rows,
    prose,
)
from tests.support import rows

SYLLABLES_BY_LANGUAGE = {
    "en": SYLLABLES,
    "de": "sch ung ein keit ge ver ach lich en er tz ü pf".split(),
    "es": "ción que ado os as mente ll ñ ez ga la de".split(),
}


def make_labelled_rows(seeds):
    return [
        (seed, prose(f"{lang}{seed}", 30, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, make_labelled_rows(range(30)) + EDGE_CASE_ROWS[:5]),
        steps=80,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.BidirectionalGru(
        *(weights.astype(float) for weights in gru.BidirectionalGru.random(3, 2, rng))
    )
    windows = rng.integers(0, 4, (6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 2] = gru.PAD

    def compute_loss():
        true_class_probs = network.probabilities(windows)[labels, :, np.arange(3)].T
        return -np.log(true_class_probs[windows != gru.PAD]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        perturbation = rng.normal(size=weights.shape) * 1e-6
        if weights is network.inputs:
            perturbation[:, :, gru.PAD] = 0
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts(spark, model):
    predictions_df = identify_languages(
        make_documents_df(spark, make_labelled_rows(range(30, 60))), model
    )
    predictions = rows(predictions_df, "lang", "lang_pred", "lang_score")
    assert len(predictions) == 90 and all(
        label == pred and 0.5 < score <= 1 for label, pred, score in predictions
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    mixed_text = f"{prose(0, 9_000)} {prose(1, 18_000, SYLLABLES_BY_LANGUAGE['es'])}"
    predictions_df = identify_languages(
        make_documents_df(spark, make_document_rows([mixed_text])), model
    )
    assert rows(predictions_df, "lang_pred", "lang_score") == [
        ("es", pytest.approx(2 / 3, abs=0.08))
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = rows(
        identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    undetermined = {
        (doc_id, score)
        for doc_id, *_, language, score in predictions
        if language == "und"
    }
    assert undetermined == {(9000, 0), (9001, 0), (9002, 0), (9004, 0)}
    assert len(predictions) == len(EDGE_CASE_ROWS) and len(set(predictions)) == len(
        set(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    ("language", "expected"), [(None, ("und", 0)), ("xx", ("xx", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, language, expected):
    docs_df = make_documents_df(spark, [(1, "text", language)])
    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert rows(predictions_df, "lang_pred", "lang_score") == [expected]
