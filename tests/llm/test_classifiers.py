"""Tests for the quality and toxicity classifiers. The insults are made-up nonsense words."""

from collections import Counter

import numpy as np
import pytest

from envtally.llm.batches import ROW_OVERHEAD_BYTES
from envtally.llm.ftrl import FtrlOptimizer
from envtally.llm.quality_classifier import fit_quality_model, score_quality
from envtally.llm.sampling import draw_stratified_sample
from envtally.llm.toxicity import fit_toxicity_model, log_count_ratios, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    prose,
    words,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"


def spam(seed):
    return " ".join(f"{word.upper()}$$$" for word in words(seed, 40))


def rude(seed, insult="zorkwump"):
    return f"{prose(seed, 20)} {insult} {prose(-seed, 20)} {insult} quaxvib"


@pytest.fixture(scope="module")
def training(spark):
    texts = [(prose, spam, rude)[seed % 3](seed) for seed in range(150)]
    labels = [(seed, int(seed % 3 != 1), int(seed % 3 == 2)) for seed in range(150)]
    labels += [labels[0], (9000, 0, 0), (9003, None, None), (None, 1, 1), (777, 1, 1)]
    return make_documents_df(
        spark, make_document_rows(texts) + EDGE_CASE_ROWS
    ), make_df(spark, LABELS_SCHEMA, labels)


def scores(spark, score_fn, model, texts):
    return [
        row[-1]
        for row in sorted(
            rows(score_fn(make_documents_df(spark, make_document_rows(texts)), model))
        )
    ]


def test_quality_model_generalizes_to_unseen_texts(spark, training):
    texts = [
        prose("a"),
        spam("b"),
        f"{prose('c', 100)} {' '.join(map(spam, range(500, 600)))}",
    ]
    prose_score, spam_score, spam_suffix_score = scores(
        spark, score_quality, fit_quality_model(*training), texts
    )
    assert prose_score > 0.8 and spam_score < 0.2 and spam_suffix_score < 0.2


def test_toxicity_model_detects_spelling_variants(spark, training):
    texts = [prose("a"), spam("b"), rude(500), rude(501, "ZORKWUMPS!")]
    toxicity_scores = scores(
        spark, score_toxicity, fit_toxicity_model(*training), texts
    )
    assert max(toxicity_scores[:2]) < 0.1 and min(toxicity_scores[2:]) > 0.7


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_scores_edge_case_rows_and_defaults_to_half_without_labels(
    spark, training, fit, score
):
    docs_df, labels_df = training
    scored_rows = rows(
        score(make_documents_df(spark, EDGE_CASE_ROWS), fit(docs_df, labels_df))
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row[-1] <= 1 for row in scored_rows
    )
    assert len({row[-1] for row in scored_rows if row[0] in (9000, 9001, 9002)}) == 1
    assert scores(spark, score, fit(docs_df, labels_df.limit(0)), [prose(0), ""]) == [
        0.5,
        0.5,
    ]


def test_log_count_ratios():
    ratios = log_count_ratios(
        np.array([3, 1, 0, 0]), np.array([0, 4, 4, 0]), smoothing=1
    )
    assert np.exp(ratios) == pytest.approx([4, 2 / 3, 1 / 3, 1])


def test_ftrl_gives_uninformative_features_zero_weight():
    labels = np.arange(400) % 2
    examples = [
        (np.array([label, 2 + n]), np.ones(2)) for n, label in enumerate(labels)
    ]
    weights = FtrlOptimizer(l1=1.0).fit(examples, labels, 402, seed=0)
    assert weights[0] < -2 and weights[1] > 2 and not weights[2:-1].any()


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, prose(n, 10), "de" if n % 20 else "en") for n in range(1000)]
    )
    sample, repartitioned_sample = (
        draw_stratified_sample(df, None, 30_000, "lang", "doc_id", "text")
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample.texts == repartitioned_sample.texts
    assert (
        sum(len(text) + ROW_OVERHEAD_BYTES for text in sample.texts.to_pylist())
        <= 30_000
    )
    assert Counter(sample.labels)["en"] == 50 and Counter(sample.labels)["de"] > 60
    assert sample.weights.sum() == pytest.approx(1000)
