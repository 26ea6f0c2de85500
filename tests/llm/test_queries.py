"""Test the predefined queries on sample tables for exact digests and held-out accuracy."""

from collections import Counter
from hashlib import sha256
from statistics import mean
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from envtally.llm import queries
from tests.llm import brute_force
from tests.support import row_multiset, rows, table_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return str(data_dir / "sf0.01")


def table(dataset_dir, name="documents"):
    return table_rows(pq.read_table(f"{dataset_dir}/{name}.parquet"))


def in_fold(doc_id, fold, num_folds):
    return crc32(str(doc_id).encode()) % num_folds == fold


def test_contamination_digests_match_reference(spark, small):
    items = [(str(item_id), text) for item_id, text in table(small, "benchmark")]
    expected = Counter(
        (
            doc_id,
            words,
            len(hits),
            len(matched_items),
            sha256(",".join(matched_items).encode()).hexdigest(),
            flagged,
        )
        for doc_id, words, hits, matched_items, flagged in brute_force.contamination(
            table(small), items, 10
        )
    )
    assert any(row[-1] for row in expected)
    assert (
        row_multiset(queries.benchmark_contamination(spark, small).drop("n_near_items"))
        == expected
    )


def test_repeated_span_digests_match_reference(spark, small):
    sizes = {doc_id: len(text.encode()) for doc_id, text, *_ in table(small)}
    assert row_multiset(queries.repeated_spans(spark, small)) == Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force.without_repeats(table(small), 100)
    )


def test_near_duplicate_groups_match_reference(spark, small):
    expected = Counter(brute_force.near_duplicate_groups(table(small), 3, 85))
    assert row_multiset(queries.near_duplicate_groups(spark, small)) == expected


def test_perplexity_training_excludes_held_out_fold(spark, small):
    texts = {doc_id: text for doc_id, text, *_ in table(small)}
    reference = brute_force.KneserNey(
        [texts[doc_id] for doc_id in texts if not in_fold(doc_id, 0, 10)], 3
    )
    actual = rows(queries.perplexity_scores(spark, small))
    assert len(actual) == len(texts)
    for (
        doc_id,
        held_out,
        n_tokens,
        n_known,
        n_training_tokens,
        unigram_log_prob,
        log_prob,
        _,
    ) in actual:
        assert (held_out, n_training_tokens) == (
            in_fold(doc_id, 0, 10),
            reference.words.total(),
        )
        assert (n_tokens, n_known, unigram_log_prob, log_prob) == pytest.approx(
            reference.scores(texts[doc_id]), rel=1e-6
        )


def test_quality_rules_keep_high_quality_documents_with_enough_words(spark, medium):
    high_quality_ids = {
        doc_id for doc_id, quality, _ in table(medium, "labels") if quality
    }
    results = rows(
        queries.tokenizer_fertility(spark, medium), "doc_id", "base_failed", "kept"
    )
    assert (
        mean(
            kept
            for doc_id, base_failed, kept in results
            if doc_id in high_quality_ids and not base_failed
        )
        > 0.99
    )


def test_language_detection_accuracy_on_held_out_documents(spark, medium):
    true_languages = {doc_id: language for doc_id, _, language, *_ in table(medium)}
    predictions = rows(queries.document_languages(spark, medium))
    assert all(
        held_out == in_fold(doc_id, 0, 5) for doc_id, held_out, *_ in predictions
    )
    assert (
        mean(
            language == true_languages[doc_id]
            for doc_id, held_out, language, _ in predictions
            if held_out
        )
        > 0.95
    )


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.quality_scores, "quality", (1, 3)),
        (queries.toxicity_scores, "toxic", (2, 4)),
    ],
)
def test_held_out_labels_do_not_leak_into_classifier_training(
    spark, data_dir, tmp_path, query, label, fold
):
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet")
    true_labels = dict(table_rows(labels.select(["doc_id", label])))
    corrupted_labels = [
        1 - value if in_fold(doc_id, *fold) else value
        for doc_id, value in true_labels.items()
    ]
    labels = pa.table({"doc_id": list(true_labels), label: corrupted_labels})
    pq.write_table(labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.1" / "documents.parquet"
    )

    predictions = rows(query(spark, str(tmp_path)))
    assert all(
        held_out == in_fold(doc_id, *fold) for doc_id, held_out, *_ in predictions
    )
    for value in (0, 1):
        is_correct = [
            row[3] == value
            for row in predictions
            if row[1] and true_labels.get(row[0]) == value
        ]
        assert mean(is_correct) > 0.85
