"""Tests for the rule-based quality filters. The low-quality texts are synthetic."""

import base64
import os
from collections import Counter
from math import log2
from random import Random

import pytest
import sentencepiece

from envtally.llm.fertility import FertilityThresholds, judge_quality
from envtally.llm.vocabularies import Vocabulary
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    prose,
)
from tests.support import physical_plan, rows

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
CYRILLIC_SYLLABLES = [
    consonant + vowel for consonant in "бвгдзклмнпрстч" for vowel in "аеиоу"
]


def quality_results(spark, texts, **options):
    quality_df = judge_quality(
        make_documents_df(spark, make_document_rows(texts)), **options
    )
    return [
        row[1:] for row in sorted(rows(quality_df, "doc_id", "kept", "rejected_by"))
    ]


def test_counts_match_brute_force(spark):
    texts = [
        "a b c a b c d",
        "a a a a",
        "x\n \nx\n \nx \nx",
        "a b\nc a\tb c",
        prose(0, 500, "ab"),
    ]
    quality_df = judge_quality(
        make_documents_df(spark, make_document_rows(texts) + EDGE_CASE_ROWS)
    )
    actual = rows(quality_df, "text", *COUNT_COLUMNS)
    assert len(actual) == len(
        texts + EDGE_CASE_ROWS
    ) and "Exchange" not in physical_plan(quality_df)
    assert all(
        tuple(counts) == brute_force.text_statistics(text) for text, *counts in actual
    )


def test_token_metrics_match_full_text_tokenization(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=Vocabulary.read().contents
    )
    texts = [
        prose(0),
        prose(1, syllables=CYRILLIC_SYLLABLES),
        "ᚠᚢᚦ runes 𠮷 and 12345",
        "",
    ]
    quality_df = judge_quality(make_documents_df(spark, make_document_rows(texts)))
    metric_columns = "n_tokens", "chars_per_token", "fallback_share", "token_entropy"
    for text, *actual in rows(quality_df, "text", *metric_columns):
        token_ids = tokenizer.encode(text)
        token_probs = [count / len(token_ids) for count in Counter(token_ids).values()]
        totals = (
            (len(text) + 1, sum(map(tokenizer.is_byte, token_ids)))
            if token_ids
            else (0, 0)
        )
        expected = [
            len(token_ids),
            *(total / max(1, len(token_ids)) for total in totals),
        ]
        assert actual == pytest.approx(
            [*expected, -sum(p * log2(p) for p in token_probs)]
        )


def test_base_rule_boundary_values(spark):
    def make_repetitive_text(n_repeated, n_filler):
        return f"{prose(0, n_repeated)} {prose(1, n_filler)} {prose(0, n_repeated)}"

    texts = [
        prose(0, 49),
        prose(0, 50),
        make_repetitive_text(25, 50),
        make_repetitive_text(25, 49),
    ]
    quality_df = judge_quality(
        make_documents_df(spark, make_document_rows(texts) + EDGE_CASE_ROWS[:3])
    )
    base_failed = [
        failed for _, failed in sorted(rows(quality_df, "doc_id", "base_failed"))
    ]
    assert base_failed == [True, False, False, True, True, True, True]
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_low_quality_texts_are_rejected_by_expected_metric(spark):
    rng = Random(0)
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(60)
    )
    garbled_text = " ".join(
        f"{word}{chr(0xE000 + n)}" for n, word in enumerate(prose(0).split())
    )
    low_entropy_text = " ".join(
        rng.choices("home news shop cart help top new log in".split(), k=200)
    )
    numeric_text = " ".join(map(str, range(100)))
    texts = [
        prose(0),
        prose(1, 300, CYRILLIC_SYLLABLES),
        base64_text,
        garbled_text,
        low_entropy_text,
        numeric_text,
    ]
    assert quality_results(spark, texts) == [
        (True, None),
        (True, None),
        (False, "chars_per_token"),
        (False, "fallback_share"),
        (False, "token_entropy"),
        (False, "script"),
    ]


def test_language_thresholds_override_script_thresholds(spark):
    vocabulary = Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    strict_thresholds = FertilityThresholds(6.0, 7.0, 0.1, 0.0)
    assert quality_results(
        spark,
        [prose(0)],
        vocabulary=vocabulary,
        language_bands={"de": strict_thresholds},
    )[0][0]
    assert quality_results(
        spark,
        [prose(0)],
        vocabulary=vocabulary,
        language_bands={"en": strict_thresholds},
    ) == [(False, "chars_per_token")]
