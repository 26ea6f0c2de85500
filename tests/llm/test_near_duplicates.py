"""Tests for similarity sketches, and for near-duplicate groups against an all-pairs reference."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from envtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from envtally.llm.shingles import ShingleSets
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    prose,
)
from tests.support import row_multiset

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def number_sequence_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_sketches_have_no_empty_bins_and_union_is_elementwise_min():
    texts = [
        "one",
        number_sequence_text(0, 30),
        number_sequence_text(0, 3000),
        f"one {number_sequence_text(0, 30)}",
    ]
    singleton_sketch, small_sketch, large_sketch, union_sketch = ShingleSets.of(
        pa.array(texts), 1
    ).sketches(240)
    assert (
        max(singleton_sketch.max(), small_sketch.max(), large_sketch.max()) >> 48
        < 2 * 240
    )
    assert (singleton_sketch >> 48).max() >= 240 and (large_sketch >> 48).max() == 0
    assert np.array_equal(union_sketch, np.minimum(singleton_sketch, small_sketch))


@pytest.mark.parametrize("size", [9, 90, 900])
def test_sketch_agreement_estimates_jaccard_similarity(size):
    starts = [pair * 2000 + shift for pair in range(200) for shift in (0, size // 9)]
    texts = pa.array([number_sequence_text(start, start + size) for start in starts])
    sketches = ShingleSets.of(texts, 1).sketches(240)
    agreement = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.006)
    assert agreement.std() < 1.1 * (0.8 * 0.2 / 240) ** 0.5


def test_rejects_too_few_lsh_bands_for_threshold():
    with pytest.raises(ValueError, match="more bands"):
        SimilarityConfig(threshold=0.5)
    assert SimilarityConfig(threshold=0.5, rows=2).spare_bands >= 0


@pytest.mark.parametrize("block_size", [128, 4])
def test_groups_match_brute_force(spark, block_size):
    original = prose("original", 120)
    passage = prose("passage", 100)
    texts = [original] * 5 + [
        replace_random_words(original, seed, 1 + seed % 5) for seed in range(60)
    ]
    texts += [
        replace_random_words(text, f"again{n}", 1) for n, text in enumerate(texts[5:45])
    ]
    texts += [f"{passage} {prose(seed, 5 + seed)}" for seed in range(40)]
    texts += [f"{text} copied" for text in texts[-40::3]]
    texts += [number_sequence_text(start, start + 100) for start in range(0, 140, 7)]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 16/19 falls just below it.
    texts += [
        number_sequence_text(500, 519),
        number_sequence_text(500, 522),
        number_sequence_text(600, 618),
        number_sequence_text(600, 621),
    ]
    texts += [
        "two Words",
        "TWO\twords ",
        "words two",
        "word",
        "É",
        "é",
        "a a a a",
        "a a a",
        " ",
    ]
    Random(0).shuffle(texts)
    records = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, original, None, None, None)]
    )

    config = SimilarityConfig(words=3, threshold=0.85, block_size=block_size)
    actual = row_multiset(
        group_near_duplicates(make_documents_df(spark, records), config),
        *RESULT_COLUMNS,
    )
    assert actual == Counter(brute_force.near_duplicate_groups(records, 3, 85))


def test_keeps_exactly_one_row_per_group(spark):
    text = prose("original", 200)
    duplicates = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 2, 1)),
        (None, text),
        (3, text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    )
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in [*set(EDGE_CASE_ROWS), (2,)]
    )
    assert deduplicated_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
