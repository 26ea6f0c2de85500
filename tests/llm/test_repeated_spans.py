"""Test suffix arrays, anchor-based segmentation and repeated span removal."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from envtally.llm.anchors import split_into_segments
from envtally.llm.batches import to_utf8_bytes
from envtally.llm.repeated_spans import remove_repeats
from envtally.llm.suffix_array import build_suffix_arrays
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    prose,
)
from tests.support import rows

TEXTS = st.lists(st.text("ab\0é", max_size=60), min_size=1, max_size=6)


def collect_removed_spans(spark, records, **options):
    result_df = remove_repeats(make_documents_df(spark, records), **options)
    columns = "doc_id", "removed_spans.start", "removed_spans.stop", "kept_bytes"
    return [
        (doc_id, tuple(zip(starts, stops)), kept_bytes)
        for doc_id, starts, stops, kept_bytes in rows(result_df, *columns)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_suffix_arrays_are_sorted(texts):
    data, offsets = to_utf8_bytes(pa.array(texts))
    expected = [
        position
        for start, stop in zip(offsets, offsets[1:])
        for position in sorted(
            range(start, stop), key=lambda pos: data[pos:stop].tobytes()
        )
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_identical_windows_share_a_key_but_not_a_segment(texts, anchor_length):
    key_by_window, covered_positions = {}, []
    for text_index, start, stop, key in zip(
        *split_into_segments(*to_utf8_bytes(pa.array(texts)), 7, anchor_length)
    ):
        windows = [
            texts[text_index].encode()[pos : pos + 7] for pos in range(start, stop)
        ]
        assert len(set(windows)) == len(windows)
        assert all(key_by_window.setdefault(window, key) == key for window in windows)
        covered_positions += [(text_index, pos) for pos in range(start, stop)]
    sizes = [len(text.encode()) for text in texts]
    assert covered_positions == [
        (text_index, pos)
        for text_index, size in enumerate(sizes)
        for pos in range(size - 6)
    ]


def test_segments_are_independent_of_other_texts_in_batch():
    text = prose(0, 40_000)
    standalone = split_into_segments(*to_utf8_bytes(pa.array([text])), 100, 40)
    batched = split_into_segments(*to_utf8_bytes(pa.array([prose(1), text])), 100, 40)
    assert np.array_equal(standalone[1:], np.array(batched[1:])[:, batched.text == 1])


def test_removes_only_later_occurrences_meeting_min_length(spark):
    passage = prose(0)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        "a" * 101,
        passage[:50],
    ]
    texts += [passage[50:], f"{passage}{passage}-{passage}"]
    assert {
        doc_id: spans
        for doc_id, spans, _ in collect_removed_spans(spark, make_document_rows(texts))
        if spans
    } == {
        2: ((1, 101),),
        3: ((1, 101),),
        6: ((0, 200), (201, 301)),
    }


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    original = prose("original", 300)
    passage = prose("passage", 60).replace("e", "é")
    texts = [original] * 30 + [
        replace_random_words(original, seed, 3) for seed in range(30)
    ]
    texts += [
        f"{prose(seed, seed % 9)} {passage} {prose(-seed, 20)}" for seed in range(150)
    ]
    texts += [
        prose("pair"),
        prose("pair")[7:],
        "\n".join([prose("line", 25)] * 4),
        "ab" * 400,
    ]
    Random(0).shuffle(texts)
    records = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, original, None, None, None)]
    )
    assert Counter(collect_removed_spans(spark, records)) == Counter(
        brute_force.without_repeats(records, 100)
    )


@pytest.mark.parametrize("shard_bytes", [1, 60, 10_000])
def test_results_are_independent_of_shard_size(spark, shard_bytes):
    rng = Random(shard_bytes)
    records = make_document_rows(
        ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    )
    actual = collect_removed_spans(spark, records, length=12, shard_bytes=shard_bytes)
    assert sorted(actual) == brute_force.without_repeats(records, 12)
