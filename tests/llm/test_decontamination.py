"""Tests for contamination detection with the positional index. Benchmark items are synthetic."""

from collections import Counter
from random import Random

from envtally.llm.decontamination import flag_contamination
from envtally.llm.phrase_index import PhraseIndex
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_document_rows,
    prose,
    words,
)
from tests.support import row_multiset, make_df, rows

ITEMS_SCHEMA = "item_id string, text string"
RESULT_COLUMNS = "doc_id", "n_words", "hit_words", "item_ids", "contaminated"


def test_hits_match_brute_force(spark):
    question = words("question", 25)
    items = [
        ("9", " ".join(question)),
        ("10", " ".join(question[5:])),
        ("10", "Short, item!"),
    ]
    items += [
        ("one", "ÉCOLE"),
        ("none", "?!"),
        ("null", None),
        (None, prose("twice", 12)),
    ]
    texts = [
        f"{prose(0)} {', '.join(question).upper()} {prose(1)}",
        " ".join(question[:9] + ["gap"] + question[9:18]),
        " ".join(question[:10] * 2),
        "a SHORT-item, a shortitem, an item short",
        "école",
    ]
    records = make_document_rows(texts) + EDGE_CASE_ROWS
    flagged_df = flag_contamination(
        make_documents_df(spark, records), make_df(spark, ITEMS_SCHEMA, items * 2)
    )
    assert row_multiset(flagged_df, *RESULT_COLUMNS) == Counter(
        brute_force.contamination(records, items, 10)
    )


def test_matches_phrases_with_only_frequent_words(spark):
    rng = Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(66)]
    items = [(str(i), text[:13]) for i, text in enumerate(texts[60:])]
    records = make_document_rows(texts[:60])
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    flagged_df = flag_contamination(
        make_documents_df(spark, records), benchmark_df, window=5, slop=0
    )
    assert row_multiset(flagged_df, *RESULT_COLUMNS) == Counter(
        brute_force.contamination(records, items, 5)
    )


def test_persisted_index_finds_near_matches_within_slop(spark, tmp_path):
    texts = [
        "a b c d e f",
        "a b c x d e f",
        "a b c x x x d e f",
        "b a c d e f",
        "a b c x e f",
    ]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    path = str(tmp_path / "index")
    PhraseIndex.build(docs_df, path)
    index = PhraseIndex.open(spark, path)

    flagged_df = flag_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, [("q", texts[0])]), index=index
    )
    assert sorted(
        rows(flagged_df, "doc_id", "item_ids", "near_item_ids", "contaminated")
    ) == [
        (0, ("q",), (), True),
        (1, (), ("q",), False),
        (2, (), (), False),
        (3, (), ("q",), False),
        (4, (), (), False),
    ]
    unflagged_df = flag_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, []), index=index
    )
    assert row_multiset(unflagged_df, "contaminated") == {(False,): 5}
