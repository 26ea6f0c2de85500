"""Tests for data mixing: per-source targets, sampling rates and copy counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from envtally.llm.mixing import explode_copies, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import row_multiset, rows


def make_source_documents(spark, source_sizes):
    """Create a DataFrame with the given number of one-word documents per source."""
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_documents_df(
        spark, [(doc_id, "word", "en", source) for doc_id, source in enumerate(sources)]
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs_df = make_source_documents(spark, {"B": 100, "a": 300, "é": 1000, None: 1000})
    plan_df = plan_mix(docs_df, (5, 2, 1), budget=1.5, max_repeats=2)
    assert dict(rows(plan_df, "source", "target")) == {
        "B": 200,
        "a": 600,
        "é": 800,
        None: 2000,
    }

    copies = row_multiset(plan_df, "source", "copies")
    assert set(copies) == {("B", 2), ("a", 2), ("é", 0), ("é", 1), (None, 2)}
    assert copies["é", 1] == pytest.approx(800, abs=40)


def test_copies_use_seeded_stochastic_rounding_of_rate(spark):
    docs_df = make_source_documents(spark, {"a": 1000, "b": 1500, "unnamed": 500})
    weights = {"a": 3, "b": 1}
    plan_df = plan_mix(docs_df, weights)
    copies = dict(rows(plan_df, "doc_id", "copies"))
    assert dict(rows(plan_df, "source", "rate")) == {"a": 2.25, "b": 0.5, "unnamed": 0}
    assert Counter(copies[n] for n in range(1000)) == pytest.approx(
        {2: 750, 3: 250}, abs=45
    )

    assert (
        dict(rows(plan_mix(docs_df.repartition(7), weights), "doc_id", "copies"))
        == copies
    )
    assert dict(rows(plan_mix(docs_df, weights, seed=1), "doc_id", "copies")) != copies
    assert sorted(rows(explode_copies(plan_df), "doc_id", "copy")) == [
        (doc_id, copy + 1)
        for doc_id in sorted(copies)
        for copy in range(copies[doc_id])
    ]


def test_handles_edge_case_rows_and_source_without_words(spark):
    records = [*EDGE_CASE_ROWS, (1, None, None, "silent", None)]
    plan_df = plan_mix(make_documents_df(spark, records), (1,), budget=9, max_repeats=2)
    assert row_multiset(plan_df, "doc_id", "size", "copies") == Counter(
        (doc_id, len(brute_force.split(text)), 0 if source == "silent" else 2)
        for doc_id, text, _, source, _ in records
    )
    assert plan_df.filter(col("target") != 2 * col("source_size")).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_documents_df(spark, []), {"a": -1})
