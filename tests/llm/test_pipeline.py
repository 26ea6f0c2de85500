"""Test the pipeline on a synthetic corpus with one case for each stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, main
from envtally.files.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_document_rows,
    prose,
)
from tests.support import arrow_table, row_multiset, rows

FOOTER = prose("footer", 60)
QUESTION = prose("question", 15)
CLEAN_TEXTS = [prose(seed, 150) for seed in range(8)]
TEXTS = [
    *(f"{text}\n{FOOTER}" for text in CLEAN_TEXTS),
    "too short",
    FOOTER,
    # A near-duplicate of the first document, but only after that document's footer is removed.
    replace_random_words(CLEAN_TEXTS[0], 0, 1),
    f"{prose('host', 150)} {QUESTION}",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    benchmark = arrow_table("item_id bigint, text string", [(1, QUESTION)])
    pq.write_table(benchmark, root / "benchmark.parquet")
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, make_document_rows(TEXTS)),
        root / "documents.parquet",
    )
    return str(root)


def test_output_mix_contains_only_clean_texts(spark, folder, tmp_path):
    main([folder, str(tmp_path / "mix")])
    row_counts = row_multiset(spark.read.parquet(str(tmp_path / "mix")))
    assert set(row_counts) == set(make_document_rows(CLEAN_TEXTS)) and set(
        row_counts.values()
    ) == {1, 2}


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [8, 9000, 9001, 9002, 9003, 9004, 9005, 9008]),
        ("line_dedup", [9]),
        ("near_dedup", [9006]),
        ("decontamination", [11]),
        ("source_mixing", []),
    ],
)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, folder, name, dropped
):
    records = make_document_rows(TEXTS) + EDGE_CASE_ROWS
    colliding_columns = ["kept", "removed_lines", "doc", "copies"]
    docs_df = make_documents_df(spark, records).withColumns(
        {column: lit("mine") for column in colliding_columns}
    )
    result_df = materialize(dict(STAGES)[name](spark, docs_df, folder))

    assert result_df.dtypes == docs_df.dtypes
    assert set(rows(result_df, *colliding_columns)) == {
        ("mine",) * len(colliding_columns)
    }
    assert row_multiset(docs_df, "doc_id") - row_multiset(
        result_df, "doc_id"
    ) == Counter(zip(dropped))


@pytest.mark.parametrize(
    ("edits", "line_words"), [(0, [40] * 5), (1, [40] * 5), (1, [140, 30, 30])]
)
def test_dedup_keeps_one_intact_document_per_duplicate_group(
    spark, folder, edits, line_words
):
    large_group_text, small_group_text = (
        " \n".join(
            prose(f"{name} {line}", count) for line, count in enumerate(line_words)
        )
        for name in ("large", "small")
    )
    # The small group is under 2% of the source only while the large group is included in the total.
    duplicates = [
        replace_random_words(large_group_text, seed, edits) for seed in range(400)
    ]
    duplicates += [
        replace_random_words(small_group_text, seed, edits) for seed in range(7)
    ]
    originals = [*CLEAN_TEXTS, large_group_text, small_group_text]
    docs_df = make_documents_df(
        spark,
        make_document_rows([f"{text}\n{FOOTER}" for text in originals + duplicates]),
    )
    for name in ("line_dedup", "near_dedup"):
        docs_df = materialize(dict(STAGES)[name](spark, docs_df, folder))
    assert row_multiset(docs_df) == Counter(make_document_rows(originals))


def test_all_stages_handle_empty_corpus(spark, folder):
    docs_df = make_documents_df(spark, [])
    assert all(rows(stage(spark, docs_df, folder)) == [] for _, stage in STAGES)
