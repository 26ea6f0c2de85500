"""Contract tests for all operators: extra columns pass through and empty input stays empty."""

import re

import pytest
from pyspark.sql.functions import col, lit

from envtally.files.scratch import ScratchDir
from envtally.llm.boilerplate import strip_boilerplate
from envtally.llm.decontamination import flag_contamination
from envtally.llm.fertility import judge_quality
from envtally.llm.language_id import fit_language_model, identify_languages
from envtally.llm.mixing import plan_mix
from envtally.llm.near_duplicates import group_near_duplicates
from envtally.llm.ngram_model import fit_ngram_model, score_perplexity
from envtally.llm.quality_classifier import fit_quality_model, score_quality
from envtally.llm.repeated_spans import remove_repeats
from envtally.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import row_multiset, physical_plan


def labels(df):
    return df.withColumns({"quality": col("doc_id") % 2, "toxic": col("doc_id") % 2})


# Each operator is keyed by one of its output columns.
OPERATORS = {
    "rejected_by": judge_quality,
    "contaminated": lambda df: flag_contamination(df, df, item_id_column="doc_id"),
    "lang_pred": lambda df: identify_languages(df, fit_language_model(df, steps=2)),
    "removed_lines": lambda df: strip_boilerplate(df, "source"),
    "toxicity_score": lambda df: score_toxicity(df, fit_toxicity_model(df, labels(df))),
    "kept_bytes": remove_repeats,
    "quality_score": lambda df: score_quality(df, fit_quality_model(labels(df))),
    "perplexity": lambda df: score_perplexity(df, fit_ngram_model(df, order=2)),
    "component_id": group_near_duplicates,
    "copies": lambda df: plan_mix(df, (1,)),
}
NO_UDF_OPERATORS = {"contaminated", "removed_lines", "copies"}
INTERNAL_COLUMN_NAMES = """
    doc text_hash key shard start stop bytes edges node parent count bucket component leader site
    line lines numbers term position words item phrase id label lot weight limit value a.b
""".split()


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(
    spark, monkeypatch, result
):
    def record_plan_and_hold(scratch, df):
        plans.append(physical_plan(df))
        return original_hold(scratch, df)

    plans, original_hold = [], ScratchDir.hold
    monkeypatch.setattr(ScratchDir, "hold", record_plan_and_hold)
    base_df = make_documents_df(spark, EDGE_CASE_ROWS[:-2])
    input_df = base_df.withColumns(
        {name: lit("mine") for name in [*INTERNAL_COLUMN_NAMES, result]}
    )
    output_df = OPERATORS[result](input_df)

    passthrough_columns = [
        f"`{name}`" for name in base_df.columns + INTERNAL_COLUMN_NAMES
    ]
    is_overwritten = ~col(result).cast("string").eqNullSafe("mine")
    assert len(output_df.columns) == len(set(output_df.columns))
    assert row_multiset(
        output_df, *passthrough_columns, is_overwritten
    ) == row_multiset(input_df, *passthrough_columns, lit(True))
    assert not re.search(
        "Cartesian|NestedLoop", "".join([*plans, physical_plan(output_df)])
    )
    if result in NO_UDF_OPERATORS:
        assert not re.search(
            "Python|Pandas|InArrow", "".join([*plans, physical_plan(output_df)])
        )


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_output(spark, result):
    assert row_multiset(OPERATORS[result](make_documents_df(spark, [])), result) == {}
