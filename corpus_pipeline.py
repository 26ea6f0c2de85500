"""Build a training mix: quality filtering, deduplication, decontamination and source weighting.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``, and returns the same columns as its input. Extra columns pass through
unchanged, even if an operator outputs a column of the same name. Empty input gives empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from envtally.files.scratch import ScratchDir, materialize, short_lived_results
from envtally.llm.boilerplate import strip_boilerplate
from envtally.llm.decontamination import flag_contamination
from envtally.llm.fertility import judge_quality
from envtally.llm.joins import unique_column_name
from envtally.llm.mixing import explode_copies, plan_mix
from envtally.llm.near_duplicates import drop_near_duplicates
from envtally.llm.queries import BOILERPLATE_PARAMS, MIX_PARAMS, read

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_USED_COLUMNS = {"doc_id", "text", "source", "n_chars"}


def _with_column_pruning(stage: Stage) -> Stage:
    """Alias pass-through columns to avoid name collisions, and drop columns the stage adds."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in _USED_COLUMNS else unique_column_name()
            for name in docs.columns
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_with_column_pruning
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    return judge_quality(docs).filter("kept")


@_with_column_pruning
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars`` for modified documents.

    Boilerplate-only documents are dropped. Documents with a null source or text are unchanged.
    """
    is_unchanged = size("removed_lines") == 0
    stripped_df = strip_boilerplate(docs, **BOILERPLATE_PARAMS).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return stripped_df
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return stripped_df.withColumn("n_chars", n_chars)


@_with_column_pruning
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate group. Texts without words are always kept."""
    return drop_near_duplicates(docs)


@_with_column_pruning
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    flagged_df = flag_contamination(docs, read(spark, sf_dir, "benchmark"), slop=0)
    return flagged_df.filter(~col("contaminated"))


@_with_column_pruning
def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Null is treated as a separate source."""
    return explode_copies(plan_mix(docs, **MIX_PARAMS))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix, materializing each stage's output in the shared directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with short_lived_results(spark):
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return ScratchDir(spark, "mix").hold(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "corpus", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
