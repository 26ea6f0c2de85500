"""Queries that run each corpus operator with production settings, given (spark, folder).

The folder contains ``NAME.parquet`` tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text). Models are trained on all but
one fold of the ids, so their scores can be evaluated on the rows marked ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from envtally.files.location import glob_escape
from envtally.llm.boilerplate import strip_boilerplate
from envtally.llm.decontamination import flag_contamination
from envtally.llm.fertility import judge_quality
from envtally.llm.language_id import fit_language_model, identify_languages
from envtally.llm.mixing import plan_mix
from envtally.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from envtally.llm.ngram_model import fit_ngram_model, score_perplexity
from envtally.llm.quality_classifier import fit_quality_model, score_quality
from envtally.llm.repeated_spans import remove_repeats
from envtally.llm.toxicity import fit_toxicity_model, score_toxicity

# A source combines many templates, so its boilerplate appears on far fewer pages than a host's.
BOILERPLATE_PARAMS = {"site_column": "source", "max_ratio": 0.02, "min_pages": 5}
MIX_PARAMS = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}
NEAR_DUPLICATE_CONFIG = SimilarityConfig(words=3, threshold=0.85)
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(glob_escape(f"{folder}/{table_name}.parquet"))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, score_column: str, threshold: float, held_out: Column
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_column).alias("score"),
        (col(score_column) >= threshold).cast("int").alias("predicted"),
    )


def tokenizer_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and token statistics and whether it passes the quality rules."""
    return judge_quality(read(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
        *("script", "n_tokens", "chars_per_token", "fallback_share", "token_entropy"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    flagged_df = flag_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with the byte-level recurrent network."""
    docs = read(spark, folder, "documents")
    held_out = _is_in_fold(0, 5)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Strip boilerplate lines, those repeated on many pages of a source, from each document."""
    stripped_df = strip_boilerplate(
        read(spark, folder, "documents"), **BOILERPLATE_PARAMS
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return stripped_df.select("doc_id", "source", "n_lines", n_removed, "text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. The threshold is low because false negatives cost more."""
    docs = read(spark, folder, "documents")
    held_out = _is_in_fold(2, 4)
    model = fit_toxicity_model(docs, read(spark, folder, "labels").filter(~held_out))
    return _select_predictions(
        score_toxicity(docs, model), "toxicity_score", TOXICITY_THRESHOLD, held_out
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier 100-byte span, and hash the rest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read(spark, folder, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_quality_model(docs, read(spark, folder, "labels").filter(~held_out))
    return _select_predictions(
        score_quality(docs, model), "quality_score", QUALITY_THRESHOLD, held_out
    )


def perplexity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline."""
    docs = read(spark, folder, "documents")
    held_out = _is_in_fold(0, 10)
    model = fit_ngram_model(docs.filter(~held_out))
    return score_perplexity(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    grouped_df = group_near_duplicates(
        read(spark, folder, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return plan_mix(read(spark, folder, "documents"), **MIX_PARAMS).select(
        *("doc_id", "size", "source_size", "target"),
        (col("size") * col("copies")).alias("taken"),
        *("source", "rate", "copies"),
    )
