"""Mix sources to target weights by upsampling or downsampling whole documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from envtally.files.scratch import ScratchDir, materialize
from envtally.llm.joins import join_results
from envtally.operators.numbering import add_row_numbers

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_BITS = 53

# Weights keyed by source name, or a sequence assigned round-robin to the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    target is capped at ``max_repeats`` times its source's size; the excess is redistributed to
    the other sources, or dropped if all are capped. ``copies`` is the sampling rate (target /
    source size) rounded down, plus one with probability equal to its fractional part. The random
    value is a hash of seed, id and text, so it is identical across reruns, task retries and
    duplicate rows.

    Source names sort by code point, and null is treated as a source that sorts last. Sources
    missing from a mapping get weight 0. A null text has no words, and a source without words has
    rate 0.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError("give some weights, and no negative weight, budget or limit")
    source = docs[source_column]
    word_count = coalesce(
        regexp_count(docs[text_column], lit(_WORD_PATTERN)), lit(0)
    ).cast("long")
    source_sizes = docs.groupBy(source.alias("source")).agg(
        F.sum(word_count).alias("size")
    )
    with ScratchDir(docs.sparkSession, "mix") as scratch:
        weighted_sources = _assign_weights(scratch.hold(source_sizes), weights)
        sources = scratch.hold(
            weighted_sources.withColumn("limit", col("size") * float(max_repeats))
        )
        target = least(
            col("weight") * _solve_words_per_weight(sources, budget), "limit"
        )
        targets = materialize(sources.select("source", "size", target.alias("target")))

    row_hash = xxhash64(lit(seed), docs[id_column], docs[text_column])
    random_value = shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) / 2**_RANDOM_BITS

    def build_result_columns(match: Column) -> dict[str, Column]:
        rate = coalesce(try_divide(match["target"], match["size"]), lit(0.0))
        return {
            "size": word_count,
            "source_size": match["size"],
            "target": match["target"],
            "rate": rate,
            "copies": floor(rate) + (random_value < rate - floor(rate)).cast("long"),
        }

    return join_results(
        docs, {"source": source}, targets, build_result_columns, may_broadcast=True
    )


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a ``plan_mix`` result ``copies`` times, numbered from 1 in ``copy``."""
    sampled_df = plan_df.filter(col("copies") > 0)
    return sampled_df.withColumn("copy", explode(sequence(lit(1), "copies")))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(*(lit(item) for pair in pairs for item in pair))
        name = col("source").cast("string")
        mapped_weight = try_element_at(weight_map.cast("map<string, double>"), name)
        weight = when(name.isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered_sources = add_row_numbers(sources, [asc_nulls_last("source")], "number")
    weight_array = lit([float(weight) for weight in weights])
    return numbered_sources.withColumn(
        "weight", weight_array[(col("number") - 1) % len(weights)]
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight at which uncapped sources absorb the remaining budget.

    Uses water-filling: each iteration runs one aggregation over the sources and caps all those
    that have reached their limit at the current value.
    """
    words_per_weight = 0.0
    while True:
        allocation = col("weight") * words_per_weight
        is_uncapped = allocation < col("limit")
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("size"),
            F.sum(when(~is_uncapped, col("limit")).otherwise(0.0)),
            F.sum(when(is_uncapped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (updated := (budget * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = updated
