"""Deterministic, size-bounded samples of labelled texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from envtally.files.scratch import ScratchDir
from envtally.llm.batches import ROW_OVERHEAD_BYTES, sanitize_text

_LEVELS_PER_HALVING = 16
_PRIORITY_BITS = 62


@dataclass(frozen=True)
class Sample:
    """Sampled texts and labels. ``weights`` is the number of labelled rows each one represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_stratified_sample(
    docs: DataFrame,
    labels: DataFrame | None,
    max_bytes: int,
    label_column: str,
    id_column: str,
    text_column: str,
) -> Sample:
    """Sample whole texts totalling at most ``max_bytes``, with an equal byte budget per label.

    Labels are joined from ``labels`` by id if given, otherwise read from ``docs``. Each row gets a
    hash-based priority (the ``lot`` column). A histogram of the priorities, with at most a thousand
    buckets per label, determines the cutoff, so no text is shuffled and only the sample is
    collected. Unlabelled rows and texts larger than a label's entire budget are never sampled.
    Null text is treated as empty. The sample does not depend on the input partitioning.
    """
    text = sanitize_text(docs[text_column])
    doc_label = docs[label_column] if labels is None else lit(None)
    priority = shiftrightunsigned(
        xxhash64(docs[id_column], text, doc_label), 64 - _PRIORITY_BITS
    )
    texts = docs.select(
        docs[id_column].alias("id"),
        doc_label.alias("label"),
        text.alias("text"),
        priority.alias("lot"),
    )
    priorities = texts.select(
        "id", "label", "lot", (octet_length("text") + ROW_OVERHEAD_BYTES).alias("size")
    )
    if labels is not None:
        distinct_labels = (
            labels.select(id_column, label_column).toDF("id", "label").distinct()
        )
        priorities = priorities.drop("label").join(distinct_labels, "id")
    priorities = priorities.where(col("label").isNotNull()).drop("id")

    with ScratchDir(docs.sparkSession, "sample") as scratch:
        selected, weights = _select_lowest_priorities(
            scratch.hold(priorities), max_bytes
        )
        sampled = texts.select("lot", "text").join(broadcast(selected), "lot").toArrow()
    sampled = sampled.sort_by([("lot", "ascending"), ("label", "ascending")])
    sampled_labels = sampled["label"].to_numpy()
    return Sample(
        sampled["text"].combine_chunks(),
        sampled_labels,
        weights.loc[sampled_labels].to_numpy(float),
    )


def _select_lowest_priorities(
    priorities: DataFrame, max_bytes: int
) -> tuple[DataFrame, pd.Series]:
    """Return at most ``max_bytes / ROW_OVERHEAD_BYTES`` selected rows and each label's weight."""
    label_budget = max_bytes // max(1, priorities.select("label").distinct().count())
    level = floor(log2(col("lot") + 1) * _LEVELS_PER_HALVING)
    priorities = priorities.where(col("size") <= label_budget).withColumn(
        "level", level
    )
    histogram = (
        priorities.groupBy("label", "level")
        .agg(F.sum("size").alias("bytes"), count("*").alias("rows"))
        .toArrow()
        .to_pandas()
        .sort_values("level")
    )
    within_budget = histogram[
        histogram.groupby("label")["bytes"].cumsum() <= label_budget
    ].groupby("label")
    cutoff_level = lit(-1)
    for label, max_level in within_budget["level"].max().items():
        cutoff_level = when(col("label") == label, max_level).otherwise(cutoff_level)
    selected = (
        priorities.where(col("level") <= cutoff_level).select("lot", "label").distinct()
    )
    return (
        selected,
        histogram.groupby("label")["rows"].sum() / within_budget["rows"].sum(),
    )
