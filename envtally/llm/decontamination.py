"""Detect benchmark passages in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from envtally.files.scratch import ScratchDir, materialize
from envtally.llm.joins import (
    DOC_KEY,
    join_results,
    broadcast_if_small,
    build_document_key,
)
from envtally.llm.phrase_index import PhraseIndex, term_of, extract_words
from envtally.operators.columns import with_column_computed_once


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 1,
    index: PhraseIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Flag documents that contain ``window`` consecutive words of a benchmark item.

    A shorter item is treated as a single window. Matching ignores ASCII case and punctuation. Adds
    ``n_words``; ``hit_words``, the zero-based positions of words in any exact match; ``item_ids``,
    the matched items, sorted as strings; and ``contaminated``. ``near_item_ids`` lists additional
    items that match only when words may be displaced by up to ``slop`` positions. These are
    reported for review and do not mark a document as contaminated.

    Pass an ``index`` of the same documents to reuse it across benchmarks; otherwise one is built
    for this call. Null texts have no words. Items sharing an id count as one, and an item with a
    null id contributes to ``hit_words`` but is not listed. Duplicate rows get identical results.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    items = benchmark.select(item_id_column, item_text_column).toDF("item", "text")
    with ScratchDir(docs.sparkSession, "decontamination") as scratch:
        index = index or PhraseIndex.build(
            docs, (scratch / "index").uri, id_column, text_column
        )
        windows = scratch.hold(_build_item_windows(items, window))
        phrase_id = monotonically_increasing_id()
        phrases = scratch.hold(
            windows.select("terms").distinct().withColumn("phrase", phrase_id)
        )
        matches = index.search(phrases, slop)
        phrase_items = scratch.hold(
            windows.join(phrases, "terms").select("phrase", "item").distinct()
        )
        results = materialize(
            index.lengths()
            .join(_collect_matched_positions(matches), DOC_KEY, "left")
            .join(_collect_matched_items(matches, phrase_items), DOC_KEY, "left")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        array_columns = ("hit_words", "item_ids", "near_item_ids")
        return {
            "n_words": coalesce(result["n_words"], lit(0)).cast("long"),
            **{name: coalesce(result[name], array()) for name in array_columns},
            "contaminated": result["hit_words"].isNotNull(),
        }

    return join_results(
        docs,
        build_document_key(docs, id_column, text_column),
        results,
        build_output_columns,
    )


def _build_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return one row of ``terms`` per sliding window of each ``item``."""
    tokenized = with_column_computed_once(
        items, "words", transform(extract_words(col("text")), term_of)
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_size))
    non_empty = tokenized.filter(size("words") > 0)
    return non_empty.select(col("item").cast("string"), explode(windows).alias("terms"))


def _collect_matched_positions(matches: DataFrame) -> DataFrame:
    positions = sequence("start", col("start") + col("length") - 1)
    return (
        matches.filter(col("distance") == 0)
        .select(*DOC_KEY, explode(positions).alias("position"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set("position")).alias("hit_words"))
    )


def _collect_matched_items(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    best_matches = matches.groupBy(*DOC_KEY, "phrase").agg(
        F.min("distance").alias("distance")
    )
    exact_ids = collect_set(when(col("distance") == 0, col("item")))
    near_ids = array_except(collect_set("item"), exact_ids)
    return (
        best_matches.join(broadcast_if_small(phrase_items), "phrase")
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(exact_ids).alias("item_ids"),
            sort_array(near_ids).alias("near_item_ids"),
        )
    )
