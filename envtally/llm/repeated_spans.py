"""Exact substring deduplication of a corpus using sharded suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A suffix array
of the whole corpus is too large for one task, so byte windows are partitioned into small shards,
with identical windows in the same shard:

1. Windows whose anchor occurs once in the corpus cannot repeat. The others are *candidates*.
2. All occurrences of an anchor go to one shard, keyed by a block of text that contains it. A
   duplicated passage is thus shuffled as a few long segments, to the same shards as its original.
3. An oversized shard, e.g. for a passage in millions of documents, is repartitioned using longer
   anchors. The resulting segments are deduplicated, keeping the earliest.
4. Identical windows are adjacent in a shard's suffix array. The earliest of each run is the
   *first occurrence*.

Candidates that are not first occurrences are removed. Hashes are used only for partitioning;
equality is checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lag,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from envtally.files.scratch import ScratchDir, materialize
from envtally.llm.anchors import split_into_segments
from envtally.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_row_indices,
    iter_chunk_slices,
    concat_ranges,
    row_sums,
    runs,
)
from envtally.llm.batches import (
    to_binary_array,
    byte_lengths,
    iter_row_chunks,
    to_utf8_bytes,
)
from envtally.llm.joins import (
    DOC_KEY,
    join_results,
    broadcast_if_small,
    build_document_key,
    named,
    apply_bloom_filter,
)
from envtally.llm.suffix_array import build_suffix_arrays

# A range represents the windows that start within it; a passage holds the bytes of those windows.
_RANGES_SCHEMA = "text_hash long, doc long, start long, stop long"
_PASSAGES_SCHEMA = "text_hash long, doc long, start long, shard long, bytes binary"
_POSITION_COLUMNS = ("doc", "text_hash", "start")
# Anchor sizes as fractions of the window: the initial pass, then each repartitioning pass.
_ANCHOR_FRACTIONS = (0.4, 0.5, 0.9, 1.0)
_BLOCK_BITS = 9
_BLOCK_NUMBER_BITS = 31 - _BLOCK_BITS
_SORT_CHUNK_BYTES = 1 << 20


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 100,
    shard_bytes: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means under a smaller id, or at a lower offset in the same text; occurrences may
    overlap. Substrings are matched against the original input and never cross documents. Adds
    ``removed_spans``, the maximal removed spans as ``start`` and ``stop`` byte offsets, and
    ``kept_bytes``, which is binary because a span may split a multi-byte character.
    ``shard_bytes`` affects performance only.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    """
    if length < 1:
        raise ValueError("length must be positive")
    doc_key = build_document_key(docs, id_column, text_column)
    content = coalesce(docs[text_column], lit("")).cast("binary")
    texts = docs.select(*named(doc_key), content.alias("bytes"))
    anchor_sizes = [max(1, round(fraction * length)) for fraction in _ANCHOR_FRACTIONS]
    with ScratchDir(docs.sparkSession, "repeats") as scratch:
        candidates = _find_candidate_ranges(texts, length, anchor_sizes[0], scratch)
        passages = scratch.hold(_extract_passages(texts, candidates))
        shards = _build_shards(passages, length, anchor_sizes[1:], shard_bytes, scratch)
        removals = materialize(
            _compute_removal_boundaries(
                candidates, _find_first_occurrence_ranges(shards, length), length
            )
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        boundaries = coalesce(removal["edges"], array())
        kept_spans = _boundaries_to_spans(
            concat(array(lit(0)), boundaries, array(F.length(content)))
        )
        return {
            "removed_spans": _boundaries_to_spans(boundaries),
            "kept_bytes": _concat_spans(content, kept_spans),
        }

    return join_results(docs, doc_key, removals, build_output_columns)


def _find_candidate_ranges(
    texts: DataFrame, length: int, anchor_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ranges of windows whose anchor is not unique, each with its target ``shard``."""
    # Put the document hash in the high bits so that adjacent anchors pick the same document.
    doc_prefix = shiftleft(xxhash64(*DOC_KEY), _BLOCK_NUMBER_BITS)
    block_id = doc_prefix.bitwiseOR(shiftright("start", _BLOCK_BITS))
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    continues_run = (lag("stop").over(doc_window) >= col("start")) & (
        lag("shard").over(doc_window) == col("shard")
    )
    with ScratchDir(texts.sparkSession, "anchors") as anchor_scratch:
        find_ranges = partial(_iter_anchored_ranges, length, anchor_size)
        ranges = anchor_scratch.hold(
            texts.mapInArrow(find_ranges, f"{_RANGES_SCHEMA}, key long")
        )
        anchor_shards = anchor_scratch.hold(
            ranges.groupBy("key")
            .agg(F.min(block_id).alias("shard"), count("*").alias("occurrences"))
            .filter(col("occurrences") > 1)
            .select("key", "shard")
        )
        return scratch.hold(
            apply_bloom_filter(ranges, anchor_shards, "key")
            .join(anchor_shards, "key")
            .withColumn("opens", ~coalesce(continues_run, lit(False)))
            .withColumn("run", count_if("opens").over(doc_window))
            .groupBy(*DOC_KEY, "run", "shard")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .drop("run")
            .withColumn("size", col("stop") - col("start") + length - 1)
        )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    def to_passage(candidate: Column) -> Column:
        content = substring("bytes", candidate["start"] + 1, candidate["size"])
        return struct(
            *named({n: candidate[n] for n in ("start", "shard")}),
            content.alias("bytes"),
        )

    candidate_list = collect_list(struct("start", "size", "shard")).alias("suspects")
    return (
        apply_bloom_filter(texts, candidates, *DOC_KEY)
        .join(candidates.groupBy(*DOC_KEY).agg(candidate_list), DOC_KEY)
        .select(*DOC_KEY, inline(transform("suspects", to_passage)))
    )


def _build_shards(
    passages: DataFrame,
    length: int,
    anchor_sizes: list[int],
    max_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return one row per shard of at most ``max_bytes``, with ``passages`` sorted earliest first.

    The last anchor size is the full window, which leaves one passage per shard for any input.
    """
    finalized = []
    for anchor_size in anchor_sizes:
        shard_sizes = passages.groupBy("shard").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        oversized = scratch.hold(
            shard_sizes.filter(col("size") > max_bytes).select("shard")
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        finalized.append(passages.join(oversized, "shard", "left_anti"))
        passages = scratch.hold(
            passages.join(oversized, "shard", "left_semi")
            .mapInArrow(
                partial(_iter_anchored_segments, length, anchor_size), _PASSAGES_SCHEMA
            )
            .groupBy("shard", "bytes")
            .agg(F.min(struct(*_POSITION_COLUMNS)).alias("earliest"))
            .select("earliest.*", "shard", "bytes")
        )
    pass_dfs = (
        df.withColumn("deal", lit(i)) for i, df in enumerate([*finalized, passages])
    )
    return (
        reduce(DataFrame.unionByName, pass_dfs)
        .groupBy("deal", "shard")
        .agg(
            sort_array(collect_list(struct(*_POSITION_COLUMNS, "bytes"))).alias(
                "passages"
            )
        )
    )


def _find_first_occurrence_ranges(shards: DataFrame, length: int) -> DataFrame:
    """Return the ranges of windows that have no earlier occurrence."""
    # After repartitioning (deal > 0), a passage is a single segment with no repeated windows.
    is_singleton = (col("deal") > 0) & (F.size("passages") == 1)
    stop = col("start") + F.length("bytes") - length + 1
    singletons = (
        shards.filter(is_singleton).select(inline("passages")).withColumn("stop", stop)
    )
    remaining_shards = shards.filter(~is_singleton).select("passages")
    first_ranges = remaining_shards.mapInArrow(
        partial(_iter_first_occurrences, length), _RANGES_SCHEMA
    )
    return first_ranges.unionByName(singletons.drop("bytes"))


def _compute_removal_boundaries(
    candidates: DataFrame, first_ranges: DataFrame, length: int
) -> DataFrame:
    """Return each document's removed byte spans as ``edges``: alternating start and stop offsets.

    First-occurrence ranges lie within the candidates, so boundaries that appear twice cancel out.
    """
    boundaries = col("edges")

    def is_kept_after_merge(boundary: Column, index: Column) -> Column:
        is_start = index % 2 == 0
        neighbour = get(boundaries, when(is_start, index - 1).otherwise(index + 1))
        return coalesce(F.abs(boundary - neighbour) >= length, lit(True))

    merged = F.filter(boundaries, is_kept_after_merge)
    return (
        candidates.select(first_ranges.columns)
        .unionByName(first_ranges)
        .select(*DOC_KEY, explode(array("start", "stop")).alias("edge"))
        .groupBy(*DOC_KEY, "edge")
        .count()
        .filter(col("count") % 2 == 1)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("edge")).alias("edges"))
        .withColumn(
            "edges",
            transform(merged, lambda boundary, i: boundary + i % 2 * (length - 1)),
        )
    )


def _boundaries_to_spans(boundaries: Column) -> Column:
    starts = F.filter(boundaries, lambda _, index: index % 2 == 0)
    stops = F.filter(boundaries, lambda _, index: index % 2 == 1)
    return zip_with(
        starts, stops, lambda a, b: struct(a.alias("start"), b.alias("stop"))
    )


def _concat_spans(content: Column, spans: Column) -> Column:
    def concat_slices(text_bytes: Column) -> Column:
        def slice_span(span: Column) -> Column:
            size = span["stop"] - span["start"]
            return substring(text_bytes, span["start"] + 1, size).cast("string")

        return concat_ws("", transform(spans, slice_span)).cast("binary")

    # Bind the bytes to a lambda variable to avoid copying the text for every span.
    return transform(array(content), concat_slices)[0]


def _iter_anchored_ranges(
    length: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in iter_row_chunks(batches, "bytes"):
        segments = split_into_segments(
            *to_utf8_bytes(texts["bytes"]), length, anchor_size
        )
        yield _rows(
            texts,
            segments.text,
            start=segments.start,
            stop=segments.stop,
            key=segments.key,
        )


def _iter_anchored_segments(
    length: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments, keeping only the earliest duplicate within each chunk."""
    for chunk in iter_row_chunks(batches, "bytes"):
        passages = chunk.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        data, offsets = to_utf8_bytes(passages["bytes"])
        segments = split_into_segments(data, offsets, length, anchor_size)
        all_sizes = segments.stop - segments.start + length - 1
        for chunk_slice in iter_chunk_slices(all_sizes, _SORT_CHUNK_BYTES):
            passage_idx = segments.text[chunk_slice]
            start = segments.start[chunk_slice]
            sizes = all_sizes[chunk_slice]
            segment_bytes = to_binary_array(
                data[concat_ranges(offsets[passage_idx] + start, sizes)],
                sizes_to_offsets(sizes),
            )
            start = start + passages["start"].to_numpy()[passage_idx]
            segment_batch = _rows(
                passages,
                passage_idx,
                start=start,
                shard=segments.key[chunk_slice],
                bytes=segment_bytes,
            )
            yield segment_batch.take(
                np.unique(segment_bytes.dictionary_encode().indices, return_index=True)[
                    1
                ]
            )


def _iter_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = batch["passages"]
        passage_counts = shards.value_lengths().to_numpy()
        shard_sizes = row_sums(
            byte_lengths(shards.flatten().field("bytes")),
            sizes_to_offsets(passage_counts),
        )
        size_order = np.argsort(shard_sizes)
        for chunk_slice in iter_chunk_slices(
            shard_sizes[size_order], _SORT_CHUNK_BYTES
        ):
            passages = pa.RecordBatch.from_struct_array(
                shards.take(size_order[chunk_slice]).flatten()
            )
            data, offsets = to_utf8_bytes(passages["bytes"])
            positions = _find_first_window_positions(
                data,
                offsets,
                sizes_to_offsets(shard_sizes[size_order[chunk_slice]]),
                length,
            )
            passage_idx = np.searchsorted(offsets, positions, "right") - 1
            run_starts, run_lengths = runs(
                run_start_mask(positions - np.arange(len(positions)))
                | run_start_mask(passage_idx)
            )
            passage_idx = passage_idx[run_starts]
            start = (
                positions[run_starts]
                - offsets[passage_idx]
                + passages["start"].to_numpy()[passage_idx]
            )
            yield _rows(passages, passage_idx, start=start, stop=start + run_lengths)


def _find_first_window_positions(
    data: np.ndarray,
    passage_offsets: np.ndarray,
    shard_offsets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the sorted positions of the first occurrence of each window within its shard."""
    remaining_bytes = passage_offsets[1:][
        sizes_to_row_indices(np.diff(passage_offsets))
    ] - np.arange(len(data))
    suffix_order = build_suffix_arrays(data, shard_offsets)
    suffix_order = suffix_order[remaining_bytes[suffix_order] >= length]
    is_run_start = np.ones(len(suffix_order), bool)
    windows = sliding_window_view(data, length)
    chunk_size = max(1, _SORT_CHUNK_BYTES // length)
    for start in range(1, len(suffix_order), chunk_size):
        sorted_windows = windows[suffix_order[start - 1 : start + chunk_size]]
        is_run_start[start : start + chunk_size] = (
            sorted_windows[1:] != sorted_windows[:-1]
        ).any(axis=1)
    return np.sort(np.minimum.reduceat(suffix_order, np.flatnonzero(is_run_start)))


def _rows(
    source: pa.RecordBatch, indices: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a record batch from ``columns`` and the document keys of ``source`` at ``indices``."""
    return pa.record_batch(
        {name: source[name].take(indices) for name in DOC_KEY} | columns
    )
