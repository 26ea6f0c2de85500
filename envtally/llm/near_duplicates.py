"""Near-duplicate detection with fast similarity sketches, LSH banding and exact verification.

Documents with the same shingle set collapse into one ``node``, so exact duplicates add no further
cost. Nodes whose sketches match in a band share a bucket and become candidates. Candidates are
verified on their full shingle sets, and the verified pairs are merged into connected components.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from envtally.files.scratch import ScratchDir, materialize
from envtally.llm.arrays import hash_columns
from envtally.llm.batches import add_text_features
from envtally.llm.candidate_links import find_similar_components
from envtally.llm.joins import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_results,
    broadcast_if_small,
    build_document_key,
    filter_by_keys,
    named,
    apply_bloom_filter,
)
from envtally.llm.shingles import ShingleSets
from envtally.operators.columns import join_aggregate

_SKETCH_SCHEMA = "node long, n_shingles long, buckets array<long>"
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``threshold``. Sketches have ``bands`` bands of ``rows`` coordinates, which must keep the false
    negative probability at or below ``max_miss`` for a pair exactly at the threshold; more similar
    pairs are missed far less often. ``block_size`` is the number of sets compared at once and only
    affects performance.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 48
    rows: int = 5
    max_miss: float = 1e-5
    block_size: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.words, self.rows, self.block_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("sizes must be positive and the threshold within (0, 1]")
        if self.spare_bands < 0:
            raise ValueError("this threshold needs more bands, or fewer rows in each")

    @property
    def spare_bands(self) -> int:
        """The number of bands that can be skipped.

        A matching pair collides in more bands than this with probability at least ``1 - max_miss``.
        """
        band_prob = self.threshold**self.rows
        bands = self.bands
        pmf = (
            comb(bands, n) * band_prob**n * (1 - band_prob) ** (bands - n)
            for n in range(bands)
        )
        return sum(cdf <= self.max_miss for cdf in accumulate(pmf)) - 1


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    if that is the document's own id. Words are split on ASCII whitespace and A-Z is lowercased.
    A text shorter than one shingle counts as a single shingle; a null text, or one without words,
    has no shingles and matches nothing. Null ids sort last. Duplicate rows get identical results.
    Shingles and whole sets are compared by their 64-bit hashes.
    """
    join_key = build_document_key(docs, id_column, text_column)

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": match["n_shingles"],
            "component_id": nullif(match["leader"]["doc"], lit(NULL_ID_SENTINEL)),
            "kept": match["leader"]["doc"] == match["doc"],
        }

    return join_results(
        docs,
        join_key,
        _find_duplicate_groups(docs, config, id_column, text_column),
        build_result_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, choosing the smallest id.

    Ties between different texts with that id are broken by text hash. Among rows with the same id
    and text, an arbitrary one is kept. No columns are added.
    """
    join_key = build_document_key(docs, id_column, text_column)
    groups = _find_duplicate_groups(docs, config, id_column, text_column)
    is_leader = struct("doc", "text_hash") == col("leader")
    has_duplicates = col("rows") > 1
    excluded_keys = broadcast_if_small(
        groups.filter(~is_leader | has_duplicates).select(*DOC_KEY)
    )
    duplicated_leader_keys = broadcast_if_small(
        groups.filter(is_leader & has_duplicates).select(*DOC_KEY)
    )
    deduplicated_leaders = filter_by_keys(
        docs, join_key, duplicated_leader_keys, "left_semi"
    ).dropDuplicates([id_column, text_column])
    return filter_by_keys(docs, join_key, excluded_keys, "left_anti").union(
        deduplicated_leaders
    )


def _find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each document key with its ``n_shingles``, ``rows`` count and group ``leader`` key."""
    key_columns = named(build_document_key(docs, id_column, text_column))
    texts = docs.select(*key_columns, docs[text_column].alias("text"))
    min_key = F.min(struct("doc", "text_hash"))
    with ScratchDir(docs.sparkSession, "duplicates") as scratch:
        sketch_fn = partial(_compute_sketches, config)
        sketches = add_text_features(
            texts, "text", _SKETCH_SCHEMA, lambda: sketch_fn, _CHUNK_BYTES
        )
        sketches = scratch.hold(sketches.drop("text"))
        nodes = scratch.hold(
            sketches.filter(col("n_shingles") > 0).dropDuplicates(["node"])
        )
        stars = scratch.hold(_build_candidate_stars(nodes, config.spare_bands, scratch))
        shingle_sets = scratch.hold(
            _build_shingle_sets(texts, nodes, stars, config.words, scratch)
        )
        threshold = Fraction(config.threshold).limit_denominator()
        forest = find_similar_components(
            stars, shingle_sets, threshold, config.block_size, scratch
        )

        root_node = when(col("n_shingles") > 0, coalesce("parent", "node"))
        members = scratch.hold(
            sketches.groupBy(*DOC_KEY, "node", "n_shingles")
            .agg(count("*").alias("rows"))
            .join(forest, "node", "left")
            .withColumn("component", root_node.otherwise(xxhash64(*DOC_KEY)))
            .drop("node", "parent")
        )
        leaders = members.groupBy("component").agg(min_key.alias("leader"))
        return materialize(
            join_aggregate(members, leaders, "component", "inner").drop("component")
        )


def _compute_sketches(
    config: SimilarityConfig, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    shingle_sets = ShingleSets.of(texts, config.words)
    bands = config.bands
    coordinates = shingle_sets.sketches(bands * config.rows).reshape(-1, config.rows).T
    buckets = hash_columns(coordinates).view(np.int64)
    return {
        "node": shingle_sets.fingerprints(),
        "n_shingles": shingle_sets.sizes,
        "buckets": pa.ListArray.from_arrays(np.arange(len(texts) + 1) * bands, buckets),
    }


def _build_candidate_stars(
    nodes: DataFrame, spare_bands: int, scratch: ScratchDir
) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each of its buckets, excluding self-pairs.

    Each node skips its ``spare_bands`` largest buckets, which typically come from a common
    passage: a pair that shares more buckets than that still collides in its smallest one. The
    pivot is the member with the largest total bucket size (``company``). This is usually the
    original document, so the buckets of its copies merge into one star graph.
    """
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = scratch.hold(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    buckets_by_size = sort_array(collect_list(struct("count", "bucket")))["bucket"]
    smallest_buckets = F.slice(
        "buckets", 1, greatest(size("buckets") - spare_bands, lit(0))
    )
    members = scratch.hold(
        apply_bloom_filter(node_buckets, shared_buckets, "bucket")
        .join(shared_buckets, "bucket")
        .groupBy("node", "n_shingles")
        .agg(F.sum("count").alias("company"), buckets_by_size.alias("buckets"))
        .select(
            "node", "n_shingles", "company", explode(smallest_buckets).alias("bucket")
        )
    )
    pivot = F.max(struct("company", "node"))["node"].alias("pivot")
    return (
        join_aggregate(members, members.groupBy("bucket").agg(pivot), "bucket", "inner")
        .filter(col("pivot") != col("node"))
        .select("pivot", "node", "n_shingles")
        .distinct()
    )


def _build_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    stars: DataFrame,
    shingle_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Recompute ``shingles`` for each node in ``stars`` from one representative text."""

    def compute_shingles(batch: pa.Array) -> dict[str, pa.Array]:
        shingle_sets = ShingleSets.of(batch, shingle_size)
        return {
            "shingles": pa.ListArray.from_arrays(
                shingle_sets.bounds, shingle_sets.hashes.view(np.int64)
            )
        }

    candidate_ids = stars.select(
        explode(array("pivot", "node")).alias("node")
    ).distinct()
    candidate_nodes = scratch.hold(
        nodes.drop("buckets").join(candidate_ids, "node", "left_semi")
    )
    candidate_texts = (
        apply_bloom_filter(texts, candidate_nodes, *DOC_KEY)
        .join(candidate_nodes, DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    return add_text_features(
        candidate_texts, "text", "shingles array<long>", lambda: compute_shingles
    ).select("node", "n_shingles", "shingles")
