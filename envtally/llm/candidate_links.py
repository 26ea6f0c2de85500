"""Exact similarity edges among candidate sets, without materializing all pairs of any group.

Candidates are given as *stars*: rows of ``pivot`` and ``node``, where any two sets in a star may be
similar. Each task compares a bounded tile of sets in memory and emits fewer edges than it has sets.

A small star fits in one tile. A large star is first partitioned into tiles that each include the
pivot, which connects any number of duplicates of one text. Members still disconnected are then
resolved exactly too. Sets that overlap too little with other components are pruned, as are
documents that merely quote the same passage. The remaining members outside the star's largest
component (flagged ``stray``) are compared with the entire star, tile by tile.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from envtally.files.scratch import ScratchDir
from envtally.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    iter_chunk_slices,
)
from envtally.llm.joins import apply_bloom_filter
from envtally.llm.shingles import ShingleSets
from envtally.operators.columns import join_aggregate
from envtally.operators.components import find_component_roots

# A set takes one slot in a block, plus one more for every this many shingles.
_SHINGLES_PER_SLOT = 8192
_SHINGLES_PER_CHUNK = 1 << 20


def find_similar_components(
    stars: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each linked ``node`` with the smallest node of its connected component as ``parent``.

    ``stars`` has no row for the pivot itself. ``shingle_sets`` holds the ``shingles`` of every
    ``node`` and pivot. Both DataFrames have the shingle count in ``n_shingles``.
    """
    block_counts = stars.groupBy("pivot").agg(
        _count_blocks(lit(True), block_size).alias("blocks")
    )
    members = scratch.hold(join_aggregate(stars, block_counts, "pivot", "inner"))
    tiles = members.select("pivot", "node", _assign_block(col("blocks")).alias("tile"))
    pivots = tiles.withColumn("node", col("pivot")).distinct()
    roots = find_component_roots(
        _find_similarity_edges(tiles.unionByName(pivots), shingle_sets, threshold)
    )

    large_star_members = members.filter(col("blocks") > 1).drop("blocks")
    unresolved = _find_unresolved_members(
        _with_components(large_star_members, roots), scratch
    )
    if unresolved.isEmpty():
        return roots
    unresolved = _find_unresolved_members(
        _prune_by_shingle_overlap(unresolved, shingle_sets, threshold, scratch), scratch
    )
    if unresolved.isEmpty():
        return roots
    return find_component_roots(
        roots.union(
            _find_similarity_edges(
                _build_tiles(unresolved, block_size), shingle_sets, threshold
            )
        )
    )


def _count_blocks(condition: Column, block_size: int) -> Column:
    slots = when(
        condition, 1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)
    ).otherwise(0)
    return ceil(F.sum(slots) / block_size)


def _assign_block(n_blocks: Column) -> Column:
    return pmod("node", n_blocks)


def _with_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("parent", "node")).drop("parent")


def _find_unresolved_members(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return members of multi-component stars, flagging those outside the largest as ``stray``."""
    members = scratch.hold(members)
    multi_component_stars = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("parts"),
        )
        .filter(col("parts") > 1)
    )
    is_stray = col("component") != col("largest.component")
    unresolved = join_aggregate(
        members, multi_component_stars, "pivot", "inner"
    ).withColumn("stray", is_stray)
    return scratch.hold(unresolved.drop("largest", "parts"))


def _prune_by_shingle_overlap(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchDir,
) -> DataFrame:
    """Drop sets with too many component-exclusive shingles to match any other component.

    Counts exclusive shingles that occur in only one set or in every set of its component. One
    aggregation yields both, so a shingle is never joined back to the many sets that contain it.
    """
    nodes = scratch.hold(members.select("node", "component").distinct())
    set_count = col("holders")
    exclusive_counts = scratch.hold(
        apply_bloom_filter(shingle_sets, nodes, "node")
        .join(nodes, "node")
        .mapInArrow(
            _aggregate_shingle_stats,
            "shingle long, holders long, node long, component long, last long",
        )
        .groupBy("shingle")
        .agg(
            F.sum(set_count).alias("holders"),
            F.min("node").alias("node"),
            when(F.min("component") == F.max("last"), F.min("component")).alias(
                "component"
            ),
        )
        .dropna()
        .groupBy(
            "component", set_count, when(set_count == 1, col("node")).alias("node")
        )
        .count()
    )
    component_sizes = (
        nodes.groupBy("component")
        .agg(count("*").alias("holders"))
        .filter(set_count > 1)
    )
    node_exclusive = exclusive_counts.filter(set_count == 1).select("node", "count")
    component_exclusive = exclusive_counts.join(
        component_sizes, ["component", "holders"]
    ).select("component", "count")
    max_overlap = col("n_shingles") - zeroifnull("alone") - zeroifnull("together")
    return (
        members.join(node_exclusive.toDF("node", "alone"), "node", "left")
        .join(component_exclusive.toDF("component", "together"), "component", "left")
        .filter(
            max_overlap * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        )
        .select(members.columns)
    )


def _aggregate_shingle_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the set count, minimum node and min/max component per shingle within each chunk."""
    aggregations = [
        ("node", "count"),
        ("node", "min"),
        ("component", "min"),
        ("component", "max"),
    ]
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy()
        for chunk in iter_chunk_slices(sizes, _SHINGLES_PER_CHUNK):
            exploded = (
                batch[chunk]
                .select(["node", "component"])
                .take(sizes_to_row_indices(sizes[chunk]))
            )
            exploded = pa.table(exploded).append_column(
                "shingle", batch["shingles"][chunk].flatten()
            )
            stats = exploded.group_by("shingle", use_threads=False).aggregate(
                aggregations
            )
            column_names = ["shingle", "holders", "node", "component", "last"]
            yield from stats.rename_columns(column_names).to_batches()


def _build_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each ``stray`` block with every block of its star, assigning one ``tile`` per pair.

    The ``stray`` blocks are numbered first, followed by the star's other blocks.
    """
    is_stray = col("stray")
    block_counts = members.groupBy("pivot").agg(
        _count_blocks(is_stray, block_size).alias("strays"),
        _count_blocks(~is_stray, block_size).alias("others"),
    )
    n_stray_blocks = col("strays")
    n_other_blocks = col("others")
    block_id = when(is_stray, _assign_block(n_stray_blocks)).otherwise(
        n_stray_blocks + _assign_block(n_other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_stray, n_stray_blocks + n_other_blocks).otherwise(n_stray_blocks) - 1,
    )
    tile_id = greatest(block_id, "partner") * n_stray_blocks + least(
        block_id, "partner"
    )
    return (
        join_aggregate(members, block_counts, "pivot", "inner")
        .withColumn("partner", explode(partner_blocks))
        .select("pivot", "node", tile_id.alias("tile"))
    )


def _find_similarity_edges(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges that form the same connected components as the similar pairs of each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        hashes = shingles.flatten().to_numpy()
        sizes = shingles.value_lengths().to_numpy()
        parents = nodes[
            ShingleSets(hashes.view(np.uint64), sizes_to_offsets(sizes)).groups(
                threshold
            )
        ]
        return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)

    tiles_with_shingles = tiles.join(shingle_sets.select("node", "shingles"), "node")
    return tiles_with_shingles.groupBy("pivot", "tile").applyInArrow(
        find_tile_edges, "node long, parent long"
    )
