"""Exact co-occurrence counts for item pairs, such as the number of sessions two packages share.

Four optimizations limit the quadratic cost of pairing within a group, without losing any pairs:

* Items that appear in fewer than ``min_shared`` groups are dropped first.
* Small groups with identical items are deduplicated and weighted by their number of copies.
* Each item *excludes* the ``min_shared - 1`` largest of its large groups (prefix filtering). Two
  items are not paired in a group that both exclude. A pair that reaches ``min_shared`` still
  co-occurs in some other group, and the excluded groups it shares are added to its count
  afterwards. So a service account that appears in every environment generates no pairs at all.
* The remainder of a large group is hash-partitioned into blocks, so no task holds the whole group.

Pair counts are partially aggregated in the task that generates them. Only the totals are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from envtally.files.scratch import materialize

BLOCK_SIZE = 64


def find_overlapping_pairs(
    membership_df: DataFrame, min_shared: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the pairs of items that share at least ``min_shared`` groups.

    ``membership_df`` holds distinct ``group`` and ``item`` rows. The result has ``item_a`` and
    ``item_b`` (``item_a < item_b``), the number of ``shared`` groups, each item's group count
    (``groups_a`` and ``groups_b``), and their ``jaccard`` similarity.
    """
    group_sizes_df = membership_df.groupBy("group").agg(count("*").alias("size"))
    item_counts_df = membership_df.groupBy("item").agg(count("*").alias("groups"))
    frequent_items_df = materialize(item_counts_df.filter(col("groups") >= min_shared))
    large_groups_df = materialize(group_sizes_df.filter(col("size") > block_size))

    membership_df = membership_df.join(frequent_items_df, "item", "left_semi")
    large_membership_df = materialize(membership_df.join(large_groups_df, "group"))
    small_membership_df = membership_df.join(large_groups_df, "group", "left_anti")
    items_df = materialize(
        _with_excluded_groups(frequent_items_df, large_membership_df, min_shared - 1)
    )

    pairs_df = _pairs_in_small_groups(small_membership_df).unionByName(
        _pairs_in_large_groups(large_membership_df.join(items_df, "item"), block_size)
    )
    pair_counts_df = pairs_df.groupBy("item_a", "item_b").agg(
        F.sum("copies").alias("met")
    )
    for suffix in "ab":
        suffixed_items_df = items_df.select(
            [col(name).alias(f"{name}_{suffix}") for name in items_df.columns]
        )
        pair_counts_df = pair_counts_df.join(suffixed_items_df, f"item_{suffix}")

    shared = col("shared")
    groups_a = col("groups_a")
    groups_b = col("groups_b")
    return (
        pair_counts_df.withColumn(
            "shared", col("met") + size(array_intersect("aside_a", "aside_b"))
        )
        .filter(shared >= min_shared)
        .select("item_a", "item_b", shared, groups_a, groups_b)
        .withColumn("jaccard", shared / (groups_a + groups_b - shared))
    )


def _with_excluded_groups(
    items_df: DataFrame, large_membership_df: DataFrame, max_excluded: int
) -> DataFrame:
    """Add ``aside``, an array of up to ``max_excluded`` of each item's largest groups.

    Filtering on the rank lets Spark keep only each item's top rows before the shuffle.
    """
    rank_window = Window.partitionBy("item").orderBy(desc("size"), "group")
    excluded_df = (
        large_membership_df.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_excluded)
        .groupBy("item")
        .agg(collect_list("group").alias("aside"))
    )
    return items_df.join(excluded_df, "item", "left").withColumn(
        "aside", coalesce("aside", array())
    )


def _pairs_in_small_groups(membership_df: DataFrame) -> DataFrame:
    subsequent_items = F.slice("items", col("place") + 2, size("items"))
    return (
        membership_df.groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("copies"))
        .select("*", posexplode("items").alias("place", "item_a"))
        .select("item_a", explode(subsequent_items).alias("item_b"), "copies")
    )


def _pairs_in_large_groups(membership_df: DataFrame, block_size: int) -> DataFrame:
    item = col("item")
    is_excluded = array_contains("aside", col("group"))
    num_blocks = ceil(col("size") / block_size)
    block_id = pmod(xxhash64(item), num_blocks).alias("block")
    blocks_df = membership_df.groupBy("group", "size", block_id).agg(
        collect_list(when(~is_excluded, item)).alias("active"),
        collect_list(when(is_excluded, item)).alias("passive"),
    )
    probe_df = blocks_df.filter(size("active") > 0).select(
        "group",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("active").alias("seekers"),
    )
    candidate_items = concat(F.filter("active", lambda other: other > item), "passive")
    return (
        probe_df.join(blocks_df, ["group", "block"])
        .withColumn("item", explode("seekers"))
        .select(item, explode(candidate_items).alias("other"))
        .select(
            least(item, "other").alias("item_a"),
            greatest(item, "other").alias("item_b"),
        )
        .withColumn("copies", lit(1))
    )
