"""Tests for the generic operators, checked against brute-force results."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from envtally.operators.columns import join_aggregate
from envtally.operators.components import connected_components
from envtally.operators.name_set import NameSet
from envtally.operators.numbering import add_row_numbers, with_running_sums
from envtally.operators.overlap import find_overlapping_pairs
from tests.support import row_multiset, make_df, physical_plan, rows


@pytest.mark.parametrize("inline_limit", [100, 2])
def test_name_set_inline_and_join_lookups_agree(spark, inline_limit):
    members = ["a", "", "it's", "back\\slash", "${spark.app.name}", "𠮷", "a\nb"]
    non_members = ["A", "a ", "its", None]
    members_df = make_df(
        spark, "name string", [(name,) for name in [*members, "a", None]]
    )
    names = NameSet.from_column(members_df, "name", inline_limit)
    input_df = make_df(
        spark, "id bigint, text string", enumerate(members + non_members)
    )

    assert isinstance(names.members, DataFrame) == (inline_limit == 2)
    assert names.count() == len(members)
    assert sorted(rows(names.flag(input_df, "text", "found"))) == [
        (row_id, text, text in members)
        for row_id, text in enumerate(members + non_members)
    ]


def test_join_aggregate_splits_skewed_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    edges = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, 0) AS key", "id"
    )
    joined = join_aggregate(edges, edges.groupBy("key").count(), "key", "left")
    assert len(joined.collect()) == 50_000
    assert "skew=true" in physical_plan(joined)


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [
        ("hot" if n % 3 else f"k{n % 17}", n) for n in Random(0).sample(range(500), 500)
    ]
    df = make_df(spark, "key string, n bigint", keys)
    numbered_df = add_row_numbers(df, ["key", "n"], "place")
    assert sorted(rows(numbered_df)) == [
        (*key, rank) for rank, key in enumerate(sorted(keys), 1)
    ]
    assert row_multiset(add_row_numbers(df, [desc("n")], "place", within=["key"])) == {
        (key, n, sum(other == key and m >= n for other, m in keys)): 1
        for key, n in keys
    }


def test_running_sums_accumulate_across_slices(spark):
    records = [(key, n, n) for key in "ab" for n in range(1, 9)]
    df = make_df(spark, "key string, n bigint, total bigint", records)
    result_df = with_running_sums(df, "n", ["total"], "key", slice_rows=3)
    assert sorted(rows(result_df)) == [
        (key, n, n * (n + 1) // 2) for key, n, _ in records
    ]


@pytest.mark.parametrize(("min_shared", "block_size"), [(1, 4), (2, 64), (4, 3)])
def test_overlap_counts_are_exact_across_thresholds_and_block_sizes(
    spark, min_shared, block_size
):
    rng = Random(min_shared)
    items = [f"item{n}" for n in range(70)]
    sizes = [70, 70, 66, 30, 30, 12, *(rng.randint(1, 6) for _ in range(150))]
    groups = [sorted(rng.sample(items[: size + 10], size)) for size in sizes]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    item_counts = Counter(item for group in groups for item in group)
    members = [
        (str(group_id), item) for group_id, group in enumerate(groups) for item in group
    ]

    df = make_df(spark, "group string, item string", members)
    assert row_multiset(
        find_overlapping_pairs(df, min_shared, block_size).drop("jaccard")
    ) == {
        (a, b, count, item_counts[a], item_counts[b]): 1
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    }


def test_group_containing_all_items_does_not_cause_pair_explosion(spark):
    large_group = spark.range(200_000).selectExpr(
        "'robot' AS group", "string(id) AS item"
    )
    members = large_group.union(
        make_df(spark, "group string, item string", [("a", "1"), ("a", "2")])
    )
    assert rows(find_overlapping_pairs(members, 2)) == [("1", "2", 2, 2, 2, 1.0)]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    names = [f"n{n:03}" for n in Random(0).sample(range(120), 120)]
    chain = names[:60]
    star = names[60:110]
    cycle = names[110:118]
    isolated = names[118:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle + cycle),
    ]
    edges += [(isolated[0], isolated[0]), (isolated[1], None)]
    nodes = make_df(spark, "name string", [(name,) for name in names])

    assert row_multiset(
        connected_components(nodes, make_df(spark, "a string, b string", edges))
    ) == {
        (node, min(component), len(component)): 1
        for component in (chain, star, cycle, isolated[:1], isolated[1:])
        for node in component
    }
