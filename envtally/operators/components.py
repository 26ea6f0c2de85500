"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter. Each step is a per-node
minimum and a join, so the neighbors of a high-degree node are never collected in a single task.

An edge always points from a ``node`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from envtally.files.scratch import ScratchDir, materialize
from envtally.operators.columns import join_aggregate


def find_component_roots(links_df: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's root (smallest node) as ``parent``.

    ``links_df`` is an edge list with two node columns. Roots have no row of their own.
    """
    edges_df = (
        links_df.toDF("one", "other")
        .filter(col("one") != col("other"))
        .select(
            greatest("one", "other").alias("node"),
            least("one", "other").alias("parent"),
        )
        .distinct()
    )
    with ScratchDir(links_df.sparkSession, "components") as scratch:
        edges_df = scratch.hold(edges_df)
        while not _is_star_forest(edges_df):
            edges_df = scratch.hold(_small_star(_large_star(edges_df)))
        return materialize(edges_df)


def connected_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component`` and the component ``size``.

    ``nodes_df`` has one column of distinct node IDs. ``links_df`` has two columns of those IDs.
    """
    roots_df = find_component_roots(links_df)
    sizes_df = roots_df.groupBy(col("parent").alias("component")).agg(
        (count("*") + 1).alias("size")
    )
    node_roots_df = nodes_df.toDF("node").join(roots_df, "node", "left")
    membership_df = node_roots_df.select(
        "node", coalesce("parent", "node").alias("component")
    )
    return join_aggregate(membership_df, sizes_df, "component", "left").select(
        "node", "component", coalesce("size", lit(1)).alias("size")
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    return join_aggregate(edges_df, grandparents_df, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    child_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return (
        join_aggregate(edges_df, _min_parents(edges_df), "node", "inner")
        .select(child_node.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg(F.max("has_parent").alias("has_parent"), count("*").alias("edges"))
        .filter("has_parent = 1 AND edges > 1")
        .isEmpty()
    )
