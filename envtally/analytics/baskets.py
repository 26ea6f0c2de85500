"""Market basket analysis of package usage, excluding private and standard-library packages."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    regexp_replace,
    size,
    sort_array,
    transform,
)

from envtally.files.scratch import materialize
from envtally.operators.columns import empty_dataframe
from envtally.operators.components import connected_components
from envtally.operators.name_set import NameSet
from envtally.operators.overlap import find_overlapping_pairs
from envtally.operators.packages import drop_internal_packages

MIN_SESSIONS = 5


def _get_basket_items(packages: DataFrame, stdlib: NameSet) -> DataFrame:
    return drop_internal_packages(packages, stdlib).select(
        col("event_hash").alias("group"), col("package_name").alias("item")
    )


def compute_co_usage(
    packages: DataFrame, stdlib: NameSet, min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    """Return package pairs that co-occur in sessions, with their Jaccard similarity and lift."""
    items_df = _get_basket_items(packages, stdlib)
    total_sessions = items_df.agg(count_distinct("group").cast("double")).scalar()
    count_product = col("groups_a").cast("double") * col("groups_b")
    return find_overlapping_pairs(items_df, min_sessions).select(
        col("item_a").alias("package_a"),
        col("item_b").alias("package_b"),
        col("shared").alias("sessions"),
        "jaccard",
        (col("shared") * total_sessions / count_product).alias("lift"),
    )


def cluster_packages(
    packages: DataFrame,
    stdlib: NameSet,
    min_sessions: int = MIN_SESSIONS,
    min_jaccard: float = 0.25,
) -> DataFrame:
    """Assign each package to a stack: its connected component in the co-usage graph."""
    items_df = _get_basket_items(packages, stdlib)
    edges_df = find_overlapping_pairs(items_df, min_sessions).filter(
        col("jaccard") >= min_jaccard
    )
    return connected_components(
        items_df.select("item").distinct(), edges_df.select("item_a", "item_b")
    ).toDF("package_name", "stack_name", "stack_size")


def find_frequent_itemsets(
    packages: DataFrame,
    stdlib: NameSet,
    min_sessions: int = MIN_SESSIONS,
    min_percent: int = 1,
) -> DataFrame:
    """Return all sets of two or more packages that meet the minimum support.

    Names are sorted and comma-separated, with commas and backslashes escaped by a backslash.
    Infrequent packages are pruned before baskets are built. At most ``100 / min_percent`` times
    the mean basket size remain, which bounds the size of even the largest basket.
    """
    spark = packages.sparkSession
    items_df = _get_basket_items(packages, stdlib)
    total_sessions = items_df.select("group").distinct().count()
    min_count = max(min_sessions, -(-total_sessions * min_percent // 100))
    frequent_items = NameSet.from_column(
        items_df.groupBy("item").count().filter(f"count >= {min_count}"), "item"
    )
    if not frequent_items:
        return empty_dataframe(
            spark, "packages string, set_size bigint, sessions bigint, support double"
        )

    baskets_df = materialize(
        frequent_items.keep(items_df, "item")
        .groupBy("group")
        .agg(collect_set("item").alias("items"))
        .select("items")
    )
    fp_growth = FPGrowth(
        # Subtract 0.5 so that rounding cannot raise the threshold by one session.
        minSupport=(min_count - 0.5) / baskets_df.count(),
        numPartitions=min(
            frequent_items.count(), spark.sparkContext.defaultParallelism
        ),
    )
    escaped_names = transform(
        sort_array("items"), lambda name: regexp_replace(name, r"[,\\]", r"\\$0")
    )
    return (
        fp_growth.fit(baskets_df)
        .freqItemsets.filter(size("items") >= 2)
        .select(
            array_join(escaped_names, ",").alias("packages"),
            size("items").cast("long").alias("set_size"),
            col("freq").alias("sessions"),
            (col("freq") / total_sessions).alias("support"),
        )
    )
