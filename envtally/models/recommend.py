"""Package recommendations using ALS matrix factorization of user-package interactions.

See Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008).
Training is linear in the number of interactions. Every package is then scored for every user, with
one matrix product per tile of users and packages. Each tile emits only its top-k items per user.
"""

from dataclasses import asdict, dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
)

from envtally.counters import log_counters
from envtally.files.scratch import materialize
from envtally.operators.columns import empty_dataframe
from envtally.operators.numbering import add_row_numbers
from envtally.period import Period

_INTERACTION_KEY = ["user_id", "package_name"]
_ALS_PARAMS = {
    "implicitPrefs": True,
    "rank": 16,
    "regParam": 0.5,
    "alpha": 3.0,
    "maxIter": 6,
}
_INTERACTIONS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class HitCounts:
    """Number of recommendations that users later adopted, for the model and a popularity baseline."""

    model_hits: int
    baseline_hits: int


def recommend(
    usage_df: DataFrame,
    cutoff: datetime,
    top_k: int = 5,
    *,
    tile_size: int = 2048,
    seed: int = 7,
) -> tuple[DataFrame, HitCounts]:
    """Recommend ``top_k`` new packages per user based on usage before ``cutoff``.

    Usage on or after the cutoff is held out and only used to count hits. Score ties are broken in
    favor of the more popular package. ``tile_size`` only affects performance.
    """
    is_before_cutoff = Period.before(cutoff).contains("event_time")
    interactions_df = materialize(
        usage_df.groupBy(*_INTERACTION_KEY).agg(
            F.max(is_before_cutoff).alias("is_known")
        )
    )
    train_df = interactions_df.filter("is_known")
    if train_df.isEmpty():
        schema = "user_id string, position int, package_name string, score double"
        return empty_dataframe(usage_df.sparkSession, schema), HitCounts(0, 0)

    users_df = add_row_numbers(
        train_df.select("user_id").distinct(), ["user_id"], "user"
    )
    popularity_df = train_df.groupBy("package_name").count()
    items_df = add_row_numbers(
        popularity_df, [desc("count"), "package_name"], "item"
    ).drop("count")
    indexed_df = materialize(
        interactions_df.join(users_df, "user_id")
        .join(items_df, "package_name")
        .drop(*_INTERACTION_KEY)
    )
    top_items_df = materialize(
        _top_unseen_items(indexed_df.filter("is_known"), top_k, tile_size, seed)
    )

    adopted_df = top_items_df.join(indexed_df, ["user", "item"], "left_semi")
    hits = HitCounts(adopted_df.count(), _count_popularity_hits(indexed_df, top_k))
    log_counters("recommend", **asdict(hits))
    recommendations_df = top_items_df.join(users_df, "user").join(items_df, "item")
    return (
        recommendations_df.select("user_id", "position", "package_name", "score"),
        hits,
    )


def _top_unseen_items(
    train_df: DataFrame, top_k: int, tile_size: int, seed: int
) -> DataFrame:
    """Return each user's top-k unseen items. ``user`` and ``item`` must be 1-based indices."""

    # A nested function is pickled by value, so executors do not need this package installed.
    def score_tile(user_table: pa.Table, item_table: pa.Table) -> pa.Table:
        item_table = item_table.sort_by("id")
        item_ids = item_table["id"].to_numpy()
        seen_items = user_table["used"].combine_chunks()
        user_factors, item_factors = (
            np.stack(table["features"].to_numpy()) for table in (user_table, item_table)
        )
        scores = (user_factors.astype(float) @ item_factors.T).round(5)
        scores[
            seen_items.value_parent_indices(),
            np.searchsorted(item_ids, seen_items.flatten()),
        ] = -np.inf
        col_idx = np.argsort(-scores, kind="stable")[:, :top_k]
        row_idx = np.arange(len(col_idx)).repeat(col_idx.shape[1])
        top_scores = scores[row_idx, col_idx.ravel()]
        top_items = {
            "user": user_table["id"].take(row_idx),
            "item": item_ids[col_idx.ravel()],
            "score": top_scores,
        }
        return pa.table(top_items).filter(top_scores > -np.inf)

    def get_tile_index(id_col: str) -> Column:
        return floor((col(id_col) - 1) / tile_size)

    def explode_tile_indices(num_ids: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit((num_ids - 1) // tile_size)))

    num_interactions, num_users, num_items = train_df.agg(
        count("*"), F.max("user"), F.max("item")
    ).first()
    als = ALS(seed=seed, **_ALS_PARAMS).setNumBlocks(
        -(-num_interactions // _INTERACTIONS_PER_BLOCK)
    )
    model = als.fit(train_df.withColumn("rating", lit(1.0)))
    seen_items_df = train_df.groupBy(
        col("user").alias("id"), get_tile_index("item").alias("item_tile")
    ).agg(collect_list("item").alias("used"))
    tile_key = ("user_tile", "item_tile")
    tile_index = get_tile_index("id")
    user_tiles_df = model.userFactors.withColumns(
        {"user_tile": tile_index, "item_tile": explode_tile_indices(num_items)}
    )
    item_tiles_df = model.itemFactors.withColumns(
        {"user_tile": explode_tile_indices(num_users), "item_tile": tile_index}
    )
    rank_window = Window.partitionBy("user").orderBy(desc("score"), "item")
    return (
        user_tiles_df.join(seen_items_df, ["id", "item_tile"], "left")
        .groupBy(*tile_key)
        .cogroup(item_tiles_df.groupBy(*tile_key))
        .applyInArrow(score_tile, "user int, item int, score double")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_k)
    )


def _count_popularity_hits(interactions_df: DataFrame, top_k: int) -> int:
    """Count held-out interactions that are among the user's ``top_k`` most popular unseen items."""
    running_seen_count = count_if("is_known").over(
        Window.partitionBy("user").orderBy("item")
    )
    ranked_df = interactions_df.withColumn("place", col("item") - running_seen_count)
    return ranked_df.filter(~col("is_known") & (col("place") <= top_k)).count()
