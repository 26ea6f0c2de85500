"""User segmentation by k-means clustering on package usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    greatest,
    lit,
    sqrt,
)

from envtally.files.scratch import materialize
from envtally.operators.columns import empty_dataframe


def segment_users(
    usage_df: DataFrame, num_segments: int = 8, seed: int = 7
) -> DataFrame:
    """Cluster users from a DataFrame with ``user_id`` and ``package_name`` columns.

    Each user is an L2-normalized binary vector of the packages they have ever used, so clusters
    reflect which packages are used rather than usage volume. Returns each user's number of
    ``packages``, their ``segment`` and the ``distance`` from their vector to the segment centroid.
    """
    user_packages_df = materialize(
        usage_df.select("user_id", "package_name").distinct()
    )
    vocab_size = user_packages_df.select("package_name").distinct().count()
    if not vocab_size:
        schema = "user_id string, packages bigint, segment int, distance double"
        return empty_dataframe(usage_df.sparkSession, schema)

    users_df = materialize(
        user_packages_df.groupBy("user_id").agg(
            count("*").alias("packages"), collect_set("package_name").alias("terms")
        )
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="marks", vocabSize=vocab_size
    ).fit(users_df)
    normalizer = Normalizer(inputCol="marks", outputCol="features")
    features_df = normalizer.transform(vectorizer.transform(users_df))
    # The block solver fails when there are fewer distinct feature vectors than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.005, solver="row").fit(
        features_df
    )
    segment = col("prediction").alias("segment")
    assignments_df = model.transform(features_df).select("user_id", "packages", segment)
    return _with_centroid_distances(materialize(assignments_df), user_packages_df)


def _with_centroid_distances(
    assignments_df: DataFrame, user_packages_df: DataFrame
) -> DataFrame:
    """Add each user's distance to the exact centroid of their final segment.

    Only non-zero entries are needed: for a unit vector p and a centroid m, the squared distance is
    1 - 2 p.m + m.m. Both broadcast tables have one row per segment.
    """
    weight, mean = col("weight"), col("mean")
    weights_df = user_packages_df.join(assignments_df, "user_id").withColumn(
        "weight", 1 / sqrt("packages")
    )
    segment_sizes_df = assignments_df.groupBy("segment").agg(
        count("*").alias("members")
    )
    centroids_df = materialize(
        weights_df.groupBy("segment", "package_name")
        .agg(F.sum(weight).alias("weight"))
        .join(broadcast(segment_sizes_df), "segment")
        .select("segment", "package_name", (weight / col("members")).alias("mean"))
    )
    squared_norms_df = centroids_df.groupBy("segment").agg(
        F.sum(mean * mean).alias("mean_squared")
    )
    squared_distance = 1 - 2 * col("product") + col("mean_squared")
    return (
        weights_df.join(centroids_df, ["segment", "package_name"])
        .groupBy(*assignments_df.columns)
        .agg(F.sum(weight * mean).alias("product"))
        .join(broadcast(squared_norms_df), "segment")
        .select(
            *assignments_df.columns,
            sqrt(greatest(squared_distance, lit(0.0))).alias("distance")
        )
    )
