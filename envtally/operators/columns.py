"""General-purpose DataFrame helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode_outer


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that uses it, which would parse a
    line once per reference to the result. Generator output is never inlined.
    """
    return df.withColumn(col_name, explode_outer(array(expr)))


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join to a DataFrame aggregated by ``join_key`` while allowing skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Regenerating the key column forces a separate shuffle of the aggregate, the smaller side.
    """
    return df.join(
        with_column_computed_once(agg_df, join_key, col(join_key)), join_key, how
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")
