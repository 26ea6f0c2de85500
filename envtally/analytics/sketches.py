"""Approximate aggregates from bounded-size sketches, for when exact counts are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from envtally.files.table import Table
from envtally.functions.text import strip_token
from envtally.operators.columns import with_column_computed_once
from envtally.operators.events import filter_valid_timestamps
from envtally.operators.name_set import NameSet
from envtally.operators.packages import explode_imports
from envtally.operators.sessions import session_days
from envtally.reports.panels import ALL_ENVIRONMENTS
from envtally.schemas import SESSION_GRAIN

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Two-stage aggregation: per-task sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of ``column``, hashing first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K)


class UserSketches:
    """Persisted HyperLogLog sketches of distinct users per day and environment.

    Merging sketches is idempotent, so sessions can be added in any order and added again
    whenever they are reloaded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, "day date, env_name string, users binary")
        self._table.create_if_absent()

    def add(self, sessions: DataFrame) -> None:
        daily_groups = session_days(sessions).groupBy("day", "env_name")
        self._table.append(
            daily_groups.agg(_build_hll_sketch("user_id").alias("users"))
        )

    def compact(self) -> None:
        """Merge the sketches from repeated appends into one per day and environment."""
        daily_groups = self._table.read().groupBy("day", "env_name")
        self._table.replace(daily_groups.agg(hll_union_agg("users").alias("users")))

    def rollup(self) -> DataFrame:
        """Estimate distinct users by day, week and month, per environment and overall."""
        day = col("day")
        period_starts = {
            "day": day,
            "week": trunc(day, "week"),
            "month": trunc(day, "month"),
        }
        periods = [
            struct(lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        ]
        env_label = when(col("is_total"), ALL_ENVIRONMENTS).otherwise(col("env_name"))
        return (
            self._table.read()
            .select("env_name", "users", inline(array(*periods)))
            .withColumn("is_total", explode(lit([False, True])))
            .groupBy("grain", "period_start", "is_total", env_label.alias("env_name"))
            .agg(hll_sketch_estimate(hll_union_agg("users")).alias("unique_users"))
        )


def estimate_package_reach(events: DataFrame, stdlib: NameSet) -> DataFrame:
    """Count events and estimate distinct users and environments per third-party package."""
    imports_df = explode_imports(events).filter(col("is_first") & ~col("is_event"))
    return (
        stdlib.discard(imports_df, "package_name")
        .groupBy("package_name")
        .agg(
            count("*").alias("events"),
            hll_sketch_estimate(_build_hll_sketch("user_id")).alias("users"),
            hll_sketch_estimate(_build_hll_sketch("env_name")).alias("environments"),
        )
    )


def find_frequent_modules(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return fully qualified module names that account for at least ``min_share`` of mentions.

    The sketch never underestimates, so there are no false negatives. Modules less than 20% below
    the threshold may appear as false positives.
    """
    # With m counters, the sketch overestimates by at most 3.5 / m of all mentions.
    num_counters = round(20 / min_share)
    exploded_df = events.select(explode("packages").alias("module"))
    modules_df = with_column_computed_once(
        exploded_df, "module", strip_token(col("module"))
    ).filter("module != ''")
    combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        modules_df.select(
            "module", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(module, {num_counters})").alias("sketch"),
            count("*").alias("mentions"),
        )
        # Spark fails when merging zero sketches. Group by a constant so empty input gives no rows.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_estimate({combine_sql}, {num_counters})").alias(
                "leaders"
            ),
            F.sum("mentions").alias("total_mentions"),
        )
        .select(inline("leaders").alias("module_name", "mentions"), "total_mentions")
        .filter(col("mentions") >= floor(col("total_mentions") * min_share))
    )


def estimate_session_size_quantiles(
    events: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quantiles of events per session, with a rank error of at most ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_valid_timestamps(events)
        .groupBy(*SESSION_GRAIN)
        .agg(count("*").alias("size"))
        .groupBy("env_name")
        .agg(
            count("*").alias("sessions"),
            F.max("size").alias("max_events"),
            *(
                quantiles[i].alias(f"p{percentile}_events")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
