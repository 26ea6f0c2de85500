"""Usage trends, adoption and coverage for stored packages."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    when,
)

from envtally.files.scratch import materialize
from envtally.functions.days import utc_month, utc_week
from envtally.functions.names import to_import_name
from envtally.operators.columns import join_aggregate
from envtally.operators.name_set import NameSet
from envtally.operators.numbering import add_row_numbers, with_running_sums
from envtally.operators.packages import PackageRules, drop_internal_packages
from envtally.operators.sessions import package_uses
from envtally.period import ONE_MICROSECOND, Period
from envtally.sources.usage_tables import UsageTables


def find_unused_packages(
    sessions: DataFrame, packages: DataFrame, tracked: DataFrame, period: Period
) -> DataFrame:
    """Return ``tracked`` packages unused in ``period``. Hyphens and underscores are equivalent."""
    normalized_columns = {"package_name": to_import_name(col("package_name"))}
    tracked_names_df = tracked.withColumns(normalized_columns).distinct()
    usage_df = (
        package_uses(
            sessions,
            packages.withColumns(normalized_columns).join(
                tracked_names_df, "package_name", "semi"
            ),
        )
        .groupBy("package_name")
        .agg(
            count("*").alias("all_time_uses"),
            F.max("event_time").alias("last_used"),
            count_if(period.contains("event_time")).alias("recent_uses"),
        )
    )
    return (
        tracked_names_df.join(usage_df, "package_name", "left")
        .fillna(0)
        .filter(col("recent_uses") == 0)
        .drop("recent_uses")
    )


def compute_monthly_trend(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Compute each package's monthly users, share of all users and month-over-month change."""
    month = col("month_start")
    users = col("users")
    month_start = utc_month("event_time").alias("month_start")
    # One row per calendar month, so it is safe to broadcast.
    monthly_totals_df = sessions.groupBy(month_start).agg(
        count_distinct("user_id").alias("all_users")
    )
    package_window = Window.partitionBy("package_name").orderBy(month)
    is_consecutive_month = lag(month).over(package_window) == add_months(month, -1)
    previous_month_users = when(
        is_consecutive_month, lag(users).over(package_window)
    ).otherwise(0)
    return (
        package_uses(sessions, packages)
        .groupBy(month_start, "package_name")
        .agg(count_distinct("user_id").alias("users"))
        .join(broadcast(monthly_totals_df), "month_start")
        .select(
            month,
            "package_name",
            users,
            (users / col("all_users")).alias("user_share"),
            (users - previous_month_users).alias("user_change"),
        )
    )


def compute_adoption_curve(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Count new and cumulative users per package and week."""
    cumulative_window = Window.partitionBy("package_name").orderBy("week_start")
    return (
        package_uses(sessions, packages)
        .groupBy("package_name", "user_id")
        .agg(utc_week(F.min("event_time")).alias("week_start"))
        .groupBy("package_name", "week_start")
        .agg(count("*").alias("new_users"))
        .withColumn("total_users", F.sum("new_users").over(cumulative_window))
    )


def build_watch_report(
    tables: UsageTables, watchlist: Collection[str], rules: PackageRules, period: Period
) -> DataFrame:
    """Report the tracking status and change in users of each package in ``watchlist``.

    ``period`` is compared with the immediately preceding period of the same length.
    """
    if not watchlist:
        raise ValueError("no watch list is named or saved")
    previous_period = Period(
        period.start - (period.end - period.start), period.start - ONE_MICROSECOND
    )
    packages = NameSet.of(watchlist).keep(tables.packages(), "package_name")
    is_user = col("is_user")
    was_user = col("was_user")
    user_changes_df = (
        package_uses(tables.sessions(), packages)
        .groupBy("package_name", "user_id")
        .agg(
            F.max(period.contains("event_time")).alias("is_user"),
            F.max(previous_period.contains("event_time")).alias("was_user"),
            F.max("event_time").alias("last_used"),
        )
        .groupBy("package_name")
        .agg(
            count_if(is_user).alias("users"),
            count_if(was_user).alias("previous_users"),
            count_if(is_user & ~was_user).alias("gained_users"),
            count_if(was_user & ~is_user).alias("lost_users"),
            F.max("last_used").alias("last_used"),
        )
    )
    watchlist_df = packages.sparkSession.tvf.explode(lit(sorted(set(watchlist)))).toDF(
        "package_name"
    )
    return (
        rules.allowlist.flag(watchlist_df, "package_name", "is_tracked")
        .withColumn("is_tracked", col("is_tracked") | lit(not rules.allowlist))
        .join(user_changes_df, "package_name", "left")
        .fillna(0)
    )


def compute_top_package_coverage(tables: UsageTables, stdlib: NameSet) -> DataFrame:
    """Count the sessions and users fully covered by each environment's top N packages.

    Returns one row per cutoff N (``packages_kept``), with the package at that rank. Private and
    standard-library packages are assumed to be available. A session or user is covered once N
    reaches the rank of their rarest package, so all cutoffs are running sums over one histogram.
    """
    sessions = tables.sessions()
    usage_df = package_uses(sessions, drop_internal_packages(tables.packages(), stdlib))
    usage_counts_df = usage_df.groupBy("env_name", "package_name").count()
    ranked_df = add_row_numbers(
        usage_counts_df, [desc("count"), "package_name"], "rank", ["env_name"]
    )
    session_max_rank_df = (
        usage_df.join(ranked_df, ["env_name", "package_name"])
        .groupBy("event_hash")
        .max("rank")
    )
    rank_counts_df = materialize(
        sessions.join(
            session_max_rank_df.toDF("event_hash", "rank"), "event_hash", "left"
        )
        .groupBy("env_name", "user_id", coalesce("rank", lit(1)).alias("rank"))
        .agg(count("*").alias("sessions"))
    )
    sessions_by_rank_df = rank_counts_df.groupBy("env_name", "rank").agg(
        F.sum("sessions").alias("sessions")
    )
    user_max_rank_df = rank_counts_df.groupBy("env_name", "user_id").agg(
        F.max("rank").alias("rank")
    )
    users_by_rank_df = user_max_rank_df.groupBy("env_name", "rank").agg(
        count("*").alias("users")
    )
    join_keys = ["env_name", "rank"]
    histogram_df = (
        ranked_df.join(sessions_by_rank_df, join_keys, "left")
        .join(users_by_rank_df, join_keys, "left")
        .fillna(0)
    )
    totals_df = rank_counts_df.groupBy("env_name").agg(
        F.sum("sessions").alias("all_sessions")
    )
    coverage_df = with_running_sums(
        histogram_df, "rank", ["sessions", "users"], "env_name"
    )
    return join_aggregate(coverage_df, totals_df, "env_name", "inner").select(
        "env_name",
        "package_name",
        col("rank").alias("packages_kept"),
        col("sessions").alias("sessions_served"),
        (col("sessions") / col("all_sessions")).alias("session_share"),
        col("users").alias("users_served"),
    )
