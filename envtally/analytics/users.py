"""User activity, retention and churn.

Sessions are first deduplicated to one row per user and day or month. This bounds each window
partition by the number of days or months, even for high-volume service accounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    months_between,
    nullif,
    sequence,
    struct,
    unix_date,
    when,
)

from envtally.files.scratch import materialize
from envtally.functions.days import utc_day, utc_month
from envtally.functions.paths import get_path_segment_from_end
from envtally.operators.components import connected_components


def count_rolling_active_users(
    sessions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact distinct user counts for each day over each trailing window in ``window_days``.

    A user is counted only via their latest active day, which covers the days until their next one.
    This turns distinct counts into sums, so only the totals per day and gap need to be exploded.
    """
    day = col("day")
    max_window_days = max(window_days)
    gap = datediff(lead(day).over(Window.partitionBy("user_id").orderBy(day)), day)
    age = col("age")
    rolling_counts_df = (
        sessions.select("user_id", utc_day("event_time").alias("day"))
        .distinct()
        .select(day, least(gap, lit(max_window_days)).alias("gap"))
        .groupBy(day, "gap")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add(day, age).alias("day"))
        .agg(
            *(
                F.sum(when(age < n, col("users"))).alias(f"users_{n}d")
                for n in window_days
            )
        )
    )
    first_day, last_day = (
        unix_date(utc_day(agg_fn("event_time"))) for agg_fn in (F.min, F.max)
    )
    date_spine_df = (
        sessions.agg(sequence(first_day, last_day).alias("days"))
        .select(explode("days").alias("day"))
        .select(date_from_unix_date(day).alias("day"))
    )
    return date_spine_df.join(rolling_counts_df, "day", "left").fillna(0)


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by their first active month."""
    months_since = col("months_since")
    active_users = col("active_users")
    cohort_size = first(active_users).over(
        Window.partitionBy("cohort_month").orderBy(months_since)
    )
    return (
        sessions.select("user_id", utc_month("event_time").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("long").alias("months_since"),
        )
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_month",
            months_since,
            cohort_size.alias("cohort_users"),
            active_users,
            (active_users / cohort_size).alias("retention"),
        )
    )


def compute_monthly_lifecycle(sessions: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users per environment and month."""
    month = col("month")
    next_month = add_months("month", 1)
    user_window = Window.partitionBy("env_name", "user_id").orderBy(month)
    active_status = (
        when(col("before").isNull(), "new")
        .when(add_months("before", 1) == month, "retained")
        .otherwise("returning")
    )
    lapsed_status = when(~next_month.eqNullSafe(col("after")), "lapsed")
    transitions = array(
        struct(month.alias("month_start"), active_status.alias("kind")),
        struct(next_month.alias("month_start"), lapsed_status.alias("kind")),
    )
    latest_month = sessions.agg(utc_month(F.max("event_time"))).scalar()
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        sessions.select("env_name", "user_id", utc_month("event_time").alias("month"))
        .distinct()
        .withColumns(
            {
                "before": lag(month).over(user_window),
                "after": lead(month).over(user_window),
            }
        )
        .select("env_name", inline(transitions))
        .filter(col("kind").isNotNull() & (col("month_start") <= latest_month))
        .groupBy("env_name", "month_start")
        .agg(
            *(
                count_if(col("kind") == status).alias(f"{status}_users")
                for status in statuses
            )
        )
    )


def find_linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts into connected components, linked when one writes logs to another's folder."""
    folder = nullif(get_path_segment_from_end(col("source_file"), 2), lit(""))
    edges_df = materialize(events.select("user_id", folder.alias("folder")).distinct())
    accounts_df = (
        edges_df.select(explode(array("user_id", "folder"))).dropna().distinct()
    )
    return connected_components(accounts_df, edges_df).toDF(
        "account", "group_name", "group_size"
    )
