"""Environment analytics: daily users, migrations, user overlap, inactivity and anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from envtally.files.scratch import materialize
from envtally.functions.days import utc_day
from envtally.operators.columns import join_aggregate
from envtally.operators.overlap import find_overlapping_pairs
from envtally.operators.sessions import session_days
from envtally.period import Period, start_of_day


def count_daily_users(sessions: DataFrame) -> DataFrame:
    """Count distinct ``users`` per environment and day. Days without users are omitted."""
    return (
        session_days(sessions)
        .groupBy("env_name", "day")
        .agg(count_distinct("user_id").alias("users"))
    )


def find_user_migrations(sessions: DataFrame) -> DataFrame:
    """Count users whose primary environment (most active days) changes month over month."""
    month = col("month_start")
    primary_env = col("to_env")
    user_window = Window.partitionBy("user_id").orderBy(month)
    is_consecutive_month = lag(month).over(user_window) == add_months(month, -1)
    # Count distinct days with a day-of-month bitmask to avoid an extra shuffle.
    day_bit = expr("shiftleft(1L, day(day))")
    return (
        session_days(sessions)
        .groupBy("user_id", trunc("day", "month").alias("month_start"), "env_name")
        .agg(bit_count(bit_or(day_bit)).alias("days"))
        .groupBy("user_id", month)
        .agg(min_by("env_name", struct(-col("days"), "env_name")).alias("to_env"))
        .withColumn(
            "from_env", when(is_consecutive_month, lag(primary_env).over(user_window))
        )
        .filter(col("from_env") != primary_env)
        .groupBy(month, "from_env", primary_env)
        .agg(count("*").alias("users"))
    )


def compute_user_overlap(sessions: DataFrame, min_users: int = 2) -> DataFrame:
    """Return pairs of environments that share at least ``min_users`` users."""
    env_users_df = sessions.select(
        col("user_id").alias("group"), col("env_name").alias("item")
    )
    return find_overlapping_pairs(
        materialize(env_users_df.distinct()), min_users
    ).select(
        col("item_a").alias("env_a"),
        col("item_b").alias("env_b"),
        col("shared").alias("shared_users"),
        "jaccard",
    )


def find_idle_environments(
    sessions: DataFrame, today: date, idle_days: int = 90
) -> DataFrame:
    """Return environments with no recent session and how many users are active elsewhere."""
    recent_period = Period.since(start_of_day(today - timedelta(days=idle_days)))
    active_users_df = (
        sessions.filter(recent_period.contains("event_time"))
        .select("user_id", lit(True).alias("is_active"))
        .distinct()
    )
    env_users_df = sessions.groupBy("env_name", "user_id").agg(
        F.max("event_time").alias("last_use")
    )
    last_day = utc_day("last_use")
    return (
        join_aggregate(env_users_df, active_users_df, "user_id", "left")
        .groupBy("env_name")
        .agg(
            F.max("last_use").alias("last_use"),
            count("*").alias("users"),
            count("is_active").alias("users_active_elsewhere"),
        )
        .filter(~recent_period.contains("last_use"))
        .select(
            "env_name",
            last_day.alias("last_day"),
            datediff(lit(today), last_day).cast("long").alias("idle_days"),
            "users",
            "users_active_elsewhere",
        )
    )


def detect_usage_anomalies(
    sessions: DataFrame, min_gap: int = 3, min_ratio: int = 3
) -> DataFrame:
    """Find days when an environment's user count deviates from its five-week same-weekday median.

    Each daily count is exploded to the five later days whose baseline it contributes to. A day
    with no resulting rows has no users and no baseline, so no date spine is needed.
    """
    baseline_weeks = 5
    day = col("day")
    weeks_back = col("weeks_back")
    first_day, last_day = (
        sessions.agg(utc_day(agg_fn("event_time"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    current_count, *prior_counts = (
        F.max(when(weeks_back == week, col("users")).otherwise(0))
        for week in range(baseline_weeks + 1)
    )
    users = col("active_users")
    baseline = col("baseline")
    high = greatest(users, baseline)
    low = least(users, baseline)
    return (
        count_daily_users(sessions)
        .withColumn("weeks_back", explode(sequence(lit(0), lit(baseline_weeks))))
        .groupBy("env_name", date_add(day, weeks_back * 7).alias("day"))
        .agg(
            current_count.alias("active_users"),
            sort_array(array(*prior_counts))[baseline_weeks // 2].alias("baseline"),
        )
        .filter(day.between(date_add(first_day, baseline_weeks * 7), last_day))
        .filter((high - low >= min_gap) & (high >= low * min_ratio))
        .withColumn("kind", when(users > baseline, "spike").otherwise("drop"))
    )
