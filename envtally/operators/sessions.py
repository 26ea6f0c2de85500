"""Aggregate events into sessions: one per UTC day, environment and user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct

from envtally.functions.days import utc_midnight, utc_day
from envtally.functions.keys import build_session_key
from envtally.functions.paths import path_sort_key
from envtally.operators.events import is_loadable, with_utc_day
from envtally.schemas import SESSION_GRAIN


def session_columns() -> list[Column]:
    """Return a daily session's stored columns: its key, midnight timestamp and null process fields."""
    return [
        build_session_key(col("day")).alias("event_hash"),
        utc_midnight("day").alias("event_time"),
        col("env_name"),
        col("user_id"),
        lit(None).cast("bigint").alias("pid"),
        lit(None).cast("string").alias("sys_executable"),
        lit(None).cast("string").alias("sys_prefix"),
        col("source_file"),
        lit(None).cast("bigint").alias("source_line"),
    ]


def deduplicate_sessions(df: DataFrame, order_by: Column) -> DataFrame:
    """Keep one session per day, environment and user, with the first source file by ``order_by``."""
    return (
        df.groupBy(*SESSION_GRAIN)
        .agg(min_by("source_file", struct(order_by)).alias("source_file"))
        .select(*session_columns())
    )


def sessionize(events_df: DataFrame) -> DataFrame:
    """Build sessions from flat events, attributing each to its first source file in load order."""
    loadable_df = with_utc_day(events_df).filter(is_loadable())
    # Picking the first file requires a sort, so deduplicate first to reduce its input.
    session_files_df = loadable_df.select(*SESSION_GRAIN, "source_file").distinct()
    return deduplicate_sessions(session_files_df, path_sort_key(col("source_file")))


def session_days(sessions_df: DataFrame) -> DataFrame:
    """Select each stored row's day, environment and user. Per-process rows yield duplicates."""
    return sessions_df.select(utc_day("event_time").alias("day"), "env_name", "user_id")


def package_uses(sessions_df: DataFrame, packages_df: DataFrame) -> DataFrame:
    """Join each package row to the time, environment and user of its session."""
    return sessions_df.select("event_hash", "event_time", "env_name", "user_id").join(
        packages_df.select("event_hash", "package_name"), "event_hash"
    )
