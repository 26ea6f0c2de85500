"""Aggregates for live tables. All are exact and independent of arrival order and batching."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, struct, unix_date

from envtally.operators.events import filter_valid_timestamps, with_line_status
from envtally.operators.packages import explode_mentions
from envtally.schemas import SESSION_GRAIN, column_names
from envtally.streaming.live_table import IncrementalAggregate, deduplicate_stream


def _count_aggregate(
    key_schema: str, prepare: Callable[[DataFrame], DataFrame], **conditions: Column
) -> IncrementalAggregate:
    """Build an aggregate that counts the rows matching each named condition, per grouping key."""
    key_columns = column_names(key_schema)
    indicators = [
        condition.cast("long").alias(name) for name, condition in conditions.items()
    ]
    return IncrementalAggregate(
        schema=", ".join([key_schema, *(f"{name} bigint" for name in conditions)]),
        contributions=lambda stream: prepare(stream).select(*key_columns, *indicators),
        combine=lambda df: df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in conditions)
        ),
    )


def _deduplicate_per_env_and_globally(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``columns`` per environment and globally (with a null ``env_name``)."""
    env_scopes = explode(array("env_name", lit(None))).alias("env_name")
    return deduplicate_stream(events.select(*columns, env_scopes))


def daily_active_users() -> IncrementalAggregate:
    """Count distinct users per day and environment from flattened events."""
    return _count_aggregate(
        "day date, env_name string",
        lambda events: deduplicate_stream(
            filter_valid_timestamps(events).select(*SESSION_GRAIN)
        ),
        active_users=lit(True),
    )


def key_package_usage(packages: Sequence[str]) -> IncrementalAggregate:
    """Count distinct users and sessions per day for each of ``packages`` from flattened events."""

    def deduplicate_usage(events: DataFrame) -> DataFrame:
        usage_df = explode_mentions(filter_valid_timestamps(events)).filter(
            col("package_name").isin(list(packages))
        )
        return _deduplicate_per_env_and_globally(
            usage_df, "day", "package_name", "user_id"
        )

    return _count_aggregate(
        "day date, package_name string",
        deduplicate_usage,
        unique_users=col("env_name").isNull(),
        sessions=col("env_name").isNotNull(),
    )


def line_quality() -> IncrementalAggregate:
    """Count blank, malformed, invalid-timestamp and accepted lines per log file."""
    status = col("status")
    return _count_aggregate(
        "source_file string",
        with_line_status,
        blank_lines=status == "blank",
        bad_lines=status == "bad_line",
        bad_timestamps=status.isin("no_timestamp", "bad_timestamp"),
        accepted_lines=status == "accepted",
    )


def user_activity() -> IncrementalAggregate:
    """Summarize each user's activity from flattened events.

    Tracks the first and last active day, active day and session counts, and latest environment.
    """

    def compute_contributions(events: DataFrame) -> DataFrame:
        return _deduplicate_per_env_and_globally(
            filter_valid_timestamps(events), "user_id", "day"
        ).select(
            "user_id",
            col("day").alias("first_day"),
            col("day").alias("last_day"),
            col("env_name").isNull().cast("long").alias("active_days"),
            col("env_name").isNotNull().cast("long").alias("sessions"),
            col("env_name").alias("last_env"),
        )

    def combine(df: DataFrame) -> DataFrame:
        latest_first = struct(
            -unix_date("last_day"), col("last_env").isNull(), "last_env"
        )
        return df.groupBy("user_id").agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("active_days").alias("active_days"),
            F.sum("sessions").alias("sessions"),
            min_by("last_env", latest_first).alias("last_env"),
        )

    schema = (
        "user_id string, first_day date, last_day date, "
        "active_days bigint, sessions bigint, last_env string"
    )
    return IncrementalAggregate(schema, compute_contributions, combine)
