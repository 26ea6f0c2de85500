"""Dashboard panel queries, each a function of the usage tables and the selected filters."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from envtally.functions.days import utc_midnight, utc_day
from envtally.operators.sessions import package_uses
from envtally.period import Period
from envtally.reports.views import package_ranking, view
from envtally.sources.usage_tables import UsageTables

ALL_ENVIRONMENTS = "__all"


@dataclass(frozen=True)
class Selection:
    """Dashboard filters: a time range, one environment or ``__all``, and the key packages."""

    period: Period = field(default_factory=Period.last_days)
    environment: str = ALL_ENVIRONMENTS
    key_packages: Sequence[str] = ()

    def in_environment(self, df: DataFrame) -> DataFrame:
        if self.environment == ALL_ENVIRONMENTS:
            return df
        return df.filter(col("env_name") == self.environment)

    def sessions(self, tables: UsageTables) -> DataFrame:
        return self.in_environment(tables.sessions(self.period))


def _daily_series(tables: UsageTables, selection: Selection, metric: str) -> DataFrame:
    """Return one point per day whose midnight is in range, aggregated over the full day."""
    sessions = replace(selection, period=selection.period.whole_days()).sessions(tables)
    return (
        view("daily_usage", sessions)
        .select(col("day").alias("time"), "env_name", metric)
        .orderBy("time", "env_name")
    )


def active_users_series(tables: UsageTables, selection: Selection) -> DataFrame:
    """Count distinct users per day and environment."""
    return _daily_series(tables, selection, "active_users")


def sessions_series(tables: UsageTables, selection: Selection) -> DataFrame:
    """Count sessions per day and environment."""
    return _daily_series(tables, selection, "sessions")


def _count_unique_packages(
    sessions: DataFrame, packages: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        sessions.join(
            packages.select("event_hash", "package_name"), "event_hash", "left"
        )
        .groupBy(*group_cols)
        .agg(count_distinct("package_name").alias("unique_packages"))
    )


def user_package_counts(tables: UsageTables, selection: Selection) -> DataFrame:
    """Count the distinct packages each user imported; 0 for users who imported none."""
    packages = tables.packages(selection.period)
    return _count_unique_packages(selection.sessions(tables), packages, "user_id")


def top_users(tables: UsageTables, selection: Selection, limit: int = 30) -> DataFrame:
    """Return the users with the most session rows. Packages are joined for those users only."""
    sessions = selection.sessions(tables)
    sort_cols = [desc("sessions"), "user_id"]
    top_n = (
        sessions.groupBy("user_id")
        .agg(count("*").alias("sessions"), F.max("event_time").alias("last_seen"))
        .orderBy(*sort_cols)
        .limit(limit)
    )
    top_n_sessions = sessions.select("user_id", "event_hash").join(top_n, "user_id")
    return (
        _count_unique_packages(
            top_n_sessions, tables.packages(selection.period), *top_n.columns
        )
        .select("user_id", "sessions", "unique_packages", "last_seen")
        .orderBy(*sort_cols)
        .limit(limit)
    )


def unique_users_by_env(tables: UsageTables, selection: Selection) -> DataFrame:
    """Count distinct users per environment, sorted by descending count."""
    return (
        selection.sessions(tables)
        .groupBy("env_name")
        .agg(count_distinct("user_id").alias("unique_users"))
        .orderBy(desc("unique_users"), "env_name")
    )


def all_packages_by_env(tables: UsageTables, selection: Selection) -> DataFrame:
    """Return the all-time package ranking per environment.

    Private names are filtered out after ranking, so the ranks may have gaps.
    """
    sessions = selection.in_environment(tables.sessions())
    return (
        package_ranking(sessions, tables.packages())
        .filter(~col("package_name").startswith("_"))
        .orderBy("env_name", "package_rank")
    )


def _key_package_uses(tables: UsageTables, selection: Selection) -> DataFrame:
    is_key_package = col("package_name").isin(list(selection.key_packages))
    key_packages = tables.packages(selection.period).filter(is_key_package)
    return package_uses(selection.sessions(tables), key_packages)


def key_package_series(tables: UsageTables, selection: Selection) -> DataFrame:
    """Count daily users of each key package. A user active in several environments counts once."""
    return (
        _key_package_uses(tables, selection)
        .groupBy(utc_midnight(utc_day("event_time")).alias("time"), "package_name")
        .agg(count_distinct("user_id").alias("unique_users"))
        .orderBy("time", "package_name")
    )


def key_package_totals(tables: UsageTables, selection: Selection) -> DataFrame:
    """Count distinct users and session rows per environment and key package."""
    return (
        _key_package_uses(tables, selection)
        .groupBy("env_name", "package_name")
        .agg(
            count_distinct("user_id").alias("unique_users"),
            count("*").alias("total_sessions"),
        )
        .orderBy(desc("total_sessions"), "env_name", "package_name")
    )


def total_users(tables: UsageTables, selection: Selection) -> DataFrame:
    """Count distinct users across all environments, ignoring the environment filter."""
    return tables.sessions(selection.period).agg(
        count_distinct("user_id").alias("total_users")
    )


def list_environments(tables: UsageTables) -> DataFrame:
    """Return every environment that has ever had a session, sorted by name."""
    return tables.sessions().select("env_name").distinct().orderBy("env_name")


PANELS = (
    active_users_series,
    sessions_series,
    top_users,
    unique_users_by_env,
    all_packages_by_env,
    key_package_series,
    key_package_totals,
    total_users,
)
