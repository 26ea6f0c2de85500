"""Reports on table contents and the changes made by a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sort_array,
)

from envtally.functions.days import utc_day
from envtally.operators.sessions import package_uses
from envtally.period import Period
from envtally.sources.usage_tables import UsageTables

SESSION_REPORT_COLUMNS = [
    "event_hash",
    "event_time",
    "env_name",
    "user_id",
    "source_file",
]


def _joined_package_names() -> Column:
    return array_join(sort_array(collect_list("package_name")), ",")


def session_rows(sessions: DataFrame, *keys: str) -> DataFrame:
    """Count stored session rows, optionally grouped by ``keys``."""
    return sessions.groupBy(*keys).agg(count("*").alias("session_rows"))


def with_package_row_count(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Add a ``package_rows`` column with each session's package row count."""
    package_counts = packages.groupBy("event_hash").agg(
        count("*").alias("package_rows")
    )
    return sessions.join(package_counts, "event_hash", "left").fillna(
        {"package_rows": 0}
    )


def row_counts(tables: UsageTables, *keys: Column | str) -> DataFrame:
    """Count ``sessions`` and ``package_rows`` grouped by ``keys``, which use session columns."""
    return (
        with_package_row_count(tables.sessions(), tables.packages())
        .groupBy(*keys)
        .agg(count("*").alias("sessions"), F.sum("package_rows").alias("package_rows"))
    )


def sessions_with_packages(tables: UsageTables) -> DataFrame:
    """Return each session with its ``packages`` as a sorted, comma-separated string."""
    package_names = (
        tables.packages()
        .groupBy("event_hash")
        .agg(_joined_package_names().alias("packages"))
    )
    sessions = tables.sessions().select(*SESSION_REPORT_COLUMNS)
    return sessions.join(package_names, "event_hash", "left").fillna({"packages": ""})


def flag_new_rows(df: DataFrame, run_period: Period) -> DataFrame:
    """Replace ``inserted_at`` with an ``is_new`` flag for rows inserted during ``run_period``."""
    return df.withColumn("is_new", run_period.contains("inserted_at")).drop(
        "inserted_at"
    )


def package_growth(tables: UsageTables, run_period: Period) -> DataFrame:
    """Count each session's existing package rows and those inserted during ``run_period``."""
    package_counts = (
        flag_new_rows(tables.packages(), run_period)
        .groupBy("event_hash")
        .agg(
            count_if(~col("is_new")).alias("packages_before"),
            count_if("is_new").alias("packages_added"),
        )
    )
    return (
        flag_new_rows(tables.sessions(), run_period)
        .select(*SESSION_REPORT_COLUMNS, "is_new")
        .join(package_counts, "event_hash", "left")
        .fillna({"packages_before": 0, "packages_added": 0})
    )


def daily_growth(tables: UsageTables, run_period: Period) -> DataFrame:
    """Count total rows and rows inserted during ``run_period``, per day and environment."""
    return (
        package_growth(tables, run_period)
        .groupBy(utc_day("event_time").alias("day"), "env_name")
        .agg(
            count("*").alias("sessions"),
            F.sum(col("packages_before") + col("packages_added")).alias("package_rows"),
            count_if("is_new").alias("sessions_added"),
            F.sum("packages_added").alias("packages_added"),
        )
    )


def changed_sessions(tables: UsageTables, run_period: Period) -> DataFrame:
    """Return sessions that were inserted or received new packages during ``run_period``.

    Each row includes the count and names of the added packages.
    """
    added_packages = (
        tables.packages()
        .filter(run_period.contains("inserted_at"))
        .groupBy("event_hash")
        .agg(
            count("*").alias("rows_added"), _joined_package_names().alias("names_added")
        )
    )
    return (
        flag_new_rows(tables.sessions(), run_period)
        .select(*SESSION_REPORT_COLUMNS, "is_new")
        .join(added_packages, "event_hash", "left")
        .filter(col("is_new") | col("rows_added").isNotNull())
        .fillna({"rows_added": 0, "names_added": ""})
    )


def environment_overview(tables: UsageTables, period: Period) -> DataFrame:
    """Summarize session rows, distinct users and packages, and last-seen time per environment.

    Only sessions within ``period`` are included.
    """
    sessions = tables.sessions(period)
    activity = sessions.groupBy("env_name").agg(
        count("*").alias("sessions"),
        count_distinct("user_id").alias("unique_users"),
        F.max("event_time").alias("last_seen"),
    )
    package_counts = (
        package_uses(sessions, tables.packages(period))
        .groupBy("env_name")
        .agg(count_distinct("package_name").alias("unique_packages"))
    )
    return (
        activity.join(package_counts, "env_name", "left")
        .fillna({"unique_packages": 0})
        .select("env_name", "sessions", "unique_users", "unique_packages", "last_seen")
    )
