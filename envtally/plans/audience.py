"""Queries on user activity and environment usage over time."""

from pyspark.sql import DataFrame, SparkSession

from envtally.analytics import environments, users
from envtally.plans import site
from envtally.sources.snapshot import Snapshot


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, 7-day and 30-day active users for every day."""
    return users.count_rolling_active_users(Snapshot(spark, folder).sessions())


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort of new users that is active in later months."""
    return users.compute_cohort_retention(Snapshot(spark, folder).sessions())


def user_lifecycle_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per environment and month."""
    return users.compute_monthly_lifecycle(Snapshot(spark, folder).sessions())


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts linked by their log folders, which are aliases that inflate user counts."""
    return users.find_linked_accounts(Snapshot(spark, folder).events())


def environment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who switch their primary environment, to track adoption of new releases."""
    return environments.find_user_migrations(Snapshot(spark, folder).sessions())


def environment_user_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find environments with overlapping users, as candidates for merging."""
    return environments.compute_user_overlap(Snapshot(spark, folder).sessions())


def idle_environments(spark: SparkSession, folder: str) -> DataFrame:
    """Find environments unused for 90 days, as candidates for retirement."""
    return environments.find_idle_environments(
        Snapshot(spark, folder).sessions(), site.TODAY
    )


def daily_usage_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days with unusually high or low user counts, e.g. from courses or logging outages."""
    return environments.detect_usage_anomalies(Snapshot(spark, folder).sessions())
