"""Plans for report views and manual sanity checks over the snapshot's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from envtally.operators.sessions import package_uses
from envtally.reports.contents import session_rows
from envtally.reports.views import package_ranking, view
from envtally.sources.snapshot import Snapshot


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and active users per environment and day for the dashboard's time series."""
    return view("daily_usage", Snapshot(spark, folder).sessions())


def usage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and distinct users per environment and date."""
    return view("usage_daily", Snapshot(spark, folder).sessions())


def usage_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and distinct users per environment and week (starting on Monday)."""
    return view("usage_weekly", Snapshot(spark, folder).sessions())


def usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and distinct users per environment and calendar month."""
    return view("usage_monthly", Snapshot(spark, folder).sessions())


def usage_daily_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and distinct users per date across all environments."""
    return view("usage_daily_total", Snapshot(spark, folder).sessions())


def usage_weekly_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and distinct users per week across all environments."""
    return view("usage_weekly_total", Snapshot(spark, folder).sessions())


def usage_monthly_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions and distinct users per month across all environments."""
    return view("usage_monthly_total", Snapshot(spark, folder).sessions())


def package_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count uses and users per package, environment and day."""
    snapshot = Snapshot(spark, folder)
    return view("package_daily_usage", snapshot.sessions(), snapshot.packages())


def package_usage_by_env(spark: SparkSession, folder: str) -> DataFrame:
    """Count all-time uses per package and environment."""
    snapshot = Snapshot(spark, folder)
    return view("package_usage_by_env", snapshot.sessions(), snapshot.packages())


def package_ranking_by_env(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each environment's packages by all-time usage, breaking ties by name."""
    snapshot = Snapshot(spark, folder)
    return package_ranking(snapshot.sessions(), snapshot.packages())


def session_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored package row to its session's time, environment and user."""
    snapshot = Snapshot(spark, folder)
    return package_uses(snapshot.sessions(), snapshot.packages())


def session_count_by_env(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored session rows per environment."""
    return session_rows(Snapshot(spark, folder).sessions(), "env_name")


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all stored session rows, as a quick check that a load wrote data."""
    return session_rows(Snapshot(spark, folder).sessions())
