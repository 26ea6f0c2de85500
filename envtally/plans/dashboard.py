"""Plans for the dashboard panels over the last 30 days."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from envtally.analytics.packages import build_watch_report
from envtally.jobs.dashboard import (
    load_and_publish,
    publish_dashboard,
    save_watch_list,
    watch_list,
)
from envtally.plans.rehearsal import create_store_from_snapshot, create_scratch_folder
from envtally.plans.site import KEY_PACKAGES, LAST_30_DAYS, MAIN_ENVIRONMENT, WHOLE_SITE
from envtally.reports import panels
from envtally.sources.snapshot import Snapshot

# Primary metric column of each panel.
_HEADLINE_METRICS = {
    "active_users_series": "active_users",
    "sessions_series": "sessions",
    "top_users": "sessions",
    "unique_users_by_env": "unique_users",
    "all_packages_by_env": "package_uses",
    "key_package_series": "unique_users",
    "key_package_totals": "total_sessions",
    "total_users": "total_users",
}


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all panels for the main environment and return each row's headline metric."""
    output_dir = create_scratch_folder(spark, "dashboard")
    return _collect_headline_metrics(
        publish_dashboard(spark, Snapshot(spark, folder), MAIN_ENVIRONMENT, output_dir)
    )


def logs_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all logs into the store, publish site-wide panels and return their headline metrics."""
    snapshot = Snapshot(spark, folder)
    output_dir = create_scratch_folder(spark, "dashboard")
    store_root = create_store_from_snapshot(snapshot).root.uri
    allowlist_path = snapshot.path("allowlist_lines")
    published_panels = load_and_publish(
        spark,
        folder,
        store_root,
        output_dir,
        allowlist_path,
        selection=WHOLE_SITE,
        stdlib=snapshot.stdlib(),
    )
    return _collect_headline_metrics(published_panels)


def standing_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Save the watch list and report each package's tracking status and user growth."""
    snapshot = Snapshot(spark, folder)
    store = create_store_from_snapshot(snapshot)
    save_watch_list(store, KEY_PACKAGES)
    return build_watch_report(store, watch_list(store), snapshot.rules(), LAST_30_DAYS)


def _collect_headline_metrics(published_panels: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        published_panels[panel].withColumns(
            {"panel": lit(panel), "measure": col(metric)}
        )
        for panel, metric in _HEADLINE_METRICS.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    item = coalesce("user_id", "package_name").alias("item")
    return combined_df.select("panel", "time", "env_name", item, "measure")


def active_users_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active users per environment."""
    return panels.active_users_series(Snapshot(spark, folder), WHOLE_SITE)


def sessions_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions per day in the main environment."""
    return panels.sessions_series(Snapshot(spark, folder), MAIN_ENVIRONMENT)


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 users by sessions, with their distinct package count and last-seen time."""
    return panels.top_users(Snapshot(spark, folder), WHOLE_SITE)


def unique_users_by_env(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users per environment."""
    return panels.unique_users_by_env(Snapshot(spark, folder), WHOLE_SITE)


def all_packages_by_env(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main environment's all-time package ranking, excluding private names."""
    return panels.all_packages_by_env(Snapshot(spark, folder), MAIN_ENVIRONMENT)


def key_package_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily users of each watched package."""
    return panels.key_package_series(Snapshot(spark, folder), WHOLE_SITE)


def key_package_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count users and sessions per watched package and environment."""
    return panels.key_package_totals(Snapshot(spark, folder), WHOLE_SITE)


def total_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users across all environments."""
    return panels.total_users(Snapshot(spark, folder), WHOLE_SITE)


def list_environments(spark: SparkSession, folder: str) -> DataFrame:
    """List the options for the environment selector."""
    return panels.list_environments(Snapshot(spark, folder))


def user_package_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct packages imported by each user of the main environment."""
    return panels.user_package_counts(Snapshot(spark, folder), MAIN_ENVIRONMENT)
