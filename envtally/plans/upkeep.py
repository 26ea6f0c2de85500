"""Plans that run setup and maintenance jobs on a copy of the snapshot's store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from envtally.functions.days import utc_month
from envtally.jobs import maintenance
from envtally.jobs.store_setup import count_relation_rows, set_up_store
from envtally.jobs.summary import DailySummary
from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules, extract_import_names
from envtally.plans import site
from envtally.plans.rehearsal import (
    create_store_from_snapshot,
    create_empty_store,
    create_scratch_folder,
)
from envtally.reports.contents import (
    SESSION_REPORT_COLUMNS,
    row_counts,
    with_package_row_count,
)
from envtally.sources.snapshot import Snapshot


def create_store_and_views(spark: SparkSession, folder: str) -> DataFrame:
    """Set up and populate a store, rerun the setup and count the rows in each table and view."""
    snapshot = Snapshot(spark, folder)
    store_root = create_scratch_folder(spark, "store")
    set_up_store(spark, store_root).restore(
        snapshot.sessions(), snapshot.packages(), snapshot.table("ingest_runs")
    )
    return count_relation_rows(set_up_store(spark, store_root))


def cleanup_untracked_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Delete untracked packages and return each name's verdict and row counts before and after."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark).restore(packages=snapshot.packages())
    rules = snapshot.rules()
    counts_before = (
        store.packages().groupBy("package_name").agg(count("*").alias("rows_before"))
    )
    maintenance.clean_packages(store, rules)
    counts_after = (
        store.packages().groupBy("package_name").agg(count("*").alias("rows_after"))
    )
    return rules.with_verdict(
        counts_before.join(counts_after, "package_name", "left")
    ).select(
        "package_name",
        "verdict",
        "rows_before",
        zeroifnull("rows_after").alias("rows_after"),
    )


def cleanup_internal_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Delete private and standard-library package rows and return the packages table."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark).restore(packages=snapshot.packages())
    maintenance.clean_packages(store, PackageRules(snapshot.stdlib()))
    return store.packages()


def delete_sessions_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete the sessions of the service account and the retired collector.

    Return the kept and deleted row counts per environment.
    """
    store = create_store_from_snapshot(Snapshot(spark, folder))
    counts_before = row_counts(store, "env_name")
    maintenance.delete_sessions(
        store,
        (col("user_id") == site.SERVICE_ACCOUNT)
        | col("source_file").startswith(site.RETIRED_COLLECTOR),
    )
    counts_after = row_counts(store, "env_name").toDF(
        "env_name", "sessions_kept", "packages_kept"
    )
    return (
        counts_before.join(counts_after, "env_name", "left")
        .fillna(0)
        .select(
            "env_name",
            "sessions_kept",
            (col("sessions") - col("sessions_kept")).alias("sessions_deleted"),
            "packages_kept",
            (col("package_rows") - col("packages_kept")).alias("packages_deleted"),
        )
    )


def archive_old_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive old sessions and return monthly row counts for the live and archive stores."""
    live_store = create_store_from_snapshot(Snapshot(spark, folder))
    archive_store = create_empty_store(spark)
    maintenance.archive_sessions(live_store, archive_store, site.ARCHIVE_BEFORE)
    month = utc_month("event_time").alias("month_start")
    return row_counts(live_store, lit("live").alias("place"), month).unionByName(
        row_counts(archive_store, lit("archive").alias("place"), month)
    )


def backfill_widened_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill declared but untracked packages from events and count the rows added per package."""
    snapshot = Snapshot(spark, folder)
    stdlib = snapshot.stdlib()
    declared = extract_import_names(snapshot.table("env_spec_lines"), stdlib)
    tracked = extract_import_names(snapshot.table("allowlist_lines"), stdlib)
    newly_tracked = NameSet.from_column(
        declared.join(tracked, "package_name", "anti"), "package_name"
    )
    return maintenance.backfill_packages(
        snapshot.events(), create_store_from_snapshot(snapshot), newly_tracked
    )


def collapse_process_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate per-process rows to daily sessions and return each session with its merge stats."""
    store = create_empty_store(spark)
    merge_stats = maintenance.collapse_sessions(Snapshot(spark, folder), store)
    sessions = (
        store.sessions()
        .select(*SESSION_REPORT_COLUMNS, "inserted_at")
        .join(merge_stats, "event_hash")
    )
    return with_package_row_count(sessions, store.packages())


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily summary and compare each row with the previous revision."""
    snapshot = Snapshot(spark, folder)
    summary = DailySummary(spark, create_scratch_folder(spark, "summary"))
    summary.refresh(snapshot, loaded_before=site.LAST_SUMMARY_REFRESH_AT)
    previous_revision = summary.revision
    summary.refresh(snapshot)
    return summary.compared_with(previous_revision)
