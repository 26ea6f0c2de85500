"""Store maintenance jobs: cleanup, deletion, archival, compaction and migration."""

from collections.abc import Collection
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, struct, trunc

from envtally.counters import log_counters
from envtally.files.scratch import materialize
from envtally.functions.days import utc_day
from envtally.functions.keys import build_session_key
from envtally.jobs.load import (
    LoadCounts,
    RunSummary,
    write_audit_record,
    delete_unwanted_packages,
)
from envtally.operators.events import filter_valid_timestamps
from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules, explode_mentions
from envtally.operators.sessions import session_columns
from envtally.period import Period, utc_now
from envtally.schemas import PACKAGE_KEY, SESSION_GRAIN
from envtally.sources.store import TARGET_FILE_BYTES, Store
from envtally.sources.usage_tables import UsageTables


def clean_packages(store: Store, rules: PackageRules) -> RunSummary:
    """Delete private, standard-library and, given an allowlist, untracked package rows.

    Sessions are preserved. The run is audited as a load with no input.
    """
    with store.writing():
        started_at = utc_now()
        deleted_count = delete_unwanted_packages(store, rules)
        period = Period(started_at, utc_now())
        tracked_count = rules.allowlist.count()
        return write_audit_record(
            store,
            RunSummary("cleanup", period, LoadCounts(), tracked_count, deleted_count),
        )


def delete_sessions(store: Store, condition: Column | str) -> int:
    """Delete sessions matching ``condition`` and their packages. Return the session count."""
    deleted_count = store.delete_sessions(
        expr(condition) if isinstance(condition, str) else condition
    )
    log_counters("delete_sessions", sessions_deleted=deleted_count)
    return deleted_count


def archive_sessions(live: Store, archive: Store, cutoff: datetime) -> int:
    """Archive sessions older than ``cutoff`` and their packages. Return the session count.

    The archive is a regular store, so it is partitioned by month and supports every report. The
    copy skips existing rows and completes before anything is deleted, so an interrupted run is
    safe to retry.
    """
    period = Period.before(cutoff)
    with live.writing():
        _copy_missing_rows(live, archive, [period])
        moved_count = live.delete_sessions(period.contains("event_time"), period)
    log_counters("archive_sessions", sessions_moved=moved_count)
    return moved_count


def restore_months(archive: Store, live: Store, months: Collection[date]) -> None:
    """Restore archived months to the live store. Any date in a month identifies that month.

    Existing live rows and the archive are left unchanged. The restore is idempotent, and a rerun
    completes an interrupted one.
    """
    if months:
        _copy_missing_rows(archive, live, {Period.month_of(day) for day in months})
    log_counters("restore_months", months=sorted({f"{day:%Y-%m}" for day in months}))


def _copy_missing_rows(
    source: Store, target: Store, periods: Collection[Period]
) -> None:
    """Copy sessions, then packages, missing from ``target``. Periods must not share a month."""
    if source.root.uri == target.root.uri:
        raise ValueError("a store cannot be its own archive")
    sessions = reduce(DataFrame.unionByName, map(source.sessions, periods))
    packages = (
        source.packages(period).join(source.sessions(period), "event_hash", "left_semi")
        for period in periods
    )
    with target.writing():
        target.add_sessions(sessions)
        target.add_packages(reduce(DataFrame.unionByName, packages))


def compact_store(
    store: Store, file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, dict[str, int]]:
    """Compact small files without changing data. Return per-table file counts before and after."""
    with store.writing():
        files_before = store.file_counts()
        store.compact(file_bytes)
        counts = {"files_before": files_before, "files_after": store.file_counts()}
    log_counters("compact_store", **counts)
    return counts


def backfill_packages(
    events: DataFrame, store: Store, newly_tracked: NameSet
) -> DataFrame:
    """Replay events to backfill ``newly_tracked`` packages for existing sessions only.

    Return the number of rows added per package and the first and last day they cover.
    """
    candidates = materialize(
        newly_tracked.keep(
            explode_mentions(filter_valid_timestamps(events)), "package_name"
        )
        .select(*SESSION_GRAIN, "package_name")
        .distinct()
        .select(
            build_session_key(col("day")).alias("event_hash"), "package_name", "day"
        )
    )
    months = candidates.agg(collect_set(trunc("day", "month"))).first()[0]
    loaded_at = lit(utc_now())
    store.add_packages(
        candidates.select(*PACKAGE_KEY, loaded_at.alias("inserted_at")), months
    )
    inserted = store.packages().filter(col("inserted_at") == loaded_at)
    return (
        candidates.join(inserted, PACKAGE_KEY, "left_semi")
        .groupBy("package_name")
        .agg(
            count("*").alias("rows_added"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def collapse_sessions(source: UsageTables, target: Store) -> DataFrame:
    """Migrate ``source`` to an empty ``target``, with one session per day, environment and user.

    Each session takes its source file and load time from the earliest inserted row. Return each
    new key with its ``rows_merged`` count.
    """
    if not target.sessions().isEmpty():
        raise ValueError(f"the store at {target.root.display_path} is not empty")
    sessions_with_day = source.sessions().withColumn("day", utc_day("event_time"))
    earliest = F.min(struct("inserted_at", "event_hash", "source_file"))
    merged = materialize(
        sessions_with_day.groupBy(*SESSION_GRAIN)
        .agg(
            earliest["inserted_at"].alias("inserted_at"),
            earliest["source_file"].alias("source_file"),
            count("*").alias("rows_merged"),
        )
        .select(*session_columns(), "inserted_at", "rows_merged")
    )
    key_mapping = sessions_with_day.select(
        "event_hash", build_session_key(col("day")).alias("new_hash")
    )
    packages = (
        source.packages()
        .join(key_mapping, "event_hash")
        .groupBy(col("new_hash").alias("event_hash"), "package_name")
        .agg(F.min("inserted_at").alias("inserted_at"))
    )
    target.restore(merged, packages)
    return merged.select("event_hash", "rows_merged")
