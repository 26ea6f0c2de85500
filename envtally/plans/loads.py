"""Plans that load data into an empty store or a copy of the snapshot's store."""

from concurrent.futures import ThreadPoolExecutor
from math import inf

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from envtally.jobs.dump import dump_logs
from envtally.jobs.ingest import (
    ingest_changed_logs,
    ingest_log_folder,
    ingest_logs,
    save_watermark,
)
from envtally.jobs.load import load_events
from envtally.jobs.staged import merge_staged_packages, merge_staged_sessions
from envtally.jobs.upload import audit_dump_files, upload_dump_files, upload_dump_lines
from envtally.operators.packages import PackageRules
from envtally.operators.sessions import package_uses
from envtally.period import Period, utc_now
from envtally.plans import site
from envtally.plans.rehearsal import (
    create_store_from_snapshot,
    create_empty_store,
    create_scratch_folder,
)
from envtally.reports.contents import (
    changed_sessions,
    daily_growth,
    flag_new_rows,
    package_growth,
    sessions_with_packages,
)
from envtally.sources.dumps import read_dump_lines
from envtally.sources.snapshot import Snapshot
from envtally.sources.store import Store


def ingest_log_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Load all logs into a new store and return its sessions with their tracked packages."""
    snapshot = Snapshot(spark, folder)
    store_root = create_scratch_folder(spark, "store")
    allowlist_path = snapshot.path("allowlist_lines")
    ingest_log_folder(
        spark, folder, store_root, allowlist_path, stdlib=snapshot.stdlib()
    )
    return sessions_with_packages(Store(spark, store_root))


def ingest_first_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run a trial load of only the first ``site.TRIAL_FILES`` log files."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark)
    ingest_logs(snapshot.logs().first(site.TRIAL_FILES), store, snapshot.rules())
    return sessions_with_packages(store)


def reingest_log_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Reingest all logs into a populated store and count existing and new packages per session."""
    snapshot = Snapshot(spark, folder)
    store = create_store_from_snapshot(snapshot)
    run = ingest_logs(snapshot.logs(), store, snapshot.rules())
    return package_growth(store, run.period)


def ingest_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest logs modified since the watermark and return the new or updated sessions."""
    snapshot = Snapshot(spark, folder)
    store = create_store_from_snapshot(snapshot)
    logs = snapshot.logs()
    save_watermark(store, logs.root, site.LAST_LOG_SCAN_AT)
    run = ingest_changed_logs(logs, store, snapshot.rules())
    changes = changed_sessions(store, run.period)
    return changes.drop("names_added").withColumnRenamed("rows_added", "packages_added")


def upload_event_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Upload pending dumps and return new or updated sessions with their added package names."""
    snapshot = Snapshot(spark, folder)
    store = create_store_from_snapshot(snapshot)
    dump_path = snapshot.path("dump_lines")
    allowlist_path = snapshot.path("allowlist_lines")
    run = upload_dump_files(
        spark, dump_path, store.root.uri, allowlist_path, stdlib=snapshot.stdlib()
    )
    changes = changed_sessions(store, run.period)
    return changes.drop("rows_added").withColumnRenamed("names_added", "packages_added")


def dump_and_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the logs to files, then upload them. The resulting store matches a direct ingest."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark)
    dump_dir = create_scratch_folder(spark, "dump")
    dump_logs(snapshot.logs(), dump_dir)
    upload_dump_lines(
        read_dump_lines(spark, dump_dir), store, snapshot.rules(), dump_dir
    )
    return sessions_with_packages(store)


def upload_with_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean up stored packages, upload the dumps and return the run's counters as one row."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.dump_lines()
    dump_path = snapshot.path("dump_lines")
    run = upload_dump_lines(
        lines,
        create_store_from_snapshot(snapshot),
        snapshot.rules(),
        dump_path,
        cleanup=True,
    )
    counters = run.counters()
    reported_counters = (
        "rows_parsed",
        "bad_rows",
        "packages_inserted",
        "packages_skipped_untracked",
        "packages_deleted_existing",
        "tracked_packages_count",
    )
    return spark.range(1, numPartitions=1).select(
        lit(counters["mode"]).alias("mode"),
        *(
            lit(counters[counter]).cast("long").alias(counter)
            for counter in reported_counters
        ),
    )


def upload_without_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flat events, tracking all third-party packages, and return the package rows."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark)
    rules = PackageRules(snapshot.stdlib())
    load_events(snapshot.events(), store, rules, snapshot.path("flat_events"))
    return package_uses(store.sessions(), store.packages())


def guard_overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Start an upload during a log ingest and count total and new rows per day and environment."""
    snapshot = Snapshot(spark, folder)
    store = create_store_from_snapshot(snapshot).restore(
        runs=snapshot.table("ingest_runs")
    )
    rules, started_at = snapshot.rules(), utc_now()

    def upload_with_lock() -> None:
        upload_store = Store(spark, store.root.uri)
        with upload_store.writing(wait_seconds=inf):
            upload_dump_lines(
                snapshot.dump_lines(), upload_store, rules, snapshot.path("dump_lines")
            )

    with ThreadPoolExecutor(1) as pool, store.writing():
        upload_future = pool.submit(inheritable_thread_target(spark)(upload_with_lock))
        ingest_logs(snapshot.logs(), store, rules)
    upload_future.result()
    load_period = Period(started_at, utc_now())
    runs_added = store.runs().agg(count_if(load_period.contains("run_at"))).scalar()
    return daily_growth(store, load_period).withColumn("runs_added", runs_added)


def record_ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Append one audit row per dump file and return the audit log."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark).restore(runs=snapshot.table("ingest_runs"))
    audit_dump_files(snapshot.dump_lines(), store)
    return store.runs().drop("run_at")


def append_new_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged sessions and return the sessions table with new rows flagged."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark).restore(snapshot.sessions())
    merge_result = merge_staged_sessions(snapshot.table("staged_sessions"), store)
    return flag_new_rows(store.sessions(), merge_result.period)


def append_new_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged sessions, then packages, and return the packages table with new rows flagged."""
    snapshot = Snapshot(spark, folder)
    store = create_store_from_snapshot(snapshot)
    merge_staged_sessions(snapshot.table("staged_sessions"), store)
    merge_result = merge_staged_packages(snapshot.table("staged_packages"), store)
    return flag_new_rows(store.packages(), merge_result.period)
