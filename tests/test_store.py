"""Tests for store layout, table versioning, catalog registration and maintenance jobs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from envtally.files.guard import WriterLockError, WriterLock
from envtally.files.location import Location
from envtally.files.scratch import ScratchDir, get_checkpoint_dir
from envtally.files.table import Table
from envtally.jobs import maintenance
from envtally.jobs.ingest import ingest_log_folder
from envtally.jobs.store_setup import run_sql, set_up_store
from envtally.jobs.summary import DailySummary
from envtally.period import Period
from envtally.reports.monitoring import integrity_violations
from envtally.sources.allowlist import read_rules
from envtally.sources.store import Store
from tests.support import (
    SimulatedCrash,
    InMemoryTables,
    row_multiset,
    populate_store,
    make_df,
    package_rows,
    rows,
    make_session,
    utc,
)

JANUARY_SESSION = make_session("2024-01-15", source_file="/west/x")
FEBRUARY_SESSION = make_session("2024-02-15", user_id="bo")
PROCESS_SESSION = make_session(
    "2024-01-31T23:59:59.999999", event_hash="process", pid=7, source_file="/east/x"
)
SAMPLE_SESSIONS = [JANUARY_SESSION, FEBRUARY_SESSION, PROCESS_SESSION]
SAMPLE_PACKAGE_ROWS = [
    row for session in SAMPLE_SESSIONS for row in package_rows(session, "tidal", "os")
]


def get_partition_files(store, partition=""):
    tables = store.sessions(), store.packages()
    return {
        file for table in tables for file in table.inputFiles() if partition in file
    }


def corrupt_partition(store, partition, table="*"):
    """Corrupt a partition's Parquet files so that any job that reads them fails."""
    files = list(Path(store.root.display_path).glob(f"{table}/*/{partition}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made up for the test")


def has_no_integrity_violations(store):
    return not any(
        n for _, n in rows(integrity_violations(store.sessions(), store.packages()))
    )


def test_loads_and_reports_prune_other_month_partitions(spark, store):
    mismatched_session = make_session(
        "2023-06-01", event_hash=make_session("2024-01-20")["event_hash"]
    )
    unrelated_session = make_session("2023-03-01", event_hash="unrelated")
    populate_store(
        store,
        [*SAMPLE_SESSIONS, mismatched_session, unrelated_session],
        SAMPLE_PACKAGE_ROWS + package_rows(unrelated_session, "tidal"),
    )
    corrupt_partition(store, "event_month=2024-02-01/*")
    corrupt_partition(store, "event_month=2023-03-01/day_keyed=false", "env_packages")
    incoming_sessions = [
        JANUARY_SESSION,
        make_session("2024-01-16"),
        make_session("2024-01-20"),
    ]
    batch = InMemoryTables.of(
        spark,
        incoming_sessions,
        [row for s in incoming_sessions for row in package_rows(s, "tidal")],
    )
    month = date(2024, 1, 1)
    store.add_days(
        batch.sessions(), batch.packages().withColumn("day", lit(month)), [month]
    )

    january = Period.of_days(month, 31)
    june = Period.of_days(date(2023, 6, 1), 30)
    assert (len(rows(store.sessions(january))), len(rows(store.packages(january)))) == (
        3,
        5,
    )
    assert rows(store.packages(june), "event_hash") == [
        (mismatched_session["event_hash"],)
    ]


def test_orphan_packages_are_not_inserted(spark, store):
    store.add_packages(make_df(spark, "env_packages", SAMPLE_PACKAGE_ROWS))
    assert store.packages().isEmpty()


def test_views_reflect_appends_and_rewrites(spark, tmp_path):
    def get_usage_counts():
        usage_df = run_sql(
            store, "SELECT package_name, package_uses FROM package_usage_by_env"
        )
        return dict(rows(usage_df))

    store = set_up_store(spark, str(tmp_path / "it's 100%"), database="2024")
    assert get_usage_counts() == {}
    store.add_sessions(make_df(spark, "env_sessions", SAMPLE_SESSIONS))
    store.add_packages(make_df(spark, "env_packages", SAMPLE_PACKAGE_ROWS))
    assert get_usage_counts() == {"tidal": 3, "os": 3}

    summary = maintenance.clean_packages(store, read_rules(spark))
    assert (summary.packages_deleted_existing, get_usage_counts()) == (3, {"tidal": 3})
    assert rows(
        run_sql(store, "SELECT id, rows_in_file, bad_rows FROM ingest_runs")
    ) == [(1, 0, 0)]
    assert spark.catalog.currentDatabase() == "default"

    with pytest.raises(ValueError, match="another store"):
        set_up_store(spark, str(tmp_path / "other"), store.database)


def test_sql_reflects_writes_from_any_store_instance(spark, store):
    def query_monthly_packages():
        usage_df = run_sql(
            registered_store, "SELECT month(day), package_name FROM package_daily_usage"
        )
        return sorted(rows(usage_df))

    populate_store(
        store,
        [JANUARY_SESSION],
        package_rows(JANUARY_SESSION, "tidal", "os")
        + package_rows(PROCESS_SESSION, "orphan"),
    )
    registered_store = set_up_store(spark, store.root.uri)
    assert query_monthly_packages() == [(1, "os"), (1, "tidal")]
    assert run_sql(registered_store, "SELECT * FROM env_packages").count() == 3

    maintenance.clean_packages(store, read_rules(spark))
    assert query_monthly_packages() == [(1, "tidal")]
    store.add_sessions(make_df(spark, "env_sessions", [FEBRUARY_SESSION]))
    store.add_packages(make_df(spark, "env_packages", SAMPLE_PACKAGE_ROWS))
    assert query_monthly_packages() == [
        (1, "os"),
        (1, "tidal"),
        (2, "os"),
        (2, "tidal"),
    ]
    maintenance.delete_sessions(Store(spark, store.root.uri), "user_id = 'ada'")
    assert query_monthly_packages() == [(2, "os"), (2, "tidal")]


def test_deletes_rewrite_only_affected_partitions(spark, store):
    populate_store(
        store,
        SAMPLE_SESSIONS,
        [
            *SAMPLE_PACKAGE_ROWS[:2],
            *package_rows(FEBRUARY_SESSION, "tidal"),
            SAMPLE_PACKAGE_ROWS[4],
        ],
    )
    unaffected_files = get_partition_files(store) - get_partition_files(
        store, "2024-01-01/day_keyed=true"
    )
    assert (
        maintenance.clean_packages(store, read_rules(spark)).packages_deleted_existing
        == 1
    )
    assert len(unaffected_files) == 4 and unaffected_files < get_partition_files(store)
    assert maintenance.delete_sessions(store, "source_file = '/west/x'") == 1
    assert get_partition_files(store) == unaffected_files

    superseded_dirs = store.superseded()
    assert len(superseded_dirs) == 5
    assert not any(
        directory in file for directory in superseded_dirs for file in unaffected_files
    )
    store.add_sessions(make_df(spark, "env_sessions", SAMPLE_SESSIONS))
    assert store.sessions().count() == 3


def test_files_are_sorted_and_have_timestamp_statistics(spark, store):
    for day in ("2024-01-01", "2024-01-02"):
        store.add_sessions(
            make_df(spark, "env_sessions", [make_session(day, env) for env in "cadb"])
        )
        for file in get_partition_files(store):
            parquet_file = pq.ParquetFile(file)
            env_names = parquet_file.read()["env_name"].to_pylist()
            assert env_names == sorted(env_names) and len(env_names) > 2
            assert parquet_file.metadata.row_group(0).column(1).statistics.has_min_max
        maintenance.delete_sessions(store, "env_name = 'd'")
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_failed_rewrite_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    with pytest.raises(PySparkException):
        table.rewrite([""], lambda df: df.filter(assert_true(col("id") < 2).isNull()))
    assert table.read().count() == 3

    table.replace(table.read().filter("id > 0"))
    assert table.read().count() == 2
    assert [Path(p).name for p in table.superseded()] == [
        f"version=0000000{n}" for n in (1, 2, 3)
    ]


def test_append_does_not_commit_files_staged_by_killed_job(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.create_if_absent()
    staging_dir = table.folder.root / "_temporary/0/task_20240101_0001_m_000000"
    spark.range(3).write.parquet(staging_dir.uri)
    table.append(spark.range(3))
    assert table.read().count() == 3


def test_delete_keeps_sessions_where_predicate_is_null(store):
    populate_store(store, SAMPLE_SESSIONS, SAMPLE_PACKAGE_ROWS)
    assert maintenance.delete_sessions(store, "source_file LIKE '/west/%'") == 1
    assert row_multiset(store.packages(), "event_hash") == {
        (FEBRUARY_SESSION["event_hash"],): 2,
        ("process",): 2,
    }
    assert store.sessions().count() == 2


def test_time_dependent_predicate_deletes_same_sessions_from_both_tables(store):
    sessions = [make_session("2024-01-01", user_id=str(user)) for user in range(40)]
    populate_store(
        store,
        sessions,
        [row for session in sessions for row in package_rows(session, "tidal")],
    )
    deleted_count = maintenance.delete_sessions(store, "hash(user_id, now()) > 0")
    assert row_multiset(store.packages(), "event_hash") == row_multiset(
        store.sessions(), "event_hash"
    )
    assert store.sessions().count() == 40 - deleted_count


def test_archiving_recovers_from_crash_between_table_rewrites(
    spark, store, tmp_path, monkeypatch
):
    def crash_on_sessions_rewrite(table, partitions, change):
        if table.folder.root.name == "env_sessions":
            raise SimulatedCrash
        original_rewrite(table, partitions, change)

    populate_store(store, SAMPLE_SESSIONS, SAMPLE_PACKAGE_ROWS)
    archive = Store(spark, str(tmp_path / "archive"))
    original_rewrite = Table.rewrite
    sessions_before = row_multiset(store.sessions())
    packages_before = row_multiset(store.packages())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "rewrite", crash_on_sessions_rewrite)
        maintenance.archive_sessions(store, archive, utc("2024-02-01"))
    assert has_no_integrity_violations(store)

    assert maintenance.archive_sessions(store, archive, utc("2024-02-01")) == 2
    assert rows(store.sessions(), "user_id") == [("bo",)]
    assert (
        row_multiset(store.sessions()) + row_multiset(archive.sessions())
        == sessions_before
    )
    assert (
        row_multiset(store.packages()) + row_multiset(archive.packages())
        == packages_before
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    for day in ("2024-01-01", "2024-01-02", "2024-02-01"):
        store.add_sessions(make_df(spark, "env_sessions", [make_session(day)]))
        maintenance.clean_packages(store, read_rules(spark))
    rows_before = (row_multiset(store.sessions()), row_multiset(store.runs()))
    february_files = get_partition_files(store, "2024-02-01")

    assert maintenance.compact_store(store) == {
        "files_before": {"env_sessions": 3, "env_packages": 0, "ingest_runs": 3},
        "files_after": {"env_sessions": 2, "env_packages": 0, "ingest_runs": 1},
    }
    assert (row_multiset(store.sessions()), row_multiset(store.runs())) == rows_before
    compacted_files = get_partition_files(store)
    store.compact()
    assert february_files < compacted_files == get_partition_files(store)


def test_restore_merges_archived_month_with_live_data(spark, store, tmp_path):
    archive = populate_store(
        Store(spark, str(tmp_path / "archive")), SAMPLE_SESSIONS, SAMPLE_PACKAGE_ROWS
    )
    reloaded_session = {**JANUARY_SESSION, "source_file": "/later"}
    populate_store(
        store, [reloaded_session], package_rows(reloaded_session, "tidal", "new")
    )
    for _ in range(2):
        maintenance.restore_months(
            archive, store, [date(2024, 1, 1), date(2024, 1, 20)]
        )
        assert row_multiset(store.sessions(), "source_file") == {
            ("/later",): 1,
            ("/east/x",): 1,
        }
        assert row_multiset(store.packages(), "package_name") == {
            ("tidal",): 2,
            ("os",): 2,
            ("new",): 1,
        }
    assert (archive.sessions().count(), archive.packages().count()) == (3, 6)


def test_restore_prunes_live_package_partitions_of_other_months(spark, store, tmp_path):
    archive = populate_store(
        Store(spark, str(tmp_path / "archive")), SAMPLE_SESSIONS, SAMPLE_PACKAGE_ROWS
    )
    populate_store(
        store,
        [FEBRUARY_SESSION],
        package_rows(FEBRUARY_SESSION, "tidal") + package_rows(JANUARY_SESSION, "os"),
    )
    corrupt_partition(store, "event_month=2024-02-01/*", "env_packages")
    maintenance.restore_months(archive, store, [date(2024, 1, 1)])
    restored_df = store.packages(Period.month_of(date(2024, 1, 1)))
    assert row_multiset(restored_df, "package_name") == {("tidal",): 2, ("os",): 2}


def test_concurrent_writer_is_rejected_without_modifying_store(spark, store, log_root):
    with pytest.raises(SimulatedCrash), store.writing():
        with pytest.raises(WriterLockError, match="another job is writing"):
            ingest_log_folder(spark, log_root, store.root.uri)
        assert store.sessions().isEmpty() and store.runs().isEmpty()
        raise SimulatedCrash
    assert ingest_log_folder(spark, log_root, store.root.uri).counts.rows_parsed == 8


def test_lock_lease_expires_unless_renewed(spark, tmp_path):
    first_lock, second_lock = (
        WriterLock(Location(spark, str(tmp_path)), lease_seconds=2) for _ in range(2)
    )
    (tmp_path / "killed.claim").touch()
    with pytest.raises(WriterLockError, match="killed.claim"), first_lock.hold():
        pass
    with first_lock.hold(wait_seconds=30), pytest.raises(
        WriterLockError
    ), second_lock.hold(wait_seconds=2.5):
        pass
    assert [lock_file.name for lock_file in tmp_path.iterdir()] == ["killed.claim"]


def test_summary_refresh_recomputes_only_days_with_new_rows(spark, tmp_path):
    first_load_time = utc("2024-03-01")
    second_load_time = utc("2024-03-02")
    sessions = [
        make_session(day, inserted_at=first_load_time)
        for day in ("2024-01-01", "2024-01-02", "2024-01-03")
    ]
    sessions += [
        make_session(day, user_id="bo", inserted_at=second_load_time)
        for day in ("2024-01-01", "2024-01-04")
    ]
    tables = InMemoryTables.of(spark, sessions)
    summary = DailySummary(spark, str(tmp_path))

    assert summary.refresh(tables, loaded_before=second_load_time) == 3
    first_revision = summary.revision
    assert (summary.refresh(tables), summary.refresh(tables)) == (2, 0)
    assert sorted(
        rows(
            summary.compared_with(first_revision),
            F.day("day"),
            "active_users",
            "status",
        )
    ) == [
        (1, 2, "changed"),
        (2, 1, "same"),
        (3, 1, "same"),
        (4, 1, "new"),
    ]


def test_scratch_dir_is_under_checkpoint_dir_and_cleanup_keeps_parent(spark):
    with ScratchDir(spark, "test") as scratch:
        assert scratch.hold(spark.range(3)).count() == 3
    assert get_checkpoint_dir(spark) in scratch.uri
    assert not scratch.exists() and Path(scratch.display_path).parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
