"""Test log ingestion, dump uploads and merging of staged rows."""

import json
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from envtally.jobs.dump import dump_log_folder
from envtally.jobs.ingest import (
    ingest_changed_logs,
    ingest_log_folder,
    ingest_logs,
    load_watermark,
)
from envtally.jobs.load import LoadCounts, load_events
from envtally.jobs.maintenance import backfill_packages
from envtally.jobs.staged import merge_staged_packages, merge_staged_sessions
from envtally.jobs.upload import audit_dump_files, upload_dump_files, upload_dump_lines
from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules
from envtally.sources.allowlist import read_rules
from envtally.sources.dumps import read_dump_lines
from envtally.sources.logs import open_logs
from envtally.sources.store import Store
from tests.sample_tree import EXPECTED_SESSIONS, stored_sessions, write_tree
from tests.support import (
    SimulatedCrash,
    row_multiset,
    populate_store,
    make_df,
    package_rows,
    rows,
    make_session,
    crash_after_append,
    utc,
)

SAMPLE_COUNTS = LoadCounts(
    rows_parsed=8,
    bad_rows=2,
    bad_lines=1,
    packages_inserted=9,
    packages_skipped_untracked=3,
)


def audit_log(store):
    return sorted(rows(store.runs(), "id", "rows_in_file", "rows_parsed", "bad_rows"))


def test_ingest_is_idempotent_except_for_audit_log(
    spark, log_root, store_root, allowlist_file
):
    first_run = ingest_log_folder(
        spark, log_root, store_root, allowlist_file, database="twice"
    )
    store = Store(spark, store_root)
    initial_contents = row_multiset(store.sessions()), row_multiset(store.packages())
    second_run = ingest_log_folder(
        spark, log_root, store_root, allowlist_file, database="twice"
    )

    assert stored_sessions(store) == EXPECTED_SESSIONS
    assert (
        row_multiset(store.sessions()),
        row_multiset(store.packages()),
    ) == initial_contents
    assert first_run.counts == second_run.counts == SAMPLE_COUNTS
    assert audit_log(store) == [(1, 10, 8, 2), (2, 10, 8, 2)]
    assert sorted(rows(spark.table("twice.usage_monthly_total"), "sessions")) == [
        (2,),
        (4,),
    ]


def test_missing_log_folder_records_empty_run_in_audit_log(spark, tmp_path, store_root):
    summary = ingest_log_folder(spark, str(tmp_path / "missing"), store_root)
    assert summary.counts == LoadCounts()
    assert audit_log(Store(spark, store_root)) == [(1, 0, 0, 0)]


def test_missing_allowlist_fails_before_any_write(spark, log_root, store_root):
    for loader in (ingest_log_folder, upload_dump_files):
        with pytest.raises(FileNotFoundError):
            loader(spark, log_root, store_root, f"{log_root}/missing.txt")
    assert not Path(store_root).exists()


def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path):
    write_tree(tmp_path, {".tracked": ["- tidal"]})
    for reader in (read_rules, read_dump_lines):
        with pytest.raises(ValueError, match="hidden"):
            reader(spark, str(tmp_path / ".tracked"))


def test_empty_allowlist_tracks_all_third_party_packages(
    spark, log_root, store, tmp_path
):
    write_tree(tmp_path, {"empty.txt": ["dependencies:", "# nothing yet"]})
    rules = read_rules(spark, str(tmp_path / "empty.txt"))
    summary = ingest_logs(open_logs(spark, log_root), store, rules)

    assert rules == read_rules(spark)
    assert summary.counts.packages_skipped_untracked == 0
    assert {name for (name,) in rows(store.packages(), "package_name")} == {
        *("gridkit", "tidal", "fluxcore", "coast_mesh", "maplet", "MAPLET", "webget")
    }


def test_allowlist_above_inline_limit_gives_same_result(
    spark, log_root, store, allowlist_file
):
    rules = read_rules(spark, allowlist_file)
    allowlist_df = make_df(
        spark, "name string", [(name,) for name in rules.allowlist.members]
    )
    join_based_rules = PackageRules(
        rules.stdlib, NameSet.from_column(allowlist_df, "name", inline_limit=1)
    )

    assert (
        ingest_logs(open_logs(spark, log_root), store, join_based_rules).counts
        == SAMPLE_COUNTS
    )
    assert stored_sessions(store) == EXPECTED_SESSIONS


def test_counters_stay_exact_when_tasks_are_retried(spark, store):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the executor is lost")

    events_df = spark.range(3000, numPartitions=2).selectExpr(
        "'lab' AS env_name",
        "string(id % 10) AS user_id",
        "'2024-01-01' AS raw_timestamp",
        "array('tidal', 'tidal.io') AS packages",
        "'/logs' AS source_file",
    )
    flaky_df = events_df.mapInArrow(fail_at_end_of_first_attempt, events_df.schema)
    summary = load_events(flaky_df, store, read_rules(spark), "flaky")

    assert summary.counts == LoadCounts(rows_parsed=3000, packages_inserted=3000)
    assert (store.sessions().count(), store.packages().count()) == (10, 10)


def test_incremental_ingest_rereads_changed_files_until_load_completes(
    spark, log_root, store, allowlist_file, monkeypatch
):
    def set_mtime(log_dir, day):
        os.utime(f"{log_root}/{log_dir}/imports.jsonl", (0, utc(day).timestamp()))

    def ingest():
        return ingest_changed_logs(open_logs(spark, log_root), store, rules).counts

    rules = read_rules(spark, allowlist_file)
    for log_dir in ("lab/ada", "lab/bo", "lab-dev/ada", "lab-dev/idle"):
        set_mtime(log_dir, "2024-03-01")
    set_mtime("lab-dev/cy", "2024-03-02")

    crash_after_append(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        ingest()
    assert (store.sessions().count(), store.packages().count(), audit_log(store)) == (
        6,
        0,
        [],
    )

    assert ingest() == SAMPLE_COUNTS
    assert stored_sessions(store) == EXPECTED_SESSIONS
    assert load_watermark(store, log_root) == utc("2024-03-02")

    late_event = '{"timestamp": "2024-01-29", "user": "cy", "packages": ["tidal"]}'
    write_tree(Path(log_root), {"lab-dev/idle/imports.jsonl": [late_event]})
    set_mtime("lab-dev/idle", "2024-03-05")
    assert ingest().rows_parsed == 2
    assert stored_sessions(store) - EXPECTED_SESSIONS == {
        ("2024-01-29", "lab-dev", "cy", "lab-dev/cy", "tidal")
    }
    assert load_watermark(store, log_root) == utc("2024-03-05")


def test_dump_then_upload_with_cleanup(
    spark, log_root, store, allowlist_file, tmp_path
):
    existing_session = make_session(
        "2023-12-01", source_file="/x/lab/ada/imports.jsonl"
    )
    populate_store(
        store,
        [existing_session],
        package_rows(existing_session, "gridkit", "os", "_abc", "webget"),
    )
    # Spark scans the largest file first; this must not affect the load order.
    with open(f"{log_root}/lab/bo/imports.jsonl", "a") as log_file:
        log_file.write("\n" * 1000)
    dump_dir = str(tmp_path / "dump")
    dump_log_folder(spark, log_root, dump_dir)
    summary = upload_dump_files(
        spark, dump_dir, store.root.uri, allowlist_file, cleanup=True
    )

    assert stored_sessions(store) == EXPECTED_SESSIONS | {
        ("2023-12-01", "lab", "ada", "lab/ada", "gridkit")
    }
    assert json.loads(summary.to_json()) == {
        "bad_lines": 0,
        "bad_rows": 2,
        "input_file": dump_dir,
        "mode": "users_only",
        "packages_deleted_existing": 3,
        "packages_inserted": 9,
        "packages_skipped_untracked": 3,
        "rows_parsed": 8,
        "tracked_packages_count": 6,
    }


def test_source_file_comes_from_first_record_across_dump_partitions(
    spark, store, tmp_path, settings
):
    def make_json_line(user_id, source_file):
        fields = {"env_name": "e", "user_id": user_id, "timestamp": "2024-01-01"}
        return json.dumps({**fields, "source_file": source_file})

    settings("spark.sql.files.maxPartitionBytes", "500")
    later_lines = [
        make_json_line(user_id, f"/{n}") for n in range(30) for user_id in ("a", "b")
    ]
    dumps = {
        "1.ndjson": [
            make_json_line("a", "/z"),
            make_json_line("b", None),
            *later_lines,
        ],
        "2.ndjson": later_lines,
    }
    lines_df = read_dump_lines(spark, write_tree(tmp_path / "spool", dumps))
    upload_dump_lines(lines_df, store, read_rules(spark), "spool")
    assert dict(rows(store.sessions(), "user_id", "source_file")) == {
        "a": "/z",
        "b": None,
    }


def test_staged_merge_deduplicates_and_counts_invalid_rows(spark, store):
    existing_session = make_session("2024-01-01")
    new_session = make_session("2024-01-02")
    populate_store(store, [existing_session], package_rows(existing_session, "old"))
    staged_sessions = [
        {**new_session, "arrival_no": 1, "user_id": None},
        {**new_session, "arrival_no": 3, "source_file": "/later"},
        {**new_session, "arrival_no": 2},
        {**existing_session, "arrival_no": 4, "source_file": "/changed"},
    ]
    staged_packages = [
        (row["event_hash"], name)
        for row in (existing_session, new_session)
        for name in ("old", "os", "os")
    ]
    staged_packages += [("unknown", "x"), ("unknown", "x"), (None, "x")]

    session_counts = merge_staged_sessions(
        make_df(spark, "staged_sessions", staged_sessions), store
    )
    package_counts = merge_staged_packages(
        make_df(spark, "staged_packages", staged_packages), store
    )

    assert (
        session_counts.null_rows,
        package_counts.null_rows,
        package_counts.orphan_rows,
    ) == (1, 1, 2)
    assert row_multiset(store.sessions(), "user_id", "source_file") == {
        ("ada", None): 2
    }
    assert row_multiset(store.packages(), "package_name") == {("old",): 2, ("os",): 2}


def test_audit_adds_one_row_per_dump_file_continuing_from_max_id(spark, store):
    valid_line = '{"env_name": "e", "user_id": "u", "timestamp": "2024-01-01"}'
    lines_by_file = {
        "b": [valid_line, valid_line, "[]", '{"env_name": "e"}', "{torn", ""],
        "a": [" "],
        "B": [valid_line],
    }
    lines = [
        (file, *line)
        for file, content in lines_by_file.items()
        for line in enumerate(content)
    ]
    store.restore(
        runs=make_df(spark, "ingest_runs", [(7, utc("2024-01-01"), "old", 1, 1, 0)])
    )
    audit_dump_files(make_df(spark, "dump_lines", lines), store)
    assert sorted(rows(store.runs().drop("run_at"))) == [
        (7, "old", 1, 1, 0),
        (8, "B", 1, 1, 0),
        (9, "a", 0, 0, 0),
        (10, "b", 4, 2, 2),
    ]


def test_backfill_adds_only_new_packages_to_existing_sessions(spark, store):
    existing_sessions = [
        make_session(day) for day in ("2024-01-01", "2024-01-02", "2024-03-01")
    ]
    populate_store(store, existing_sessions, package_rows(existing_sessions[0], "new"))
    events = [
        {
            "env_name": "lab",
            "user_id": "ada",
            "raw_timestamp": day,
            "packages": ["new.io", "other"],
        }
        for day in (
            "2024-01-01",
            "2024-01-02",
            "2024-01-02T10",
            "2024-03-01",
            "2024-04-01",
            "?",
        )
    ]
    summary_df = backfill_packages(
        make_df(spark, "flat_events", events), store, NameSet.of(["new"])
    )
    assert rows(summary_df) == [("new", 2, date(2024, 1, 2), date(2024, 3, 1))]
    assert (store.sessions().count(), store.packages().count()) == (3, 3)
