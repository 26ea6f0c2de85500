"""Tests for monitoring of logs, ingest runs and the store, on small hand-checked datasets."""

from datetime import date

from envtally.reports import monitoring
from envtally.sources.logs import open_logs
from tests.support import make_df, rows, make_session, utc


def test_integrity_violations_are_counted_per_rule(spark):
    sessions = [
        make_session("2024-01-01", event_hash=key)
        for key in ("a", "a", "a", None, None)
    ]
    sessions.append(make_session("2024-01-01", user_id=None, event_hash="b"))
    packages = [
        ("a", "x"),
        ("a", "x"),
        ("a", None),
        ("a", None),
        (None, "x"),
        ("b", "x"),
    ]
    packages += [
        ("gone", "x"),
        ("gone", "x"),
        ("gone", "x"),
        ("gone", "y"),
        ("gone", None),
    ]
    tables = make_df(spark, "env_sessions", sessions), make_df(
        spark, "env_packages", packages
    )
    assert dict(rows(monitoring.integrity_violations(*tables))) == {
        "duplicate_session_key": 2,
        "duplicate_package_key": 3,
        "null_session_field": 3,
        "null_package_field": 4,
        "orphan_package": 5,
    }


def test_reconcile_matches_logs_and_store_by_day_regardless_of_session_key(
    spark, log_root
):
    stored = [
        make_session("2024-01-28"),
        make_session("2024-01-30"),
        make_session("2023-12-31", "retired"),
    ]
    stored += [
        make_session(f"2024-01-29T1{n}", event_hash=str(n), pid=n) for n in range(2)
    ]
    lines = open_logs(spark, log_root).lines
    sessions = make_df(spark, "env_sessions", stored)
    assert sorted(rows(monitoring.reconcile(lines, sessions))) == [
        (date(2023, 12, 1), "retired", 0, 0, 1),
        (date(2024, 1, 1), "lab", 2, 1, 1),
        (date(2024, 1, 1), "lab-dev", 0, 1, 0),
        (date(2024, 2, 1), "lab", 0, 1, 0),
        (date(2024, 2, 1), "lab-dev", 0, 1, 0),
    ]


def test_run_health_reports_gaps_empty_runs_and_inconsistent_counters(spark):
    runs = [("01-01", 6, 5, 1), ("01-01T23:59:59", 2, 2, 1), ("01-04", 0, 0, 0)]
    run_log = [
        (n, utc(f"2024-{time}"), "in", *counts)
        for n, (time, *counts) in enumerate(runs)
    ]
    assert sorted(
        rows(monitoring.run_health(make_df(spark, "ingest_runs", run_log)))
    ) == [
        (date(2024, 1, 1), 2, 0, 1, 8, 2, 0.25, None),
        (date(2024, 1, 4), 1, 1, 0, 0, 0, None, 3),
    ]


def test_late_arrivals_use_calendar_days_and_lower_value_quantiles(spark):
    load_days = {"even": [1, 2, 3, 10], "tail": [2] * 19 + [31]}
    sessions = [
        make_session("2024-01-01T23:59", env, inserted_at=utc(f"2024-01-{day:02}"))
        for env, days in load_days.items()
        for day in days
    ]
    assert sorted(
        rows(monitoring.late_arrivals(make_df(spark, "env_sessions", sessions)))
    ) == [
        ("even", 4, 2, 1, 9, 9),
        ("tail", 20, 1, 1, 1, 30),
    ]


def test_interpreter_is_foreign_if_prefix_basename_differs_from_env_name(spark):
    prefixes = [
        ("ada", "/envs/lab//"),
        ("ada", "/envs/Lab"),
        ("ada", "/lab/dev"),
        ("bo", "/usr"),
    ]
    prefixes += [("cy", None), ("cy", ""), ("cy", "/"), ("cy", "lab")]
    events = [
        {"env_name": "lab", "user_id": user, "sys_prefix": path}
        for user, path in prefixes
    ]
    result_df = monitoring.foreign_interpreters(make_df(spark, "flat_events", events))
    assert rows(result_df) == [("lab", 8, 3, 3, 2)]
