"""Tests for views and dashboard panels, on small hand-checked datasets."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from envtally.files.scratch import ScratchDir
from envtally.jobs.dashboard import (
    load_and_publish,
    publish_dashboard,
    read_panel,
    save_watch_list,
)
from envtally.period import Period, covering_periods
from envtally.reports import panels
from envtally.reports.panels import Selection
from envtally.reports.views import view
from tests.support import (
    SimulatedCrash,
    InMemoryTables,
    populate_store,
    package_rows,
    rows,
    make_session,
    crash_after_append,
    utc,
)

SUNDAY_SESSION = make_session("2024-12-29")
MONDAY_SESSION = make_session("2024-12-30")
NEW_YEAR_SESSION = make_session("2025-01-01", "dev")
OTHER_USER_SESSION = make_session("2024-12-30", user_id="bo")
PROCESS_SESSIONS = [
    make_session("2025-01-01T10:00", "dev", "cy", event_hash="1", pid=1),
    make_session("2025-01-01T11:00", "dev", "cy", event_hash="2", pid=1, sys_prefix=""),
    make_session("2025-01-01T12:00", "dev", "cy", event_hash="3", pid=2),
]
SESSIONS = [
    SUNDAY_SESSION,
    MONDAY_SESSION,
    NEW_YEAR_SESSION,
    OTHER_USER_SESSION,
    *PROCESS_SESSIONS,
]
PACKAGES = [
    *package_rows(SUNDAY_SESSION, "_abc", "tidal", "tides"),
    *package_rows(MONDAY_SESSION, "_abc", "os"),
    *package_rows(OTHER_USER_SESSION, "_abc", "os", "Zed"),
    *package_rows(NEW_YEAR_SESSION, "tidal"),
]
ALL_TIME = Period.of_days(date(2024, 12, 1), 60)


@pytest.fixture(scope="module")
def tables(spark):
    return InMemoryTables.of(spark, SESSIONS, PACKAGES)


def test_period_normalizes_to_utc_and_computes_whole_days():
    sydney = timezone(timedelta(hours=11))
    period = Period(datetime(2024, 1, 1, 12), datetime(2024, 1, 3, 11, tzinfo=sydney))
    assert period == Period(utc("2024-01-01T12:00"), utc("2024-01-03"))
    assert period.whole_days() == Period.of_days(date(2024, 1, 2), 2)


def test_period_supports_max_date():
    assert Period.of_days(date.max, 1) == Period.since(utc("9999-12-31"))


def test_covering_periods_split_at_the_largest_gaps():
    days = [date(2024, 6, 3), date(1970, 1, 1), date(2024, 6, 1), date(2024, 2, 1)]
    assert covering_periods(days[:1], 3) == [Period.of_days(days[0], 1)]
    assert covering_periods(days, 3) == [
        Period.of_days(date(1970, 1, 1), 1),
        Period.of_days(date(2024, 2, 1), 1),
        Period.of_days(date(2024, 6, 1), 3),
    ]


def test_view_does_not_unpersist_its_input(tables):
    sessions = tables.sessions().filter("pid IS NULL").cache()
    view("daily_usage", sessions)
    assert sessions.storageLevel.useMemory
    sessions.unpersist()


def test_weekly_usage_starts_on_monday_and_deduplicates_processes(tables):
    assert sorted(rows(view("usage_weekly_total", tables.sessions()))) == [
        (date(2024, 12, 23), 1, 1),
        (date(2024, 12, 30), 5, 3),
    ]


def test_top_users_count_rows_and_break_ties_by_name(tables):
    assert rows(panels.top_users(tables, Selection(ALL_TIME), limit=2)) == [
        ("ada", 3, 4, utc("2025-01-01")),
        ("cy", 3, 0, utc("2025-01-01T12:00")),
    ]


def test_series_use_whole_days_and_totals_use_exact_timestamps(tables):
    selection = Selection(Period(utc("2024-12-30T06:00"), utc("2025-01-01")), "dev")
    assert rows(panels.active_users_series(tables, selection)) == [
        (utc("2025-01-01"), "dev", 2)
    ]
    assert rows(panels.unique_users_by_env(tables, selection)) == [("dev", 1)]


def test_package_daily_usage_counts_sessions_and_distinct_users(spark):
    extra_rows = [
        row
        for session in PROCESS_SESSIONS[:2]
        for row in package_rows(session, "tidal")
    ]
    tables = InMemoryTables.of(spark, SESSIONS, PACKAGES + extra_rows)
    daily_df = view("package_daily_usage", tables.sessions(), tables.packages())
    assert sorted(rows(daily_df.filter("package_name IN ('tidal', 'os')"))) == [
        (utc("2024-12-29"), "lab", "tidal", 1, 1),
        (utc("2024-12-30"), "lab", "os", 2, 2),
        (utc("2025-01-01"), "dev", "tidal", 3, 2),
    ]


def test_key_package_series_deduplicates_users_across_environments(spark):
    lab_session = make_session("2025-01-01")
    tables = InMemoryTables.of(
        spark,
        [*SESSIONS, lab_session],
        PACKAGES + package_rows(lab_session, "tidal", "Tidal"),
    )
    period = Period(utc("2024-12-30"), utc("2025-01-01"))
    selection = Selection(period, key_packages=["tidal", "os"])
    assert rows(panels.key_package_series(tables, selection)) == [
        (utc("2024-12-30"), "os", 2),
        (utc("2025-01-01"), "tidal", 1),
    ]


def test_sessions_series_skips_empty_days_and_deduplicates_processes(tables):
    assert rows(panels.sessions_series(tables, Selection(ALL_TIME))) == [
        (utc("2024-12-29"), "lab", 1),
        (utc("2024-12-30"), "lab", 2),
        (utc("2025-01-01"), "dev", 3),
    ]


def test_user_package_counts_respect_selection_and_include_zeros(tables):
    counts = panels.user_package_counts(tables, Selection(ALL_TIME, "dev"))
    assert sorted(rows(counts)) == [("ada", 1), ("cy", 0)]


def test_package_ranking_ignores_period_and_keeps_rank_gaps_for_hidden_names(tables):
    selection = Selection(Period.of_days(date(2000, 1, 1), 1), "lab")
    ranking = panels.all_packages_by_env(tables, selection)
    assert rows(ranking, "package_name", "package_rank") == [
        ("os", 2),
        ("Zed", 3),
        ("tidal", 4),
        ("tides", 5),
    ]


def test_dashboard_refresh_overwrites_previous_output(spark, store, tmp_path):
    populate_store(store, SESSIONS, PACKAGES)
    output = str(tmp_path / "dashboard")
    first = publish_dashboard(
        spark, store, Selection(ALL_TIME, key_packages=["tidal"]), output
    )
    assert rows(first["key_package_totals"]) == [
        ("dev", "tidal", 1, 1),
        ("lab", "tidal", 1, 1),
    ]

    publish_dashboard(spark, store, Selection(ALL_TIME, "dev", ["tidal"]), output)
    assert rows(read_panel(spark, output, "key_package_totals")) == [
        ("dev", "tidal", 1, 1)
    ]
    assert rows(read_panel(spark, output, "total_users")) == [(3,)]
    assert rows(read_panel(spark, output, "environments")) == [("dev",), ("lab",)]


def test_scheduled_run_uses_saved_watch_list(
    spark, log_root, store, tmp_path, monkeypatch
):
    def run_job():
        selection = Selection(Period.of_days(date(2024, 1, 1), 60))
        load_and_publish(spark, log_root, store.root.uri, output, selection=selection)

    output = str(tmp_path / "dashboard")
    scratch_root = Path(ScratchDir(spark, "any").display_path).parent
    preexisting_paths = set(scratch_root.glob("*"))
    with pytest.warns(UserWarning, match="no watch list"):
        run_job()
    save_watch_list(store, ["fluxcore"])
    run_job()
    assert set(scratch_root.glob("*")) == preexisting_paths

    save_watch_list(store, ["tidal"])
    crash_after_append(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        run_job()
    assert rows(read_panel(spark, output, "key_package_totals")) == [
        ("lab", "fluxcore", 2, 2)
    ]
