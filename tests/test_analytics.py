"""Test user, environment and package analytics on datasets small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from envtally.analytics import baskets, environments, imports, packages, users
from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules
from envtally.period import Period
from tests.support import InMemoryTables, make_df, package_rows, rows, make_session, utc

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
STDLIB = NameSet.of(["os"])
EVENTS_SCHEMA = (
    "env_name string, user_id string, packages array<string>, raw_timestamp string"
)


def make_usage_tables(spark, *records):
    """Build usage tables with one session per (time in 2024, environment, user, *packages) tuple."""
    session_records = [
        make_session(f"2024-{time}", env, user, event_hash=str(index))
        for index, (time, env, user, *_) in enumerate(records)
    ]
    package_records = [
        row
        for session, record in zip(session_records, records)
        for row in package_rows(session, *record[3:])
    ]
    return InMemoryTables.of(spark, session_records, package_records)


def sessions(spark, *records):
    return make_usage_tables(spark, *records).sessions()


def test_rolling_active_users_fills_empty_days_and_respects_window_bounds(spark):
    records = [
        ("01-01", "a", "ada"),
        ("01-01T23:59", "b", "ada"),
        ("01-03", "a", "ada"),
    ]
    records += [("01-01", "a", "bo"), ("01-31", "a", "cy")]
    rolling_df = users.count_rolling_active_users(sessions(spark, *records))
    counts_by_day = {day.day: counts for day, *counts in rows(rolling_df)}
    assert sorted(counts_by_day) == list(range(1, 32))
    assert {day: counts_by_day[day] for day in (1, 2, 7, 8, 10, 30, 31)} == {
        1: [2, 2, 2],
        2: [0, 2, 2],
        7: [0, 2, 2],
        8: [0, 1, 2],
        10: [0, 0, 2],
        30: [0, 0, 2],
        31: [1, 1, 2],
    }


def test_cohort_retention_and_lifecycle_handle_inactive_month(spark):
    records = [("01-31T23:59", "a", "ada"), ("03-01", "a", "ada"), ("01-05", "a", "bo")]
    records += [("02-01", "a", "cy"), ("03-09", "a", "cy"), ("03-10", "b", "cy")]
    assert sorted(rows(users.compute_cohort_retention(sessions(spark, *records)))) == [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 2, 2, 1, 0.5),
        (FEBRUARY, 0, 1, 1, 1.0),
        (FEBRUARY, 1, 1, 1, 1.0),
    ]
    assert sorted(rows(users.compute_monthly_lifecycle(sessions(spark, *records)))) == [
        ("a", JANUARY, 2, 0, 0, 0),
        ("a", FEBRUARY, 1, 0, 0, 2),
        ("a", MARCH, 0, 1, 1, 0),
        ("b", MARCH, 1, 0, 0, 0),
    ]


def test_migrations_rank_by_active_days_then_name_and_require_consecutive_months(spark):
    records = [
        ("01-01", "old", "ada"),
        ("01-02", "old", "ada"),
        *[("01-03", "new", "ada")] * 3,
    ]
    records += [
        ("02-01", "old", "ada"),
        ("02-02", "new", "ada"),
        ("04-01", "old", "ada"),
    ]
    records += [("01-01", "old", "bo"), ("02-01", "new", "bo"), ("03-01", "new", "bo")]
    assert rows(environments.find_user_migrations(sessions(spark, *records))) == [
        (FEBRUARY, "old", "new", 2)
    ]


def test_environment_is_idle_after_more_than_90_days(spark):
    records = [
        ("01-01T23:59:59", "idle", "ada"),
        ("01-01", "idle", "bo"),
        ("01-02", "used", "ada"),
    ]
    assert rows(
        environments.find_idle_environments(sessions(spark, *records), APRIL)
    ) == [("idle", JANUARY, 91, 2, 1)]


def test_anomalies_require_five_weeks_of_history_and_min_difference_and_ratio(spark):
    monday_user_counts = {
        "course": [9, 1, 1, 2, 0, 4],
        "outage": [3, 3, 0, 3, 0, 0],
        "small": [1, 1, 1, 1, 1, 3],
        "growing": [2, 2, 2, 2, 2, 5],
    }
    records = [
        (f"{JANUARY + timedelta(weeks=week):%m-%d}", env, str(user))
        for env, counts in monday_user_counts.items()
        for week, count in enumerate(counts)
        for user in range(count)
    ]
    assert sorted(
        rows(environments.detect_usage_anomalies(sessions(spark, *records)))
    ) == [
        ("course", date(2024, 2, 5), 4, 1, "spike"),
        ("outage", date(2024, 2, 5), 0, 3, "drop"),
    ]


def test_unused_packages_normalizes_hyphens_and_uses_inclusive_bounds(spark):
    records = [
        ("01-31T23:59", "a", "ada", "old_one", "old-one"),
        ("02-01", "a", "ada", "first"),
    ]
    tables = make_usage_tables(
        spark,
        *records,
        ("03-01", "a", "bo", "last"),
        ("03-01T00:01", "a", "bo", "late"),
    )
    names = ["old-one", "old_one", "first", "last", "late", "never"]
    tracked_df = make_df(spark, "package_name string", zip(names))
    period = Period(utc("2024-02-01"), utc("2024-03-01"))
    unused_df = packages.find_unused_packages(
        tables.sessions(), tables.packages(), tracked_df, period
    )
    assert sorted(rows(unused_df)) == [
        ("late", 1, utc("2024-03-01T00:01")),
        ("never", 0, None),
        ("old_one", 2, utc("2024-01-31T23:59")),
    ]


def test_monthly_trend_and_adoption_curve_handle_inactive_month(spark):
    records = [
        ("01-07", "a", "ada", "x"),
        ("01-08", "b", "ada", "x"),
        ("01-08", "a", "bo", "x"),
    ]
    records += [
        ("02-01", "a", "ada", "x"),
        ("02-01", "a", "cy"),
        ("04-03", "a", "cy", "x"),
    ]
    tables = make_usage_tables(spark, *records)
    assert sorted(
        rows(packages.compute_monthly_trend(tables.sessions(), tables.packages()))
    ) == [
        (JANUARY, "x", 2, 1.0, 2),
        (FEBRUARY, "x", 1, 0.5, -1),
        (APRIL, "x", 1, 1.0, 1),
    ]
    assert sorted(
        rows(packages.compute_adoption_curve(tables.sessions(), tables.packages()))
    ) == [
        ("x", JANUARY, 1, 1),
        ("x", date(2024, 1, 8), 1, 2),
        ("x", APRIL, 1, 3),
    ]


def test_watch_report_counts_users_gained_and_lost_between_periods(spark):
    records = [("01-01", "a", "lost", "x"), ("01-10T23:59", "a", "loyal", "x", "other")]
    records += [
        ("01-11", "b", "loyal", "x"),
        ("01-21", "a", "won", "x"),
        ("02-01", "a", "cy", "x"),
    ]
    tables = make_usage_tables(spark, *records)
    period = Period(utc("2024-01-11"), utc("2024-01-21"))
    rules = PackageRules(STDLIB, NameSet.of(["never"]))
    assert sorted(
        rows(packages.build_watch_report(tables, ["x", "never", "x"], rules, period))
    ) == [
        ("never", True, 0, 0, 0, 0, None),
        ("x", False, 2, 2, 1, 1, utc("2024-02-01")),
    ]
    with pytest.raises(ValueError, match="no watch list"):
        packages.build_watch_report(tables, [], rules, period)


def test_top_package_coverage_counts_fully_covered_sessions_and_users_per_rank(spark):
    records = [("01-01", "a", "ada", "top", "os"), ("01-02", "a", "ada", "top", "tie2")]
    records += [("01-01", "a", "bo", "top", "tie1"), ("01-01", "a", "cy", "_private")]
    tables = make_usage_tables(spark, *records, ("01-01", "bare", "ada", "os"))
    assert sorted(rows(packages.compute_top_package_coverage(tables, STDLIB))) == [
        ("a", "tie1", 2, 3, 0.75, 2),
        ("a", "tie2", 3, 4, 1.0, 3),
        ("a", "top", 1, 2, 0.5, 1),
    ]


def test_itemset_exactly_at_min_support_is_frequent(spark):
    transactions = (
        [["a,b", "c\\", "os"]] * 6
        + [["c\\", "d"]] * 5
        + [["alone"]] * 589
        + [["os"]] * 9
    )
    package_records = [
        (str(index), name) for index, names in enumerate(transactions) for name in names
    ]
    itemsets_df = baskets.find_frequent_itemsets(
        make_df(spark, "env_packages", package_records), STDLIB
    )
    assert rows(itemsets_df) == [(r"a\,b,c\\", 2, 6, 0.01)]


def test_mentions_are_split_by_allowlist_and_require_valid_timestamp(spark):
    records = [
        ("a", "ada", ["x.io", "x", "X", "os", "_p"], "2024-01-01"),
        ("a", "bo", ["X"], "?"),
    ]
    events_df = make_df(
        spark, EVENTS_SCHEMA, [*records, ("b", "ada", [" x ", None], "2024-01-02")]
    )
    rules = PackageRules(STDLIB, NameSet.of(["x"]))
    assert rows(imports.count_mentions_by_status(events_df, rules, "kept")) == [
        ("x", 3, 1, 2)
    ]
    assert rows(imports.count_mentions_by_status(events_df, rules, "untracked")) == [
        ("X", 1, 1, 1)
    ]
    assert imports.count_mentions_by_status(
        events_df, PackageRules(STDLIB), "untracked"
    ).isEmpty()


def test_near_misses_differ_only_in_case_or_hyphens(spark):
    allowlist_df = make_df(
        spark, "allowlist_lines", enumerate(["- grid-kit", "- sea_ice", "- NetIO"])
    )
    records = [
        ("a", "ada", ["Grid_Kit.io", "grid_kit", "sea-ice"]),
        ("a", "bo", ["Grid_Kit"] * 2),
    ]
    events_df = make_df(
        spark, EVENTS_SCHEMA, [*records, ("a", "bo", ["netio", "gridkit"])]
    )
    assert sorted(
        rows(imports.find_allowlist_near_misses(events_df, allowlist_df, STDLIB))
    ) == [
        ("Grid_Kit", "grid-kit", 3, 2),
        ("netio", "NetIO", 1, 1),
        ("sea-ice", "sea_ice", 1, 1),
    ]


def test_declared_vs_imported_skips_environments_without_spec(spark):
    specs = [
        ("f", 1, "a", "- grid-kit=1"),
        ("f", 2, "a", "- spare"),
        ("g", 1, "b", "# nothing"),
    ]
    records = [
        ("a", "ada", ["grid_kit", "grid-kit", "os"]),
        ("a", "bo", ["grid_kit.io"]),
    ]
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [*records, ("b", "ada", ["extra"]), ("c", "ada", ["extra"])],
    )
    specs_df = make_df(spark, "env_spec_lines", specs)
    assert sorted(
        rows(imports.compare_declared_to_imported(specs_df, events_df, STDLIB))
    ) == [
        ("a", "grid_kit", "used", 2),
        ("a", "spare", "unused", 0),
        ("b", "extra", "undeclared", 1),
    ]


def test_submodules_are_counted_once_per_event(spark):
    records = [
        ("a", "ada", ["x.io.csv", " x.io", "x", "xy.io"]),
        ("a", "bo", ["x.io", "y.x", "x."]),
    ]
    usage_df = imports.compute_submodule_usage(
        make_df(spark, EVENTS_SCHEMA, [*records, records[0]]), ["x"]
    )
    assert sorted(rows(usage_df)) == [("x", "", 3, 2), ("x", "io", 3, 2)]
