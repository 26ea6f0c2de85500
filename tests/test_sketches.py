"""Tests for sketch-based estimates, checked against exact counts."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from envtally.analytics.sketches import UserSketches, find_frequent_modules
from envtally.plans import estimates
from envtally.plans.sql import expand_template
from tests.support import duckdb_result, rows, table_rows


def query_exact_rows(snapshot, statement):
    return table_rows(duckdb_result(snapshot, expand_template(statement)))


def is_close(estimate, exact_count):
    return estimate >= 1 and abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {name for name, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for name, mentions, total_mentions in actual:
        assert total_mentions == total
        assert exact_counts[name] >= 0.001 * total
        assert abs(mentions - exact_counts[name]) <= 0.001 * total


def test_large_sketches_stay_within_tolerance_when_sessions_are_added_twice(
    spark, tmp_path
):
    sessions = spark.range(150_000).selectExpr(
        "timestamp_seconds(id % 3 * 86400) AS event_time",
        "'lab' AS env_name",
        "string(id % 100000) AS user_id",
    )
    sketches = UserSketches(spark, str(tmp_path))
    sketches.add(sessions)
    sketches.add(sessions)
    sketches.compact()
    actual = rows(sketches.rollup(), "grain", "unique_users")
    assert len(actual) == 10
    assert all(
        is_close(users, 50_000 if grain == "day" else 100_000)
        for grain, users in actual
    )


def test_package_reach_is_within_tolerance_of_exact_counts(spark, mixed_snapshot):
    mentions = defaultdict(list)
    for event, _, env, user, name in query_exact_rows(
        mixed_snapshot, "FROM {{event_mentions}}"
    ):
        mentions[name].append((event, user, env))
    actual = rows(estimates.approx_package_reach(spark, mixed_snapshot))
    assert sorted(row[0] for row in actual) == sorted(mentions)
    for name, events, users, environments in actual:
        distinct_counts = [len(set(values)) for values in zip(*mentions[name])]
        assert events == distinct_counts[0]
        assert is_close(users, distinct_counts[1]) and is_close(
            environments, distinct_counts[2]
        )


def test_frequent_modules_are_within_tolerance_of_exact_counts(spark, mixed_snapshot):
    package_lists = pq.read_table(f"{mixed_snapshot}/flat_events.parquet")[
        "packages"
    ].to_pylist()
    counts = Counter(
        name.strip()
        for names in package_lists
        for name in names
        if name and name.strip()
    )
    assert_heavy_hitters(
        rows(estimates.approx_frequent_modules(spark, mixed_snapshot)), counts
    )


def test_frequent_modules_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(300_000, numPartitions=5).selectExpr(
        "array(CASE WHEN id % 500 = 0 THEN 'edge' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END)"
        " AS packages"
    )
    counts = Counter(names[0] for (names,) in rows(events))
    assert_heavy_hitters(rows(find_frequent_modules(events)), counts)
    assert find_frequent_modules(events.filter("packages[0] = 'absent'")).isEmpty()


def test_session_size_quantiles_are_within_rank_error_bound(spark, mixed_snapshot):
    events = query_exact_rows(
        mixed_snapshot, "SELECT env_name, day, user_id FROM {{numbered_events}}"
    )
    sizes = defaultdict(list)
    for (env, _, _), size in Counter(event for event in events if event[1]).items():
        sizes[env].append(size)
    actual = rows(estimates.approx_events_per_session(spark, mixed_snapshot))
    assert sorted(row[0] for row in actual) == sorted(sizes)
    for env, num_sessions, max_size, *quantiles in actual:
        assert (num_sessions, max_size) == (len(sizes[env]), max(sizes[env]))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in sizes[env]
            assert (
                sum(size < quantile for size in sizes[env])
                <= (probability + 0.01) * num_sessions
            )
            assert (
                sum(size <= quantile for size in sizes[env])
                >= (probability - 0.01) * num_sessions
            )
