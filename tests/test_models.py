"""Tests for the models: holdout accuracy, data leakage and insufficient training data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from envtally.models.forecast import forecast_users
from envtally.models.lapse import predict_lapse
from envtally.models.recommend import recommend
from envtally.models.segments import segment_users
from envtally.operators.sessions import package_uses
from envtally.period import Period, start_of_day
from envtally.plans import site
from envtally.schemas import column_names
from envtally.sources.snapshot import Snapshot
from tests.support import InMemoryTables, row_multiset, make_df, rows, make_session, utc

USES_SCHEMA = "user_id string, package_name string, event_time timestamp"


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.1"))


@pytest.fixture(scope="module")
def uses(snapshot):
    tracked = snapshot.rules().admitted(snapshot.packages())
    return package_uses(snapshot.sessions(), tracked).select(*column_names(USES_SCHEMA))


@pytest.fixture(scope="module")
def visits(snapshot):
    sessions = rows(snapshot.sessions(), "event_time", "env_name", "user_id")
    return {(time.date(), env, user) for time, env, user in sessions}


def tables_before(tables, day):
    return InMemoryTables(
        tables.sessions(Period.before(start_of_day(day))), tables.packages()
    )


def test_segments_are_compact_and_centroid_distances_are_exact(uses):
    pairs = set(rows(uses, "user_id", "package_name"))
    users, counts, segments, distances = map(np.array, zip(*rows(segment_users(uses))))
    names = sorted({name for _, name in pairs})
    profiles = np.array(
        [[(user, name) in pairs for name in names] for user in users], float
    )
    assert sorted(users) == sorted({user for user, _ in pairs})
    assert (profiles.sum(axis=1) == counts).all()

    profiles /= np.sqrt(counts)[:, None]
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(users)), segments], abs=1e-6
    )
    assert (distances**2).sum() <= 0.87 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (distance_matrix.argmin(axis=1) == segments).mean() >= 0.9


def test_identical_profiles_share_a_segment_on_small_inputs(spark):
    pairs = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("b", "x"), ("", "z")]
    actual = {
        user: rest
        for user, *rest in rows(segment_users(make_df(spark, USES_SCHEMA, pairs)))
    }
    assert actual["a"][:2] == actual["b"][:2] and actual["a"][1] != actual[""][1]
    assert all(distance < 1e-6 for *_, distance in actual.values())
    assert rows(segment_users(make_df(spark, USES_SCHEMA, pairs[:1]))) == [
        ("a", 1, 0, 0.0)
    ]
    assert segment_users(make_df(spark, USES_SCHEMA, [])).isEmpty()


def test_package_names_with_colliding_hashes_remain_distinct(spark):
    segments = segment_users(
        make_df(spark, USES_SCHEMA, [("a", "terver_mesh"), ("b", "tulynkit")])
    )
    assert sorted(rows(segments, "segment", "distance")) == [(0, 0.0), (1, 0.0)]


def test_segmentation_handles_dense_near_identical_profiles(spark):
    pairs = [(f"u{user}", f"p{name}") for user in range(12) for name in range(14)]
    segments = segment_users(make_df(spark, USES_SCHEMA, pairs[1:-1]))
    assert sorted(row_multiset(segments, "segment").values()) == [1, 1, 10]


def test_recommendations_exclude_used_packages_and_beat_popularity_baseline(uses):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, name, time in rows(uses):
        (train if time < site.RECOMMENDATION_CUTOFF else holdout)[user].add(name)
    user_counts = Counter(name for names in train.values() for name in names)
    by_popularity = sorted(user_counts, key=lambda name: (-user_counts[name], name))
    recommendations, hits = recommend(uses, site.RECOMMENDATION_CUTOFF)
    recommended = defaultdict(list)
    for user, *recommendation in sorted(rows(recommendations)):
        recommended[user].append(recommendation)

    assert set(recommended) == set(train)
    model_hits = baseline_hits = 0
    for user, used_packages in train.items():
        positions, names, scores = zip(*recommended[user])
        candidates = [name for name in by_popularity if name not in used_packages]
        assert positions == (1, 2, 3, 4, 5) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(names) & set(candidates)) == 5
        model_hits += len(holdout[user] & set(names))
        baseline_hits += len(holdout[user] & set(candidates[:5]))
    assert (hits.model_hits, hits.baseline_hits) == (model_hits, baseline_hits)
    assert model_hits > baseline_hits


def test_users_without_similar_users_get_all_pre_cutoff_candidates(spark):
    past = utc("2024-01-01")
    cutoff = utc("2024-02-01")
    history = [("a", "x", past), ("b", "y", past), ("c", "y", past), ("c", "z", past)]
    history += [("a", "z", cutoff), ("a", "later", cutoff), ("newcomer", "x", cutoff)]
    recommendations, hits = recommend(make_df(spark, USES_SCHEMA, history), cutoff)
    actual = sorted(rows(recommendations, "user_id", "position", "package_name"))
    # User "a" has no similarity signal for either candidate, so either order is valid.
    assert actual[:2] in (
        [("a", 1, "y"), ("a", 2, "z")],
        [("a", 1, "z"), ("a", 2, "y")],
    )
    assert actual[2:] == [("b", 1, "z"), ("b", 2, "x"), ("c", 1, "x")]
    assert hits.model_hits == 1


def test_heavy_user_is_recommended_exactly_the_unused_packages(spark):
    past = utc("2024-01-01")
    history = [("robot", f"p{number}", past) for number in range(20_000)]
    history += [("ada", name, past) for name in ("p1", "p19999", "x", "y")]
    recommendations, _ = recommend(
        make_df(spark, USES_SCHEMA, history), utc("2024-02-01")
    )
    recommended = defaultdict(set)
    for user, name in rows(recommendations, "user_id", "package_name"):
        recommended[user].add(name)
    assert recommended["robot"] == {"x", "y"}
    assert len(recommended["ada"] - {"p1", "p19999", "x", "y"}) == 5


def test_lapse_risk_meets_auc_threshold_without_data_leakage(snapshot, visits):
    day_offsets = defaultdict(set)
    for day, _, user in visits:
        day_offsets[user].add((day - site.LAPSE_CUTOFF).days)
    lookback = set(range(-90, 0))
    horizon = set(range(30))
    risks, auc = predict_lapse(snapshot, site.LAPSE_CUTOFF)
    actual = rows(risks)
    assert sorted(row[:3] for row in actual) == sorted(
        (user, len(active_days & lookback), not active_days & horizon)
        for user, active_days in day_offsets.items()
        if active_days & lookback
    )

    positives, negatives = (
        np.array([p for *_, lapsed, p in actual if lapsed == label]) for label in (1, 0)
    )
    assert auc == pytest.approx(
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    )
    assert auc >= 0.72

    history_only, _ = predict_lapse(
        tables_before(snapshot, site.LAPSE_CUTOFF), site.LAPSE_CUTOFF
    )
    assert row_multiset(history_only, "user_id", "lapse_probability") == row_multiset(
        risks, "user_id", "lapse_probability"
    )


def test_lapse_probability_is_one_half_without_training_data(spark):
    risks, auc = predict_lapse(
        InMemoryTables.of(spark, [make_session("2024-01-31")]), date(2024, 2, 1)
    )
    assert (rows(risks), auc) == ([("ada", 1, True, 0.5)], None)


def test_lapse_model_trains_on_years_old_history(spark):
    tables = InMemoryTables.of(
        spark, [make_session("2024-01-31"), make_session("2020-01-01", user_id="bo")]
    )
    risks, _ = predict_lapse(tables, date(2024, 2, 1))
    assert rows(risks) == [("ada", 1, True, (3 + 1) / (3 + 2))]


def test_forecasts_beat_trailing_mean_without_data_leakage(snapshot, visits):
    start = site.FORECAST_START
    daily_users = Counter((env, day) for day, env, _ in visits)
    recent_visits = Counter(
        env for day, env, _ in visits if 0 < (start - day).days <= 28
    )
    forecasts, errors = forecast_users(snapshot, start)
    forecast_rows = rows(forecasts)
    horizon = [start + timedelta(days=offset) for offset in range(14)]
    assert sorted(row[:3] for row in forecast_rows) == sorted(
        (env, day, daily_users[env, day]) for env in recent_visits for day in horizon
    )

    model_sse = sum((forecast - actual) ** 2 for *_, actual, forecast in forecast_rows)
    baseline_sse = sum(
        (recent_visits[env] / 28 - actual) ** 2 for env, _, actual, _ in forecast_rows
    )
    assert (errors.model_error, errors.baseline_error) == pytest.approx(
        (model_sse, baseline_sse)
    )
    assert model_sse <= 0.9 * baseline_sse and min(row[3] for row in forecast_rows) >= 0

    history_only, _ = forecast_users(tables_before(snapshot, start), start)
    assert row_multiset(history_only.drop("actual_users")) == row_multiset(
        forecasts.drop("actual_users")
    )


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    start = date(2024, 3, 6)
    history = [start - timedelta(days=offset) for offset in range(1, 57)]
    sessions = [
        make_session(str(day), user_id=str(user))
        for day in history
        for user in range(20 if day.weekday() < 5 else 2)
    ]
    forecasts, _ = forecast_users(InMemoryTables.of(spark, sessions), start)
    forecast_rows = rows(forecasts, "day", "forecast_users")
    assert len(forecast_rows) == 14
    assert all(
        abs(users - (20 if day.weekday() < 5 else 2)) < 0.2
        for day, users in forecast_rows
    )


def test_older_history_contributes_to_weekly_seasonality(spark):
    start = date(2024, 6, 3)
    mondays = [start - timedelta(weeks=offset) for offset in range(10, 14)]
    sessions = [
        make_session(str(day), user_id=str(user))
        for day in mondays
        for user in range(30)
    ]
    sessions += [
        make_session(str(start - timedelta(days=offset))) for offset in range(1, 8)
    ]
    forecasts, _ = forecast_users(InMemoryTables.of(spark, sessions), start)
    (_, monday), (_, tuesday), *_ = sorted(rows(forecasts, "day", "forecast_users"))
    assert monday > 5 * tuesday
