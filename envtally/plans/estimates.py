"""Plans for approximate aggregations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from envtally.analytics import sketches
from envtally.models.forecast import forecast_users
from envtally.models.lapse import predict_lapse
from envtally.models.recommend import recommend
from envtally.models.segments import segment_users
from envtally.operators.sessions import package_uses
from envtally.plans import site
from envtally.plans.rehearsal import create_scratch_folder
from envtally.sources.snapshot import Snapshot


def approx_unique_users_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per day, week and month by merging stored daily sketches."""
    user_sketches = sketches.UserSketches(
        spark, create_scratch_folder(spark, "sketches")
    )
    user_sketches.add(Snapshot(spark, folder).sessions())
    return user_sketches.rollup()


def approx_package_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users and environments per imported package, tracked or not."""
    snapshot = Snapshot(spark, folder)
    return sketches.estimate_package_reach(snapshot.events(), snapshot.stdlib())


def approx_frequent_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently imported full module names without counting the long tail."""
    return sketches.find_frequent_modules(Snapshot(spark, folder).events())


def approx_events_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of interpreter starts per session to tell interactive from batch use."""
    return sketches.estimate_session_size_quantiles(Snapshot(spark, folder).events())


def _tracked_uses(snapshot: Snapshot) -> DataFrame:
    return package_uses(
        snapshot.sessions(), snapshot.rules().admitted(snapshot.packages())
    )


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into eight segments by the tracked packages they use."""
    return segment_users(_tracked_uses(Snapshot(spark, folder)))


def recommend_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five tracked packages per user with collaborative filtering."""
    recommendations, _ = recommend(
        _tracked_uses(Snapshot(spark, folder)), site.RECOMMENDATION_CUTOFF
    )
    return recommendations


def predict_user_lapse(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent user's risk of being inactive for the next 30 days."""
    risk_scores, _ = predict_lapse(Snapshot(spark, folder), site.LAPSE_CUTOFF)
    return risk_scores


def forecast_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast two weeks of daily active users for each active environment."""
    forecasts, _ = forecast_users(Snapshot(spark, folder), site.FORECAST_START)
    return forecasts
