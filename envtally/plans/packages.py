"""Plans that analyze package imports, allowlist coverage and co-usage."""

from pyspark.sql import DataFrame, SparkSession

from envtally.analytics import baskets, imports, packages
from envtally.operators.packages import extract_import_names
from envtally.plans import site
from envtally.sources.snapshot import Snapshot


def normalize_package_names(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions and events per third-party top-level package."""
    snapshot = Snapshot(spark, folder)
    return imports.count_imports(snapshot.events(), snapshot.stdlib())


def untracked_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions of packages not on the allowlist, which are candidates for tracking."""
    snapshot = Snapshot(spark, folder)
    return imports.count_mentions_by_status(
        snapshot.events(), snapshot.rules(), "untracked"
    )


def tracked_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count mentions of allowlisted packages before daily deduplication."""
    snapshot = Snapshot(spark, folder)
    return imports.count_mentions_by_status(snapshot.events(), snapshot.rules(), "kept")


def allowlist_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find imports that differ from an allowlist entry only by case or hyphens."""
    snapshot = Snapshot(spark, folder)
    allowlist = snapshot.table("allowlist_lines")
    return imports.find_allowlist_near_misses(
        snapshot.events(), allowlist, snapshot.stdlib()
    )


def declared_versus_imported(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each environment's declared packages with those its users import."""
    snapshot = Snapshot(spark, folder)
    specs = snapshot.table("env_spec_lines")
    return imports.compare_declared_to_imported(
        specs, snapshot.events(), snapshot.stdlib()
    )


def submodule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which submodules of the watched packages are imported."""
    return imports.compute_submodule_usage(
        Snapshot(spark, folder).events(), site.KEY_PACKAGES
    )


def unused_tracked_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Find tracked packages unused in the last 30 days, which are candidates for removal."""
    snapshot = Snapshot(spark, folder)
    tracked_packages = extract_import_names(
        snapshot.table("allowlist_lines"), snapshot.stdlib()
    )
    return packages.find_unused_packages(
        snapshot.sessions(), snapshot.packages(), tracked_packages, site.LAST_30_DAYS
    )


def package_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each package's monthly users, share of all users and month-over-month change."""
    snapshot = Snapshot(spark, folder)
    return packages.compute_monthly_trend(snapshot.sessions(), snapshot.packages())


def package_adoption_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-time and cumulative users per package and week."""
    snapshot = Snapshot(spark, folder)
    return packages.compute_adoption_curve(snapshot.sessions(), snapshot.packages())


def package_co_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Find package pairs that co-occur in sessions and so should be upgraded together."""
    snapshot = Snapshot(spark, folder)
    return baskets.compute_co_usage(snapshot.packages(), snapshot.stdlib())


def frequent_package_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent package itemsets across sessions, as a basis for smaller environments."""
    snapshot = Snapshot(spark, folder)
    return baskets.find_frequent_itemsets(snapshot.packages(), snapshot.stdlib())


def package_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster packages into stacks that are transitively connected by strong co-usage."""
    snapshot = Snapshot(spark, folder)
    return baskets.cluster_packages(snapshot.packages(), snapshot.stdlib())


def slim_environment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session and user coverage if each environment kept only its top packages."""
    snapshot = Snapshot(spark, folder)
    return packages.compute_top_package_coverage(snapshot, snapshot.stdlib())
