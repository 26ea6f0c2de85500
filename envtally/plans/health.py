"""Plans for data quality checks on the logs, ingest runs and store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from envtally.reports import monitoring
from envtally.sources.snapshot import Snapshot


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys, null fields and orphan packages in the stored and staged tables."""
    snapshot = Snapshot(spark, folder)

    def count_violations(
        area: str, sessions_table: str, packages_table: str
    ) -> DataFrame:
        violations = monitoring.integrity_violations(
            snapshot.table(sessions_table), snapshot.table(packages_table)
        )
        return violations.select(lit(area).alias("area"), "*")

    return count_violations("store", "env_sessions", "env_packages").unionByName(
        count_violations("staged", "staged_sessions", "staged_packages")
    )


def reconcile_logs_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions found in the logs, the store or both, per month and environment."""
    snapshot = Snapshot(spark, folder)
    return monitoring.reconcile(snapshot.logs().lines, snapshot.sessions())


def ingest_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the audit log by day: volume, bad row rate, empty runs and gaps."""
    return monitoring.run_health(Snapshot(spark, folder).table("ingest_runs"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile session ingestion lag, which shows when daily metrics stabilize."""
    return monitoring.late_arrivals(Snapshot(spark, folder).sessions())


def foreign_interpreter_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count events attributed to one environment whose interpreter belongs to another."""
    return monitoring.foreign_interpreters(Snapshot(spark, folder).events())
