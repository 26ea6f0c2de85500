"""Plans that parse logs, dumps and package lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from envtally.jobs.dump import dump_log_folder, quarantine_lines
from envtally.operators.events import with_utc_day
from envtally.operators.packages import with_spec_names
from envtally.operators.sessions import sessionize
from envtally.plans.rehearsal import create_scratch_folder
from envtally.reports import monitoring
from envtally.sources.allowlist import read_allowlist
from envtally.sources.dumps import read_dump_records, read_written_dump
from envtally.sources.snapshot import Snapshot


def list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """List valid log files in load order, with the environment and user parsed from each path."""
    return Snapshot(spark, folder).logs().in_load_order()


def scan_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files, events and bad lines in the logs."""
    return monitoring.scan_stats(Snapshot(spark, folder).logs())


def dump_log_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all logs into a JSON Lines dump and read its events back."""
    output_dir = create_scratch_folder(spark, "dump")
    dump_log_folder(spark, folder, output_dir)
    return read_written_dump(spark, output_dir)


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each log line that a load would drop, with its rejection reason."""
    return quarantine_lines(
        Snapshot(spark, folder).logs(), create_scratch_folder(spark, "quarantine")
    )


def read_event_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pending dumps as typed records, skipping blank and malformed lines."""
    return read_dump_records(spark, Snapshot(spark, folder).path("dump_lines"))


def bucket_utc_day(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each event's UTC day and flag invalid timestamps."""
    return with_utc_day(Snapshot(spark, folder).events()).select(
        "source_file",
        "source_line",
        "raw_timestamp",
        "day",
        col("day").isNull().alias("is_bad"),
    )


def sessionize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Group the flat events into one keyed session per UTC day, environment and user."""
    return sessionize(Snapshot(spark, folder).events())


def load_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allowlisted import names."""
    snapshot = Snapshot(spark, folder)
    return read_allowlist(spark, snapshot.path("allowlist_lines"), snapshot.stdlib())


def extract_spec_names(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the package name from each line of the environment specs."""
    return with_spec_names(Snapshot(spark, folder).table("env_spec_lines"))
