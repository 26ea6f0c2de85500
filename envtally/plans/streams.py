"""Plans that run the streaming jobs over the snapshot's tables until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from envtally.operators.events import decode_dump_lines, decode_log_lines
from envtally.plans import site
from envtally.plans.rehearsal import (
    create_store_from_snapshot,
    create_empty_store,
    create_scratch_folder,
)
from envtally.reports.contents import (
    flag_new_rows,
    sessions_with_packages,
    with_package_row_count,
)
from envtally.sources.dumps import stream_dump_lines
from envtally.sources.logs import stream_log_lines
from envtally.sources.snapshot import Snapshot
from envtally.streaming import measures
from envtally.streaming.ingest import StreamLoad
from envtally.streaming.live_table import LiveTable, IncrementalAggregate


def stream_ingest_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the dumps into a new store and return its sessions with their tracked packages."""
    snapshot = Snapshot(spark, folder)
    store = create_empty_store(spark)
    loader = StreamLoad(
        store,
        snapshot.rules(),
        create_scratch_folder(spark, "checkpoint"),
        decode_dump_lines,
    )
    dump_path = snapshot.path("dump_lines")
    loader.run(stream_dump_lines(spark, dump_path), dump_path)
    return sessions_with_packages(store).drop("source_file")


def stream_ingest_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw logs into a populated store and return sessions with package row counts."""
    snapshot = Snapshot(spark, folder)
    store = create_store_from_snapshot(snapshot)
    loader = StreamLoad(
        store,
        snapshot.rules(),
        create_scratch_folder(spark, "checkpoint"),
        decode_log_lines,
    )
    run = loader.run(stream_log_lines(spark, folder), snapshot.path("log_lines"))
    sessions = flag_new_rows(store.sessions(), run.period).select(
        "event_hash", "event_time", "env_name", "user_id", "is_new"
    )
    return with_package_row_count(sessions, store.packages())


def _run_to_completion(measure: IncrementalAggregate, stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    table = LiveTable(spark, create_scratch_folder(spark, "live"), measure)
    table.follow(stream).awaitTermination()
    return table.read()


def stream_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count exact daily active users per environment from the event stream."""
    events = Snapshot(spark, folder).stream("flat_events")
    return _run_to_completion(measures.daily_active_users(), events)


def stream_key_package_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count daily users and sessions of watched packages from the event stream."""
    events = Snapshot(spark, folder).stream("flat_events")
    return _run_to_completion(measures.key_package_usage(site.KEY_PACKAGES), events)


def stream_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally track each user's first and last day, activity and latest environment."""
    return _run_to_completion(
        measures.user_activity(), Snapshot(spark, folder).stream("flat_events")
    )


def stream_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of blank, bad and accepted lines per log file."""
    return _run_to_completion(measures.line_quality(), stream_log_lines(spark, folder))
