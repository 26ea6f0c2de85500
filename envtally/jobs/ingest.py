"""Ingest a tree of import logs directly into the store."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from envtally.counters import log_counters
from envtally.jobs.load import RunSummary, load_events
from envtally.jobs.store_setup import set_up_store
from envtally.operators.events import decode_log_lines
from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules
from envtally.period import EPOCH, ONE_MICROSECOND, as_utc
from envtally.sources.allowlist import read_rules
from envtally.sources.logs import LogTree, open_logs
from envtally.sources.store import Store

_WATERMARK_BOOKMARK = "log_marks"


def ingest_log_folder(
    spark: SparkSession,
    log_root: str,
    store_root: str,
    allowlist_file: str | None = None,
    *,
    max_files: int = 0,
    changed_only: bool = False,
    cleanup: bool = False,
    database: str | None = None,
    stdlib: NameSet | None = None,
) -> RunSummary:
    """Set up the store, then merge the logs under ``log_root`` into it.

    A missing log folder is treated as empty input. ``max_files`` limits a trial run to the first
    N files, and ``changed_only`` skips files unchanged since the last incremental run.
    """
    if changed_only and max_files > 0:
        raise ValueError(
            "a trial run would move the progress mark past files it did not read"
        )
    rules = read_rules(spark, allowlist_file, stdlib)
    store = set_up_store(spark, store_root, database)
    logs = open_logs(spark, log_root, allow_missing=True)
    if changed_only:
        return ingest_changed_logs(logs, store, rules, cleanup)
    return ingest_logs(logs.first(max_files), store, rules, cleanup)


def ingest_logs(
    logs: LogTree, store: Store, rules: PackageRules, cleanup: bool = False
) -> RunSummary:
    """Merge all lines of ``logs`` idempotently. Late events are assigned to their event date."""
    summary = load_events(
        decode_log_lines(logs.lines), store, rules, logs.root, cleanup
    )
    log_counters(
        "scan",
        files=logs.files.count(),
        events=summary.counts.rows_in_file,
        bad_lines=summary.counts.bad_lines,
        generated_at=logs.listed_at.isoformat(),
    )
    return summary


def load_watermark(store: Store, log_root: str) -> datetime:
    """Return the watermark for ``log_root``. Files last modified before it are fully loaded."""
    saved = store.bookmark(_WATERMARK_BOOKMARK).load().get(log_root)
    return datetime.fromisoformat(saved) if saved else EPOCH


def save_watermark(store: Store, log_root: str, watermark: datetime) -> None:
    bookmark = store.bookmark(_WATERMARK_BOOKMARK)
    bookmark.save({**bookmark.load(), log_root: as_utc(watermark).isoformat()})


def ingest_changed_logs(
    logs: LogTree, store: Store, rules: PackageRules, cleanup: bool = False
) -> RunSummary:
    """Ingest only the files modified at or after the watermark, then advance the watermark.

    The watermark is capped at the listing time, because this run may have missed data appended
    to a file after it was listed.
    """
    changed_logs = logs.changed_since(load_watermark(store, logs.root))
    max_modified_micros = changed_logs.files.agg(
        unix_micros(F.max("modified_at"))
    ).first()[0]
    summary = ingest_logs(changed_logs, store, rules, cleanup)
    if max_modified_micros is not None:
        watermark = min(EPOCH + max_modified_micros * ONE_MICROSECOND, logs.listed_at)
        save_watermark(store, logs.root, watermark)
    return summary
