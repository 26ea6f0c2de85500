"""Streaming ingestion into the store.

The query is stateless and has no watermark. Events are deduplicated against the stored keys, so
late events are never dropped and replaying a micro-batch after a failure is idempotent.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict
from hashlib import sha256
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from envtally.files.location import Location
from envtally.jobs.load import LoadCounts, RunSummary, write_audit_record, merge_events
from envtally.jobs.store_setup import set_up_store
from envtally.operators.events import decode_dump_lines, decode_log_lines
from envtally.operators.name_set import NameSet
from envtally.operators.packages import PackageRules
from envtally.period import Period, utc_now
from envtally.sources.allowlist import read_rules
from envtally.sources.dumps import stream_dump_lines
from envtally.sources.store import Store
from envtally.sources.text_files import BATCH_BYTES, with_row_id
from envtally.streaming.growing_logs import follow_logs
from envtally.streaming.live_table import LiveTable
from envtally.streaming.measures import line_quality
from envtally.streaming.runner import start_foreach_batch

# Wait for the writer lock instead of failing the stream while another job is writing.
_WAIT_TIMEOUT_SECONDS = 6 * 3600


class StreamLoad:
    """Loads a stream of lines, using ``decode`` to parse each micro-batch into events.

    All recovery state is stored under ``checkpoint``, including per-batch counters and a marker
    for the last batch covered by each audit row. These files are looked up by batch id and never
    listed, so a long history does not slow the stream. Other jobs may write between batches.
    """

    def __init__(
        self,
        store: Store,
        rules: PackageRules,
        checkpoint: str,
        decode: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._store = store
        self._rules = rules
        self._checkpoint = checkpoint
        self._decode = decode

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Load the available data and stop, or trigger at an interval such as ``5 minutes``."""
        return start_foreach_batch(
            lines, self._load_batch, f"{self._checkpoint}/stream", every
        )

    def run(
        self, lines: DataFrame, input_file: str, every: str | None = None
    ) -> RunSummary:
        """Run the query until it finishes or is stopped, then append one audit row."""
        started_at = utc_now()
        self.start(lines, every).awaitTermination()
        batch_ids = self._unaudited_batches()
        counts = LoadCounts()
        for batch_id in batch_ids:
            counts += LoadCounts(**json.loads(self._file(batch_id, "json").read_text()))
        run_period = Period(started_at, utc_now())
        allowlist_size = self._rules.allowlist.count()
        with self._store.writing(_WAIT_TIMEOUT_SECONDS):
            summary = write_audit_record(
                self._store, RunSummary(input_file, run_period, counts, allowlist_size)
            )
        if batch_ids:
            self._file(batch_ids[0], "audited").create()
        return summary

    def _file(self, batch_id: int, suffix: str) -> Location:
        return Location(
            self._store.spark, f"{self._checkpoint}/counts/{batch_id}.{suffix}"
        )

    def _unaudited_batches(self) -> list[int]:
        """Return the ids of unaudited batches, newest first.

        Batch ids are contiguous, so a binary search finds the first unused one.
        """
        next_batch_id = bisect_left(
            range(2**32), True, key=lambda n: not self._file(n, "json").exists()
        )
        return list(
            takewhile(
                lambda n: not self._file(n, "audited").exists(),
                range(next_batch_id)[::-1],
            )
        )

    def _load_batch(self, lines: DataFrame, batch_id: int) -> None:
        if (counts_file := self._file(batch_id, "json")).exists():
            return
        with self._store.writing(_WAIT_TIMEOUT_SECONDS):
            counts = merge_events(self._decode(lines), self._store, self._rules)
        counts_file.create(json.dumps(asdict(counts)))


def stream_dump_folder(
    spark: SparkSession,
    dump_folder: str,
    store_root: str,
    checkpoint: str,
    allowlist_file: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    database: str | None = None,
) -> RunSummary:
    """Load dump files as they arrive in a directory."""
    rules = read_rules(spark, allowlist_file)
    store = set_up_store(spark, store_root, database)
    lines = stream_dump_lines(spark, dump_folder, batch_bytes)
    loader = StreamLoad(
        store,
        rules,
        checkpoint,
        lambda batch_df: decode_dump_lines(with_row_id(batch_df)),
    )
    return loader.run(lines, dump_folder, every)


def stream_log_folder(
    spark: SparkSession,
    log_root: str,
    store_root: str,
    checkpoint: str | None = None,
    allowlist_file: str | None = None,
    *,
    quality_folder: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    database: str | None = None,
    stdlib: NameSet | None = None,
) -> RunSummary:
    """Load each line of new and growing logs exactly once, appending one audit row per poll.

    If ``quality_folder`` is given, also update a live table there with each log's blank, bad and
    accepted line counts. ``checkpoint`` defaults to a path in the store unique to ``log_root``.
    """
    rules = read_rules(spark, allowlist_file, stdlib)
    store = set_up_store(spark, store_root, database)
    log_root_hash = sha256(Location(spark, log_root).uri.encode()).hexdigest()
    checkpoint = checkpoint or f"{store.root.uri}/streams/{log_root_hash}"
    loader = StreamLoad(store, rules, checkpoint, decode_log_lines)
    for lines in follow_logs(
        spark, log_root, f"{checkpoint}/spool", every, batch_bytes
    ):
        if quality_folder:
            LiveTable(spark, quality_folder, line_quality()).follow(
                lines
            ).awaitTermination()
        summary = loader.run(lines, log_root)
    return summary
