"""Tail log files that are appended to in place.

A file stream reads each file only once, so new log lines are first copied to a *spool* of
immutable files. Each spool version contains the new lines and the read offset of every log, and
is committed atomically. No line is lost or duplicated, regardless of when the job stops.
"""

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    make_valid_utf8,
    max_by,
    octet_length,
    regexp_replace,
    split,
    unix_micros,
    when,
    xxhash64,
)

from envtally.files.location import Location, glob_escape
from envtally.files.scratch import ScratchDir
from envtally.files.versions import VERSION_GLOB, VersionedFolder
from envtally.operators.columns import with_column_computed_once, empty_dataframe
from envtally.period import EPOCH, ONE_MICROSECOND
from envtally.schemas import column_names
from envtally.settings import allow_duplicate_json_keys
from envtally.sources.listing import list_files
from envtally.sources.logs import (
    LOAD_ORDER,
    LOG_FILE_NAME,
    is_collected,
    open_logs,
    filter_valid_logs,
    stream_log_lines,
)
from envtally.sources.mounted_files import read_numbered_lines
from envtally.sources.text_files import BATCH_BYTES, file_stream_reader

_LINES_SCHEMA = "source_file string, line_text string"
_PROGRESS_SCHEMA = "source_file string, size_seen bigint, time_seen bigint, taken bigint, checksum bigint"
# Lines compress well but are expensive to parse, so keep files small to balance work across tasks.
_LINES_PER_FILE = 25_000


def follow_logs(
    spark: SparkSession,
    log_root: str,
    spool_folder: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[DataFrame]:
    """Poll a log directory and yield a streaming DataFrame of its lines after each poll.

    Polls once, or repeatedly if ``every`` is an interval such as ``5 minutes``. Process all
    available data before advancing the iterator. A missing directory is treated as empty.
    """
    poll_seconds = pd.Timedelta(every).total_seconds() if every else None
    spool = LogSpool(spark, log_root, spool_folder)
    while True:
        if is_collected(spark, log_root):
            yield stream_log_lines(spark, log_root, batch_bytes)
        else:
            spool.take_new_lines()
            yield spool.stream(batch_bytes)
        if poll_seconds is None:
            return
        time.sleep(poll_seconds)


class LogSpool:
    """Incrementally copies log lines under ``log_root`` into versions under ``spool_folder``."""

    def __init__(self, spark: SparkSession, log_root: str, spool_folder: str) -> None:
        self._spark = spark
        self._logs = Location(spark, log_root)
        self._rounds = VersionedFolder(spark, spool_folder)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        allow_duplicate_json_keys(self._spark)
        lines_glob = f"{glob_escape(self._rounds.root.uri)}/v{VERSION_GLOB}/lines"
        lines = file_stream_reader(self._spark, _LINES_SCHEMA, batch_bytes).parquet(
            lines_glob
        )
        return filter_valid_logs(lines, self._logs.display_path)

    def take_new_lines(self) -> None:
        """Commit a new spool version if any log has changed.

        A final line is deferred until it ends with a line feed. A log that no longer starts with
        its previously consumed lines is treated as rotated and is read from the beginning.
        """
        if not self._logs.is_folder():
            return
        progress = self._progress()
        with ScratchDir(self._spark, "spool") as scratch:
            read_lines = (
                self._read_mounted if self._logs.is_mounted else self._read_remote
            )
            if (lines := read_lines(progress, scratch)) is not None:
                self._add_round(lines, progress, scratch)

    def _progress(self) -> DataFrame:
        if latest_version := self._rounds.current():
            return self._spark.read.schema(_PROGRESS_SCHEMA).parquet(
                glob_escape(f"{latest_version.uri}/progress")
            )
        return empty_dataframe(self._spark, _PROGRESS_SCHEMA)

    def _read_mounted(
        self, progress: DataFrame, scratch: ScratchDir
    ) -> DataFrame | None:
        """Return the changed logs' numbered lines joined with progress, or None if none changed."""
        listing = list_files(self._logs, len(LOAD_ORDER), LOG_FILE_NAME)
        files = filter_valid_logs(listing, self._logs.display_path)
        changed_files = _filter_changed_files(files, progress).select(*listing.columns)
        changed_files = scratch.hold(_with_progress(changed_files, progress))
        return (
            None
            if changed_files.isEmpty()
            else scratch.hold(read_numbered_lines(changed_files))
        )

    def _read_remote(
        self, progress: DataFrame, scratch: ScratchDir
    ) -> DataFrame | None:
        """Like ``_read_mounted``, but for a directory accessible only through Spark's readers."""
        logs = open_logs(self._spark, self._logs.uri, allow_missing=True, line_end="\n")
        min_mtime = (
            _filter_changed_files(logs.files, progress)
            .agg(unix_micros(F.min("modified_at")))
            .first()[0]
        )
        if min_mtime is None:
            return None
        lines = logs.changed_since(EPOCH + min_mtime * ONE_MICROSECOND).numbered_lines(
            scratch
        )
        # Re-derive the join key so that Spark can split a large, skewed log across join tasks.
        return with_column_computed_once(
            _with_progress(lines, progress), "source_file", col("source_file")
        )

    def _add_round(
        self, lines: DataFrame, progress: DataFrame, scratch: ScratchDir
    ) -> None:
        # Carriage returns were preserved to keep byte counts accurate, so split on them here.
        text = col("line_text")
        split_lines = split(regexp_replace(text, r"\r\z", ""), "\r")
        line_texts = when(text.contains("\r"), split_lines).otherwise(
            array(make_valid_utf8(text))
        )
        new_progress = scratch.hold(_compute_progress(lines))
        # Few logs are rotated or end in a partial line. Joining only those avoids shuffling lines.
        rotated_or_partial = new_progress.where("is_unusual").withColumnRenamed(
            "taken", "last"
        )
        line_bounds = scratch.hold(
            rotated_or_partial.select("source_file", "skipped", "last")
        )
        first_line = coalesce("skipped", "taken") + 1
        last_line = coalesce("last", "source_line")
        with self._rounds.next_version_hidden() as staging_dir:
            (
                lines.join(line_bounds, "source_file", "left")
                .where(col("source_line").between(first_line, last_line))
                .select("source_file", explode(line_texts).alias("line_text"))
                .write.option("maxRecordsPerFile", _LINES_PER_FILE)
                .parquet((staging_dir / "lines").uri)
            )
            unchanged_progress = progress.join(new_progress, "source_file", "left_anti")
            merged_progress = unchanged_progress.unionByName(
                new_progress.select(*column_names(_PROGRESS_SCHEMA))
            )
            merged_progress.hint("rebalance").write.parquet(
                (staging_dir / "progress").uri
            )


def _filter_changed_files(files: DataFrame, progress: DataFrame) -> DataFrame:
    file_stats = {"size_seen": col("size"), "time_seen": unix_micros("modified_at")}
    non_empty_files = files.where(col("size") > 0).withColumns(file_stats)
    return non_empty_files.join(progress, ["source_file", *file_stats], "left_anti")


def _with_progress(df: DataFrame, progress: DataFrame) -> DataFrame:
    offsets = progress.select("source_file", "taken", "checksum")
    return df.join(offsets, "source_file", "left").fillna({"taken": 0})


def _compute_progress(lines: DataFrame) -> DataFrame:
    """Compute each log's new progress and its count of already consumed lines (``skipped``).

    ``is_unusual`` flags logs that have been rotated or end in a partial line.
    """
    line_number = col("source_line")
    line_hash = col("line_hash")
    # Allow for a three-byte byte order mark, which the reader strips.
    is_complete = (F.max("size") - F.sum(octet_length("line_text") + 1)).isin(0, 3)
    partial_line_hash = when(is_complete, 0).otherwise(max_by(line_hash, line_number))
    checksum_matches = bit_xor(when(line_number <= col("taken"), line_hash)) == F.max(
        "checksum"
    )
    skipped_count = when(checksum_matches, F.max("taken")).otherwise(0)
    return (
        lines.withColumn("line_hash", xxhash64("source_line", "line_text"))
        .groupBy("source_file")
        .agg(
            skipped_count.alias("skipped"),
            (~is_complete | (skipped_count != F.max("taken"))).alias("is_unusual"),
            F.max("size").alias("size_seen"),
            unix_micros(F.max("modified_at")).alias("time_seen"),
            (count("*") - (~is_complete).cast("int")).alias("taken"),
            bit_xor(line_hash).bitwiseXOR(partial_line_hash).alias("checksum"),
        )
    )
