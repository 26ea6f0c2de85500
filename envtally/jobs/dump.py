"""Export a log tree's events to a dump and its rejected lines to a quarantine table."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length

from envtally.counters import log_counters
from envtally.files.scratch import ScratchDir
from envtally.files.table import Table
from envtally.operators.events import decode_log_lines, drop_malformed, with_line_status
from envtally.settings import min_scan_partitions
from envtally.sources.dumps import write_dump
from envtally.sources.logs import LOAD_ORDER, LogTree, open_logs

QUARANTINE_SCHEMA = (
    "source_file string, source_line bigint, reason string, line_text string"
)
PART_BYTES = 48 << 20
# Per-row sort overhead on top of the line text: file path, line number and row layout.
_ROW_OVERHEAD_BYTES = 160
# Part numbers have five digits; beyond that, file names would not sort in order.
_MAX_PARTS = 100_000
# Each input split writes a shuffle block per part, so smaller splits would create many tiny blocks.
_PARTS_PER_SPLIT = 4


@dataclass(frozen=True)
class DumpSummary:
    output: str
    files: int
    generated_at: str
    events: int = 0
    bad_lines: int = 0


def dump_log_folder(
    spark: SparkSession,
    log_root: str,
    output: str,
    *,
    max_files: int = 0,
    allow_missing: bool = False,
) -> DumpSummary:
    """Flatten the logs under ``log_root`` into a dump, overwriting any existing one.

    A missing log folder raises an error, or produces an empty dump if ``allow_missing`` is set.
    """
    return dump_logs(open_logs(spark, log_root, allow_missing).first(max_files), output)


def dump_logs(logs: LogTree, output: str, part_bytes: int = PART_BYTES) -> DumpSummary:
    """Write one event per JSON object in ``logs``, with its source file and line number.

    Part files are sorted in load order, so an upload picks the same first event per session as a
    direct load would, wherever the files are copied. Each part is written by one task from at
    most roughly ``part_bytes`` of lines.
    """
    spark = logs.lines.sparkSession
    # Collect metrics in the write tasks, where Spark applies the updates exactly once.
    observation = Observation()
    with ScratchDir(spark, "dump") as scratch:
        lines = logs.numbered_lines(scratch)
        num_parts = _estimate_num_parts(lines, part_bytes)
        decoded = decode_log_lines(_sort_in_load_order(lines, num_parts)).observe(
            observation,
            count_if("is_record").alias("events"),
            count_if(~col("is_record")).alias("bad_lines"),
        )
        # A map task that writes to many partitions buffers all its input, and Spark sizes splits
        # by compressed bytes, so scale the split count with the uncompressed size too.
        with min_scan_partitions(spark, num_parts // _PARTS_PER_SPLIT):
            output_location = write_dump(drop_malformed(decoded), output)
    summary = DumpSummary(
        output=output_location.display_path,
        files=logs.files.count(),
        generated_at=logs.listed_at.isoformat(),
        **observation.get,
    )
    log_counters("dump", **asdict(summary))
    return summary


def _estimate_num_parts(lines: DataFrame, part_bytes: int) -> int:
    total_bytes = (
        lines.agg(F.sum(octet_length("line_text") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    return max(
        lines.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // part_bytes),
    )


def _sort_in_load_order(lines: DataFrame, num_parts: int) -> DataFrame:
    """Sort lines into ``num_parts`` range partitions, capped at ``_MAX_PARTS``.

    ``orderBy`` is limited to the session's shuffle partition count and coalesces partitions by
    compressed size, which for logs is about a tenth of what a task then holds in memory.
    """
    sort_columns = [*LOAD_ORDER, "source_line"]
    return lines.repartitionByRange(
        min(num_parts, _MAX_PARTS), *sort_columns
    ).sortWithinPartitions(*sort_columns)


def quarantine_lines(logs: LogTree, folder: str) -> DataFrame:
    """Append lines a load would reject to the quarantine table in ``folder`` and return the table.

    Quarantined lines are retained after log rotation and are never inserted twice. The line text
    is part of the deduplication key because a new log at the same path reuses line numbers.
    """
    spark = logs.lines.sparkSession
    quarantine = Table(spark, folder, QUARANTINE_SCHEMA)
    quarantine.create_if_absent()
    with ScratchDir(spark, "quarantine") as scratch:
        rejected = (
            with_line_status(logs.numbered_lines(scratch))
            .filter(~col("status").isin("accepted", "blank"))
            .withColumnRenamed("status", "reason")
        )
        join_keys = ["source_file", "source_line", "line_text"]
        quarantine.append(
            rejected.join(quarantine.read(), join_keys, "left_anti").hint("rebalance")
        )
    quarantined = quarantine.read()
    log_counters("quarantine", lines_held=quarantined.count())
    return quarantined
