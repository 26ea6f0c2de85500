"""The tree of import logs: one file ``ROOT/ENV/USER/imports.jsonl`` per environment and user.

A log folder holds either that tree, or the tables ``log_files.parquet`` and ``log_lines.parquet``
into which the tree under ``/logs`` was collected. Many millions of small files call for the latter.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit

from envtally.files.location import Location, glob_escape
from envtally.files.scratch import ScratchDir
from envtally.functions.paths import get_path_segment_from_end
from envtally.operators.columns import with_column_computed_once, empty_dataframe
from envtally.operators.name_set import NameSet
from envtally.operators.numbering import add_row_numbers
from envtally.period import utc_now
from envtally.settings import allow_duplicate_json_keys, batched_file_listing
from envtally.sources.listing import list_files
from envtally.sources.tables import read_table, stream_table, table_path
from envtally.sources.text_files import BATCH_BYTES, line_columns, number_lines

LOG_FILE_NAME = "imports.jsonl"
COLLECTED_ROOT = "/logs"
LOAD_ORDER = ["env_name", "path_user"]

# The path glob stops at the user directories, so that Spark lists their contents in parallel.
# Recursive lookup disables partition discovery for directories named like ``a=b``.
_SCAN_OPTIONS = {"pathGlobFilter": LOG_FILE_NAME, "recursiveFileLookup": "true"}


def _env_and_user_from_path() -> tuple[Column, Column]:
    return get_path_segment_from_end(col("source_file"), 3), get_path_segment_from_end(
        col("source_file"), 2
    )


def filter_valid_logs(df: DataFrame, root: str) -> DataFrame:
    """Keep rows whose ``source_file`` is a valid log path; add ``env_name`` and ``path_user``."""
    env, user = _env_and_user_from_path()
    expected_path = concat_ws("/", lit(root.rstrip("/")), env, user, lit(LOG_FILE_NAME))
    valid_df = df.filter(
        (col("source_file") == expected_path) & (env != "") & (user != "")
    )
    return valid_df.withColumns({"env_name": env, "path_user": user})


@dataclass(frozen=True)
class LogTree:
    """The valid log files under ``root`` and their lines, as of ``listed_at``."""

    root: str
    listing: DataFrame
    scan: DataFrame
    listed_at: datetime

    @property
    def files(self) -> DataFrame:
        return filter_valid_logs(self.listing, self.root)

    @property
    def lines(self) -> DataFrame:
        return filter_valid_logs(self.scan, self.root)

    def in_load_order(self) -> DataFrame:
        """Return the files with a ``load_order`` row number, ordered by environment, then user."""
        return add_row_numbers(
            self.files.select("source_file", *LOAD_ORDER), LOAD_ORDER, "load_order"
        )

    def first(self, max_files: int) -> LogTree:
        """Keep the first ``max_files`` files in load order, or all files if it is zero or less."""
        if max_files <= 0:
            return self
        first_files = self.files.orderBy(*LOAD_ORDER).limit(max_files)
        max_sort_key = first_files.agg(F.max(array(*LOAD_ORDER))).first()[0]
        return self._only(array(*_env_and_user_from_path()) <= lit(max_sort_key))

    def changed_since(self, watermark: datetime) -> LogTree:
        """Keep only the files modified at or after ``watermark``."""
        return self._only(col("modified_at") >= watermark)

    def numbered_lines(self, scratch: ScratchDir) -> DataFrame:
        """Return the lines with their physical ``source_line``, valid while ``scratch`` exists."""
        return self.lines

    def _only(self, predicate: Column) -> LogTree:
        paths = NameSet.from_column(self.files.filter(predicate), "source_file")
        scan = paths.keep(self.scan, "source_file")
        return replace(self, listing=self.listing.filter(predicate), scan=scan)


class _LogFolder(LogTree):
    """A log tree read directly from the raw files, whose lines have no line numbers.

    Both ``files`` and ``lines`` include the file's ``size`` and ``modified_at``.
    """

    @property
    def lines(self) -> DataFrame:
        return filter_valid_logs(
            with_column_computed_once(self.scan, "source_file", col("source_file")),
            self.root,
        )

    def numbered_lines(self, scratch: ScratchDir) -> DataFrame:
        return number_lines(self.lines, "source_file", "source_line", scratch)

    def _only(self, predicate: Column) -> LogTree:
        """Filter on file metadata only, so Spark prunes non-matching files without opening them."""
        return replace(
            self,
            listing=self.listing.filter(predicate),
            scan=self.scan.filter(predicate),
        )


def is_collected(spark: SparkSession, log_dir: str) -> bool:
    return Location(spark, table_path(log_dir, "log_lines")).exists()


def open_logs(
    spark: SparkSession,
    log_dir: str,
    allow_missing: bool = False,
    line_end: str | None = None,
) -> LogTree:
    """Open the logs in ``log_dir``. If it is missing, raise unless ``allow_missing`` is set.

    An allowed missing directory gives an empty tree. ``line_end`` is the line separator for raw
    files; by default LF, CR and CRLF are all accepted.
    """
    location = Location(spark, log_dir)
    listed_at = utc_now()
    if not allow_missing and not location.exists():
        raise FileNotFoundError(f"no log folder at {location.display_path}")
    allow_duplicate_json_keys(spark)
    if is_collected(spark, log_dir):
        listing = read_table(spark, table_path(log_dir, "log_files"), "log_files")
        lines = read_table(spark, table_path(log_dir, "log_lines"), "log_lines")
        return LogTree(
            COLLECTED_ROOT, listing.filter("is_file").drop("is_file"), lines, listed_at
        )
    return _LogFolder(
        location.display_path, *_read_folder(location, line_end), listed_at
    )


def stream_log_lines(
    spark: SparkSession, log_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the lines of a collected log tree as new files arrive in its ``log_lines`` table."""
    if not is_collected(spark, log_dir):
        raise ValueError(
            "a file stream would miss lines appended to logs; use follow_logs"
        )
    allow_duplicate_json_keys(spark)
    lines = stream_table(
        spark, table_path(log_dir, "log_lines"), "log_lines", batch_bytes
    )
    return filter_valid_logs(lines, COLLECTED_ROOT)


def _read_folder(root: Location, line_end: str | None) -> tuple[DataFrame, DataFrame]:
    reader = root.spark.read.schema("value string").options(**_SCAN_OPTIONS)
    try:
        with batched_file_listing(root.spark):
            scan = reader.text(f"{glob_escape(root.uri)}/*/*", lineSep=line_end)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files_schema = "source_file string, size bigint, modified_at timestamp"
        lines_schema = f"{files_schema}, split_start bigint, line_text string"
        return empty_dataframe(root.spark, files_schema), empty_dataframe(
            root.spark, lines_schema
        )
    return list_files(root, len(LOAD_ORDER), LOG_FILE_NAME), scan.select(
        *line_columns("source_file"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_modification_time").alias("modified_at"),
    )
