"""Event dumps: flat events as JSON Lines, the format used to transfer them between sites.

A dump path refers to a file, a directory, or a ``.parquet`` table holding the collected lines of
many dumps. Batch and streaming reads both scan directories recursively, skipping hidden files and
any superseded or incomplete versions left by ``write_dump``.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from envtally.files.location import Location, glob_escape
from envtally.files.scratch import ScratchDir
from envtally.files.versions import VERSION_GLOB, VersionedFolder
from envtally.operators.events import decode_dump_lines, drop_malformed
from envtally.operators.name_set import NameSet
from envtally.schemas import SNAPSHOT_SCHEMAS, column_names
from envtally.settings import allow_duplicate_json_keys
from envtally.sources.tables import is_table, read_table, stream_table
from envtally.sources.text_files import (
    BATCH_BYTES,
    file_stream_reader,
    line_columns,
    number_lines,
    scan_text,
    with_row_id,
)

_EVENTS_SCHEMA = SNAPSHOT_SCHEMAS["flat_events"]


def write_dump(events: DataFrame, path: str) -> Location:
    """Write events as JSON with sorted keys and explicit nulls, replacing any previous dump."""
    df = events.select(*column_names(_EVENTS_SCHEMA)).withColumnRenamed(
        "raw_timestamp", "timestamp"
    )
    versions = VersionedFolder(events.sparkSession, path)
    with versions.next_version_hidden() as staging_dir:
        df.select(*sorted(df.columns)).write.json(
            staging_dir.uri, ignoreNullFields=False
        )
    return versions.require_current()


def read_written_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output of ``write_dump``. This fast path skips the unneeded validation."""
    version = VersionedFolder(spark, path).require_current()
    reader = spark.read.schema(_EVENTS_SCHEMA.replace("raw_timestamp", "timestamp"))
    events = reader.json(glob_escape(version.uri), mode="FAILFAST")
    return events.withColumnRenamed("timestamp", "raw_timestamp")


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read dump lines with their position, which a load uses to pick a session's first record."""
    return with_row_id(_read_lines(spark, path))


def read_dump_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as typed records, with ``dump_file`` and ``line_no``.

    Blank and malformed lines are skipped.
    """
    lines = _read_lines(spark, path)
    if "line_no" not in lines.columns:
        lines = number_lines(
            lines, "dump_file", "line_no", ScratchDir(spark, "dump_lines")
        )
    return drop_malformed(decode_dump_lines(lines))


def stream_dump_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from existing and new dump files. New files must appear atomically."""
    dump = _open_dump(spark, path)
    if is_table(dump.uri):
        return stream_table(spark, dump.uri, "dump_lines", batch_bytes)
    return _current_version_lines(
        scan_text(dump, file_stream_reader(spark, "value string", batch_bytes)), dump
    )


def stream_dump_events(spark: SparkSession, path: str) -> DataFrame:
    """Stream flat events from dump files, dropping those with a null environment or user."""
    events = drop_malformed(decode_dump_lines(stream_dump_lines(spark, path)))
    return events.dropna(subset=["env_name", "user_id"])


def _open_dump(spark: SparkSession, path: str) -> Location:
    dump = Location(spark, path)
    if not dump.exists():
        raise FileNotFoundError(f"no event dump at {dump.display_path}")
    allow_duplicate_json_keys(spark)
    return dump


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    dump = _open_dump(spark, path)
    if is_table(dump.uri):
        return read_table(spark, dump.uri, "dump_lines")
    return _current_version_lines(scan_text(dump), dump)


def _current_version_lines(scan: DataFrame, dump: Location) -> DataFrame:
    version = regexp_extract("dump_file", rf"(?s)(.*/v{VERSION_GLOB})/", 1)
    lines = scan.select(*line_columns("dump_file")).withColumn("version", version)
    return _stale_versions(dump).discard(lines, "version").drop("version")


def _stale_versions(dump: Location) -> NameSet:
    """Return the paths of version directories that are siblings of a current version.

    Where there is no current version, directories with version-like names are ordinary input.
    """
    stale_paths = []
    for depth in count():
        if not any(dump.names_descending("*/" * depth + "*")):
            return NameSet.of(stale_paths)
        version_dirs = dump.names_descending("*/" * depth + f"v{VERSION_GLOB}")
        for parent in {name.rpartition("/")[0] for name in version_dirs}:
            versions = VersionedFolder(dump.spark, f"{dump.uri}/{parent}")
            if current := versions.current():
                stale_names = (
                    name for name in versions.newest_first() if name != current.name
                )
                stale_paths += [
                    f"{versions.root.display_path}/{name}" for name in stale_names
                ]
