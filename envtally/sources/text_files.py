"""Read text files in splits so that a large file is processed by many tasks in parallel.

Spark's text source does not provide line numbers. Lines within a file are instead ordered by the
byte offset of their split (``split_start``) and their read order within the task (``row_id``).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from envtally.files.location import Location, glob_escape
from envtally.files.scratch import ScratchDir
from envtally.functions.paths import uri_to_path

BATCH_BYTES = 64 << 30


def to_glob_pattern(location: Location) -> str:
    """Convert a location to a glob. File streams accept directories or globs, not file paths."""
    pattern = glob_escape(location.uri)
    return pattern if location.is_folder() else f"{pattern}{{}}"


def scan_text(
    location: Location, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read the lines of a file, or of all files under a directory, into the ``value`` column."""
    if location.name.startswith(("_", ".")) and not location.is_folder():
        raise ValueError(
            f"Spark would take {location.name} for a hidden file and read nothing"
        )
    reader = stream_reader or location.spark.read.schema("value string")
    return reader.text(to_glob_pattern(location), recursiveFileLookup=True)


def file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader whose micro-batches each contain at least one whole file.

    The file age limit is effectively disabled. By default, Spark skips files that are more than a
    week older than the newest file.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def source_path_column() -> Column:
    """Return the source file path of each row in a file scan."""
    return uri_to_path(col("_metadata.file_path"))


def line_columns(file_col: str) -> list[Column]:
    """Return a text scan's path (aliased to ``file_col``), ``split_start`` and ``line_text``."""
    return [
        source_path_column().alias(file_col),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    ]


def with_row_id(lines: DataFrame) -> DataFrame:
    """Add ``row_id`` to lines read directly from a text scan. Return other inputs unchanged."""
    if "split_start" not in lines.columns:
        return lines
    return lines.withColumn("row_id", monotonically_increasing_id())


def number_lines(
    lines: DataFrame, file_col: str, line_number_col: str, scratch: ScratchDir
) -> DataFrame:
    """Replace ``split_start`` with the 1-based physical line number in ``line_number_col``.

    Only one row per split is shuffled to compute each split's line number offset. The lines are
    materialized first because a file that is still growing could change between reads.
    """
    materialized_df = scratch.hold(with_row_id(lines))
    split_stats = materialized_df.groupBy(file_col, "split_start").agg(
        count("*").alias("size"), F.max("row_id").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(file_col).orderBy("split_start")
    )
    split_offsets = scratch.hold(
        split_stats.select(
            file_col, "split_start", (cumulative_count - col("last")).alias("shift")
        )
    )
    return (
        materialized_df.join(split_offsets, [file_col, "split_start"])
        .withColumn(line_number_col, col("row_id") + col("shift"))
        .drop("split_start", "row_id", "shift")
    )
