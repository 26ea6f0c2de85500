"""Distributed file listing for directory trees."""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis

from envtally.files.location import Location, glob_escape
from envtally.sources.text_files import source_path_column


def list_files(root: Location, depth: int, file_name: str) -> DataFrame:
    """List the files named ``file_name`` that are ``depth`` directories below ``root``.

    Returns ``source_file``, ``size`` and ``modified_at``. A mounted tree is walked breadth-first,
    with each level's directories distributed across tasks. Any other tree is listed by Spark's
    file source, which skips empty files and also returns more deeply nested ones.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def list_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for directory in batch["path"].to_pylist():
                paths = [
                    entry.path for entry in os.scandir(directory) if entry.is_dir()
                ]
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = (
                os.path.join(directory, file_name)
                for directory in batch["path"].to_pylist()
            )
            if stats := {path: os.stat(path) for path in paths if os.path.isfile(path)}:
                sizes = [stat.st_size for stat in stats.values()]
                mtimes = [stat.st_mtime_ns // 1_000_000 for stat in stats.values()]
                yield pa.record_batch(
                    {"source_file": list(stats), "size": sizes, "millis": mtimes}
                )

    spark = root.spark
    if not root.is_mounted:
        reader = spark.read.format("binaryFile").options(pathGlobFilter=file_name)
        return reader.load(
            glob_escape(root.uri) + "/*" * depth, recursiveFileLookup=True
        ).select(
            source_path_column().alias("source_file"),
            col("length").alias("size"),
            col("modificationTime").alias("modified_at"),
        )
    dirs = spark.range(1, numPartitions=1).select(lit(root.display_path).alias("path"))
    for _ in range(depth):
        subdirs = dirs.mapInArrow(list_subdirs, "path string")
        dirs = subdirs.repartition(spark.sparkContext.defaultParallelism, "path")
    return dirs.mapInArrow(
        stat_files, "source_file string, size long, millis long"
    ).select("source_file", "size", timestamp_millis("millis").alias("modified_at"))
