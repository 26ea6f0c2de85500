"""Versioned Parquet tables that support appends, full overwrites and partition overwrites.

A partition is identified by its directory name, such as ``month=2025-01-01``, and belongs to
exactly one version. The latest commit marker maps each rewritten partition to its version, with a
wildcard entry for all other partitions.
"""

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from envtally.files.location import Location, glob_escape
from envtally.files.versions import VersionedFolder
from envtally.schemas import column_names
from envtally.settings import microsecond_timestamps

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION = "version"
_WILDCARD_PARTITION = "*"


class Table:
    """A Parquet table with an explicit schema. Rows within each file are sorted by ``sort_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, path, f"{_VERSION}=")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def create_if_absent(self) -> None:
        if self.folder.current() is not None:
            return
        if legacy_version := VersionedFolder(
            self.spark, self.folder.root.uri
        ).current():
            raise ValueError(
                f"rename {legacy_version.display_path} to {_VERSION}={legacy_version.name[1:]}"
            )
        self.folder.start_empty()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        Within a query, Spark treats scans of the same directories as identical. Materialize a
        snapshot taken before an append if you need to compare it with one taken afterwards.
        """
        current = self.folder.require_current()
        version_map = self._homes(current)
        older_partitions = self._partitions(
            version_map, set(version_map.values()) - {current.name}
        )
        reader = self.spark.read.schema(f"{self.schema}, {_VERSION} string")
        paths = map(glob_escape, [current.uri, *older_partitions.values()])
        return (
            reader.option("basePath", self.folder.root.uri)
            .parquet(*paths)
            .drop(_VERSION)
        )

    def partitions(self) -> dict[str, str]:
        """Map each partition to its directory. An unpartitioned table has one, named ``""``."""
        version_map = self._homes(self.folder.require_current())
        return self._partitions(version_map, set(version_map.values()))

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        segments = (
            concat(
                lit(f"{name}="), coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            )
            for name in self.partition_by
        )
        return concat_ws("/", *segments)

    def file_sizes(self) -> dict[str, list[int]]:
        """Map each partition to the sizes of its data files, in bytes."""
        return {
            name: Location(self.spark, path).file_sizes("[^_.]*.parquet")
            for name, path in self.partitions().items()
        }

    def superseded(self) -> list[str]:
        """List directories the table no longer references, which a retention policy may expire."""
        current, unreferenced = self.folder.require_current(), []
        version_map = self._homes(current)
        for version in (
            name for name in self.folder.newest_first() if name < current.name
        ):
            names = self._names_in(version) if version in version_map.values() else [""]
            unreferenced += [
                f"{version}/{name}"
                for name in names
                if _get_partition_version(version_map, name) != version
            ]
        return sorted(
            f"{self.folder.root.display_path}/{path}".rstrip("/")
            for path in unreferenced
        )

    def append(self, df: DataFrame) -> None:
        """Append each row to the version that currently holds its partition."""
        version_map = self._homes(self.folder.require_current())
        version_numbers = {
            name: version.removeprefix(f"{_VERSION}=")
            for name, version in version_map.items()
        }
        target_version = coalesce(
            self._by_partition(version_numbers),
            lit(version_numbers[_WILDCARD_PARTITION]),
        )
        self._write(df.withColumn(_VERSION, target_version), self.folder.root, _VERSION)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from this table."""
        with self.folder.next_version() as version:
            self._write(df, version)

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically overwrite the given partitions, leaving all others untouched.

        ``transform`` receives their rows and must not move any row to a different partition.
        """
        version_map = self._homes(self.folder.require_current())
        version = self.folder.unused_version()
        self._write(
            transform(self.read().filter(self.partition_name().isin(*partitions))),
            version,
        )
        self.folder.publish(
            version, version_map | dict.fromkeys(partitions, version.name)
        )

    def compact(self, target_file_bytes: int) -> None:
        """Compact partitions that have multiple files smaller than half the target file size."""

        def repartition_by_bucket(df: DataFrame) -> DataFrame:
            bucket = pmod(xxhash64(*df.columns), self._by_partition(target_file_counts))
            return df.repartition(
                sum(target_file_counts.values()), *self.partition_by, bucket
            )

        # Compacted files compress better, so they may end up small enough to need another pass.
        while target_file_counts := {
            name: min(len(sizes) - 1, -(-sum(sizes) // target_file_bytes))
            for name, sizes in self.file_sizes().items()
            if sum(2 * size < target_file_bytes for size in sizes) > 1
        }:
            self.rewrite(target_file_counts, repartition_by_bucket)

    def _homes(self, current: Location) -> dict[str, str]:
        return self.folder.note(current) or {_WILDCARD_PARTITION: current.name}

    def _names_in(self, version: str) -> list[str]:
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return (
            list((self.folder.root / version).names_descending(pattern))
            if pattern
            else [""]
        )

    def _partitions(
        self, version_map: Mapping[str, str], versions: set[str]
    ) -> dict[str, str]:
        return {
            name: f"{self.folder.root.uri}/{version}/{name}"
            for version in sorted(versions)
            for name in self._names_in(version)
            if _get_partition_version(version_map, name) == version
        }

    def _by_partition(self, values: Mapping[str, str | int]) -> Column:
        lookup_map = create_map(
            *(lit(item) for pair in values.items() for item in pair)
        )
        return try_element_at(lookup_map, self.partition_name())

    def _write(
        self, df: DataFrame, output_dir: Location, *leading_partition_cols: str
    ) -> None:
        partition_cols = [*leading_partition_cols, *self.partition_by]
        df = df.select(*leading_partition_cols, *column_names(self.schema))
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        # Use a random attempt ID: a killed job leaves completed task output in the staging
        # directory, and Hadoop would commit it with the next job that has the same ID.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        with microsecond_timestamps(df.sparkSession):
            df.write.options(**write_options).parquet(
                output_dir.uri, "append", partition_cols or None
            )


def _get_partition_version(version_map: Mapping[str, str], partition: str) -> str:
    return version_map.get(partition, version_map[_WILDCARD_PARTITION])
