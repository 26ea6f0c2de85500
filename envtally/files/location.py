"""Path operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from envtally.settings import microsecond_timestamps


def glob_escape(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = _to_hadoop_path(spark, str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    @property
    def display_path(self) -> str:
        """The path as recorded in data, with the scheme omitted for local files."""
        return re.sub(r"\Afile:/+", "/", self.uri)

    @property
    def is_mounted(self) -> bool:
        """Whether ``display_path`` is a local file system path."""
        return self.uri.startswith("file:")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Return the relative paths that match a glob pattern, in descending order."""
        return (self._name_of(status) for status in reversed(self._glob(pattern)))

    def file_sizes(self, pattern: str) -> list[int]:
        return [status.getLen() for status in self._glob(pattern)]

    def modification_times(self, pattern: str) -> dict[str, float]:
        """Map each matching path to its file system modification time, in epoch seconds."""
        return {
            self._name_of(s): s.getModificationTime() / 1000
            for s in self._glob(pattern)
        }

    def _glob(self, pattern: str) -> Sequence:
        glob_path = _to_hadoop_path(self.spark, f"{glob_escape(self.uri)}/{pattern}")
        return self._fs.globStatus(glob_path) or []

    def _name_of(self, status) -> str:
        return status.getPath().toString().removeprefix(self.uri).lstrip("/")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename to ``target``, raising ``FileExistsError`` rather than overwriting it."""
        if target.exists():
            raise FileExistsError(target.display_path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.display_path} to {target.display_path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def write_and_read_parquet(df: DataFrame, output_dir: Location) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    with microsecond_timestamps(df.sparkSession):
        df.write.parquet(output_dir.uri)
    return output_dir.spark.read.schema(df.schema).parquet(glob_escape(output_dir.uri))
