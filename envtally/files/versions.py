"""Versioned output directories with atomic, non-destructive overwrites.

An in-place overwrite deletes the old data before the new data is complete. Instead, each write
goes to the next numbered subdirectory and becomes visible only once its commit marker exists. A
failed job leaves the previous version current, and queries still reading that version can finish.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import SparkSession

from envtally.files.location import Location

_VERSION_DIGITS = 8
_COMMIT_MARKER = "_PUBLISHED"
# Valid as both a glob pattern and a regular expression.
VERSION_GLOB = "[0-9]" * _VERSION_DIGITS


class VersionedFolder:
    """A directory of versions ``v00000001``, ``v00000002``, ... that assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str, prefix: str = "v") -> None:
        self.root = Location(spark, path)
        self._prefix = prefix

    def newest_first(self) -> Iterator[str]:
        """Return all version names, including uncommitted ones, newest first."""
        return self.root.names_descending(self._prefix + VERSION_GLOB)

    def current(self) -> Location | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for name in self.newest_first():
            version = self.root / name
            if (version / _COMMIT_MARKER).exists():
                return version
        return None

    def require_current(self) -> Location:
        version = self.current()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been published in {self.root.display_path}"
            )
        return version

    @staticmethod
    def note(version: Location) -> dict:
        """Return the metadata stored in a version's commit marker."""
        return json.loads((version / _COMMIT_MARKER).read_text() or "{}")

    def start_empty(self) -> None:
        """Commit an empty version 0, which never supersedes another. Safe to call concurrently."""
        with suppress(FileExistsError):
            self.publish(self._numbered(0))

    def unused_version(self) -> Location:
        return self._numbered(
            int(next(self.newest_first(), "0").removeprefix(self._prefix)) + 1
        )

    def _numbered(self, number: int) -> Location:
        return self.root / f"{self._prefix}{number:0{_VERSION_DIGITS}d}"

    @staticmethod
    def publish(version: Location, metadata: dict | None = None) -> None:
        (version / _COMMIT_MARKER).create(json.dumps(metadata or {}, sort_keys=True))

    @contextmanager
    def next_version(self) -> Iterator[Location]:
        """Yield a new version directory and commit it if the block succeeds."""
        version = self.unused_version()
        yield version
        self.publish(version)

    @contextmanager
    def next_version_hidden(self) -> Iterator[Location]:
        """Like ``next_version``, but safe for streaming readers, which ignore commit markers.

        Data is written to a staging directory hidden from Spark, which is renamed once complete.
        """
        staging_dir = self.root / f"_draft_{uuid.uuid4().hex}"
        yield staging_dir
        self.publish(staging_dir)
        staging_dir.rename(self.unused_version())


class Bookmark:
    """Persists a job's progress as a small JSON object."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = VersionedFolder(spark, path)

    def load(self) -> dict:
        version = self._folder.current()
        return json.loads((version / "state.json").read_text()) if version else {}

    def save(self, state: dict) -> None:
        with self._folder.next_version() as version:
            (version / "state.json").create(json.dumps(state, sort_keys=True))
