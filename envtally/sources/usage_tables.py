"""The interface that reports use to read sessions and packages from any storage backend."""

from typing import Protocol

from pyspark.sql import DataFrame

from envtally.period import Period


class UsageTables(Protocol):
    """Implemented by the Parquet store, snapshot directory and SQL database backends."""

    def sessions(self, period: Period | None = None) -> DataFrame:
        """Return all sessions, or only those whose ``event_time`` falls within ``period``."""

    def packages(self, period: Period | None = None) -> DataFrame:
        """Return all package rows, or at least those belonging to sessions within ``period``."""
