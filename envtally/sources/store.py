"""Parquet store for the sessions, packages and audit log tables, under one root directory.

Parquet does not enforce unique keys, so every insert is an anti-join followed by an append. This
is idempotent, so it can be retried after any failure. A writer lock prevents concurrent writes
between the two steps.

The sessions and packages tables share two partition columns:

``event_month``
    The month of the session. Time-range reports use it for partition pruning on both tables.
    It is null for orphan package rows, which were restored without their session.
``day_keyed``
    Whether the key is the hash of the row's own day, environment and user. Such a key can only
    collide within its month. Keys generated any other way could collide in any month, so a load
    checks its keys against those once, and otherwise reads only the months in its input.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    trunc,
    when,
)

from envtally import schemas
from envtally.files.guard import WriterLock
from envtally.files.location import Location
from envtally.files.scratch import ScratchDir
from envtally.files.table import NULL_PARTITION, Table
from envtally.files.versions import Bookmark
from envtally.functions.days import utc_day, utc_month
from envtally.functions.keys import build_session_key
from envtally.period import Period, utc_now
from envtally.sources.catalog import CatalogEntry

TABLES = ("env_sessions", "env_packages", "ingest_runs")
PARTITION_COLUMNS = ["event_month", "day_keyed"]
TARGET_FILE_BYTES = 128 << 20
_PARTITION_SCHEMA = "event_month date, day_keyed boolean"
_ORPHAN_PARTITION = f"event_month={NULL_PARTITION}/day_keyed=false"


def _with_partition_columns(sessions: DataFrame) -> DataFrame:
    is_day_key = col("event_hash").eqNullSafe(build_session_key(utc_day("event_time")))
    return sessions.withColumns(
        {"event_month": utc_month("event_time"), "day_keyed": is_day_key}
    )


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance rows to write few files per partition, splitting large partitions across tasks.

    Rows with a null month, which may be all of them, are distributed by key to avoid skew.
    """
    salt = when(col("event_month").isNull(), col("event_hash"))
    return df.withColumn("stray_key", salt).hint(
        "rebalance", *PARTITION_COLUMNS, "stray_key"
    )


def _month_filter(months: Collection[date]) -> Column:
    date_literals = ", ".join(f"DATE '{month.isoformat()}'" for month in sorted(months))
    return expr(f"event_month IN ({date_literals})") if months else lit(False)


def _period_partition_filter(period: Period) -> Column:
    first_month, last_month = (
        bound.date().replace(day=1).isoformat() for bound in (period.start, period.end)
    )
    return expr(
        f"event_month BETWEEN DATE '{first_month}' AND DATE '{last_month}' OR event_month IS NULL"
    )


class Store:
    """The Parquet store under ``root``. Missing tables are created on initialization."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._guard = WriterLock(self.root / "writers")
        self._sessions = self._by_month(
            "env_sessions", schemas.SESSIONS_SCHEMA, "env_name", "event_time"
        )
        self._packages = self._by_month(
            "env_packages", schemas.PACKAGES_SCHEMA, "event_hash"
        )
        self._runs = Table(spark, f"{self.root.uri}/ingest_runs", schemas.RUNS_SCHEMA)
        for table in self._tables():
            table.create_if_absent()

    def _by_month(self, name: str, schema: str, *sort_by: str) -> Table:
        path = f"{self.root.uri}/{name}"
        return Table(
            self.spark,
            path,
            f"{schema}, {_PARTITION_SCHEMA}",
            PARTITION_COLUMNS,
            sort_by,
        )

    def _tables(self) -> list[Table]:
        return [self._sessions, self._packages, self._runs]

    # Reads

    def sessions(self, period: Period | None = None) -> DataFrame:
        df = self._sessions.read()
        if period:
            df = df.filter(
                _period_partition_filter(period) & period.contains("event_time")
            )
        return df.drop(*PARTITION_COLUMNS)

    def packages(self, period: Period | None = None) -> DataFrame:
        df = self._packages.read()
        if period:
            df = df.filter(_period_partition_filter(period))
        return df.drop(*PARTITION_COLUMNS)

    def runs(self) -> DataFrame:
        return self._runs.read()

    def bookmark(self, name: str) -> Bookmark:
        return Bookmark(self.spark, f"{self.root.uri}/bookmarks/{name}")

    def file_counts(self) -> dict[str, int]:
        """Return the number of data files in each table."""
        counts = (
            sum(map(len, table.file_sizes().values())) for table in self._tables()
        )
        return dict(zip(TABLES, counts))

    def superseded(self) -> list[str]:
        """List directories superseded by deletes and compactions. The store never removes them."""
        return [path for table in self._tables() for path in table.superseded()]

    # Catalog registration

    @property
    def database(self) -> str | None:
        """The catalog database in which the store was most recently registered."""
        return next(iter(self._databases()), None)

    def register(self, database: str) -> None:
        """Register the tables in a catalog database. Any instance then refreshes them on write."""
        for table in self._tables():
            CatalogEntry(table, database).register()
        if database != self.database:
            databases = dict.fromkeys([database, *self._databases()])
            self.bookmark("catalog").save({"databases": list(databases)})

    def _databases(self) -> list[str]:
        return self.bookmark("catalog").load().get("databases", [])

    # Inserts

    def writing(self, wait_seconds: float = 0) -> AbstractContextManager[None]:
        """Hold the writer lock across several operations. Single writes acquire it automatically.

        Raises ``WriterLockError`` if another job still holds the lock after ``wait_seconds``.
        """
        return self._guard.hold(wait_seconds)

    def add_sessions(self, sessions: DataFrame) -> None:
        """Insert sessions whose key is not already stored. Input keys must be unique."""
        self._insert(
            self._sessions, _with_partition_columns(sessions), ["event_hash"], lit(True)
        )

    def add_packages(
        self, packages: DataFrame, months: Collection[date] | None = None
    ) -> None:
        """Insert the distinct package rows that are new and belong to a stored session.

        If ``months`` is given, every key must be the day key of a day in those months. Package rows
        are partitioned by their session's month, so only the matched months are scanned for
        existing rows.
        """
        with self.writing(), ScratchDir(self.spark, "packages") as scratch:
            partition_filter = (
                lit(True) if months is None else self._able_to_hold(packages, months)
            )
            session_partitions = (
                self._sessions.read()
                .filter(partition_filter)
                .select("event_hash", *PARTITION_COLUMNS)
            )
            joined_df = scratch.hold(packages.join(session_partitions, "event_hash"))
            in_matched_months = _month_filter(
                joined_df.agg(collect_set("event_month")).first()[0]
            )
            partition_filter &= in_matched_months | col("event_month").isNull()
            self._insert(
                self._packages, joined_df, schemas.PACKAGE_KEY, partition_filter
            )

    def add_days(
        self, sessions: DataFrame, packages: DataFrame, months: Collection[date]
    ) -> None:
        """Insert day-keyed sessions for the given months, followed by their packages.

        Package rows include the ``day`` of their key, which avoids a join to all sessions.
        Only keys already stored with an event time on a different day need a lookup.
        """
        partition_values = {
            "event_month": utc_month("event_time"),
            "day_keyed": lit(True),
        }
        with self.writing():
            partition_filter = self._able_to_hold(sessions, months)
            non_day_keyed_df = self._sessions.read().filter(
                partition_filter & ~col("day_keyed")
            )
            self._insert(
                self._sessions,
                sessions.withColumns(partition_values),
                ["event_hash"],
                partition_filter,
            )
            joined_df = (
                packages.join(
                    non_day_keyed_df.select("event_hash", *PARTITION_COLUMNS),
                    "event_hash",
                    "left",
                )
                .withColumn(
                    "event_month", coalesce("event_month", trunc("day", "month"))
                )
                .fillna({"day_keyed": True})
            )
            self._insert(
                self._packages, joined_df, schemas.PACKAGE_KEY, partition_filter
            )

    def add_runs(self, runs: DataFrame) -> None:
        """Append audit rows, assigning each the maximum stored id plus its 1-based ``run_no``."""
        with self.writing():
            last_id = self.runs().agg(coalesce(F.max("id"), lit(0))).scalar()
            audit_df = runs.withColumns(
                {"id": last_id + col("run_no"), "run_at": lit(utc_now())}
            )
            self._append(self._runs, audit_df)

    # Overwrites, deletes and compaction

    def restore(
        self,
        sessions: DataFrame | None = None,
        packages: DataFrame | None = None,
        runs: DataFrame | None = None,
    ) -> Store:
        """Overwrite tables with the given rows, for example from a backup or a migration."""
        with self.writing():
            if sessions is not None:
                self._replace(
                    self._sessions,
                    _repartition_for_write(_with_partition_columns(sessions)),
                )
            if packages is not None:
                session_partitions = self._sessions.read().select(
                    "event_hash", *PARTITION_COLUMNS
                )
                joined_df = packages.join(
                    session_partitions, "event_hash", "left"
                ).fillna({"day_keyed": False})
                self._replace(self._packages, _repartition_for_write(joined_df))
            if runs is not None:
                self._replace(self._runs, runs)
        return self

    def delete_packages(
        self, add_columns: Callable[[DataFrame], DataFrame], condition: Column
    ) -> int:
        """Atomically delete the package rows matching ``condition`` and return their count.

        ``add_columns`` adds the columns that the condition references. Only partitions containing
        deleted rows are rewritten.
        """
        should_delete = condition.eqNullSafe(True)
        with self._changing(self._packages) as table:
            matched_df = add_columns(table.read()).filter(should_delete)
            partition = table.partition_name()
            deleted_count, affected_partitions = matched_df.agg(
                count("*"), collect_set(partition)
            ).first()
            if deleted_count:
                table.rewrite(
                    affected_partitions,
                    lambda df: add_columns(df).filter(~should_delete),
                )
        return deleted_count

    def delete_sessions(self, condition: Column, period: Period | None = None) -> int:
        """Delete the sessions where ``condition`` is true (not null) and return their count.

        If ``period`` is given, all matching sessions must fall within it. The condition is
        evaluated only once because it may depend on the current time. Packages are deleted first
        so that an interruption leaves no orphan rows. Only affected partitions are rewritten.
        """

        def drop_deleted_rows(df: DataFrame) -> DataFrame:
            return _repartition_for_write(
                df.join(keys_to_delete, "event_hash", "left_anti")
            )

        with self.writing(), ScratchDir(self.spark, "delete") as scratch:
            candidates_df = self._sessions.read().filter(
                _period_partition_filter(period) if period else "true"
            )
            partition = self._sessions.partition_name().alias("partition")
            keys_to_delete = scratch.hold(
                candidates_df.filter(condition).select("event_hash", partition)
            )
            deleted_count, affected_partitions = keys_to_delete.agg(
                count("*"), collect_set("partition")
            ).first()
            if deleted_count:
                for table in (self._packages, self._sessions):
                    with self._changing(table):
                        table.rewrite(
                            {*affected_partitions, _ORPHAN_PARTITION}, drop_deleted_rows
                        )
        return deleted_count

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the small files from frequent loads into files of about ``target_file_bytes``."""
        for table in self._tables():
            with self._changing(table):
                table.compact(target_file_bytes)

    def _able_to_hold(self, keys_df: DataFrame, months: Collection[date]) -> Column:
        """Build a filter for partitions that may already contain day keys of the given months."""
        collision_months = []
        if any(
            name.endswith("day_keyed=false") for name in self._sessions.partitions()
        ):
            non_day_keyed_df = self._sessions.read().filter(~col("day_keyed"))
            matched_df = non_day_keyed_df.join(keys_df, "event_hash", "left_semi")
            collision_months = matched_df.agg(collect_set("event_month")).first()[0]
        month_filter = when(col("day_keyed"), _month_filter(months)).otherwise(
            _month_filter(collision_months)
        )
        return month_filter | col("event_month").isNull()

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        key_columns: list[str],
        partition_filter: Column,
    ) -> None:
        with self.writing():
            existing_keys = table.read().filter(partition_filter).select(*key_columns)
            self._append(
                table,
                _repartition_for_write(
                    df.join(existing_keys, key_columns, "left_anti")
                ),
            )

    def _append(self, table: Table, df: DataFrame) -> None:
        with self._changing(table):
            table.append(df)

    def _replace(self, table: Table, df: DataFrame) -> None:
        with self._changing(table):
            table.replace(df)

    @contextmanager
    def _changing(self, table: Table) -> Iterator[Table]:
        with self.writing():
            yield table
            for database in self._databases():
                CatalogEntry(table, database).refresh()
