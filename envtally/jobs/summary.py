"""A materialized daily usage summary with incremental refresh."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from envtally.counters import log_counters
from envtally.files.table import Table
from envtally.files.versions import Bookmark
from envtally.functions.days import utc_day
from envtally.operators.name_set import NameSet
from envtally.period import as_utc, covering_periods
from envtally.reports.views import view
from envtally.sources.usage_tables import UsageTables

_SCHEMA = (
    "day date, env_name string, sessions bigint, active_users bigint, revision bigint"
)
_KEY_COLUMNS = ["day", "env_name"]
# Scan distant days separately so that one late-arriving row does not force a full history scan.
_MAX_SCANS = 3


class DailySummary:
    """Sessions and active users per day and environment, stored under ``folder``.

    Distinct counts are not additive, so any day with new rows is recomputed. The results are
    appended with a higher revision, and readers select the latest revision per key. Deleting or
    archiving sessions does not by itself trigger recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._rows = Table(spark, f"{folder}/rows", _SCHEMA)
        self._progress = Bookmark(spark, f"{folder}/progress")
        self._rows.create_if_absent()

    @property
    def revision(self) -> int | None:
        """The latest load time that the summary covers, in microseconds since the Unix epoch."""
        return self._progress.load().get("revision")

    def refresh(
        self, tables: UsageTables, loaded_before: datetime | None = None
    ) -> int:
        """Recompute days with new sessions since the last refresh and return the number of days.

        ``loaded_before`` excludes rows inserted at or after that time, such as those from a load
        that is still running.
        """
        cutoff_filter = (
            col("inserted_at") < as_utc(loaded_before) if loaded_before else lit(True)
        )
        new_sessions = tables.sessions().filter(cutoff_filter)
        if (watermark := self.revision) is not None:
            new_sessions = new_sessions.filter(
                col("inserted_at") > timestamp_micros(lit(watermark))
            )
        max_inserted_at = unix_micros(F.max("inserted_at"))
        days, revision = new_sessions.agg(
            collect_set(utc_day("event_time")), max_inserted_at
        ).first()
        if days:
            self._recount(tables, cutoff_filter, days, revision)
            self._progress.save({"revision": revision})
        log_counters("daily_summary", days_recounted=len(days))
        return len(days)

    def _recount(
        self,
        tables: UsageTables,
        cutoff_filter: Column,
        days: list[date],
        revision: int,
    ) -> None:
        sessions = reduce(
            DataFrame.unionByName,
            map(tables.sessions, covering_periods(days, _MAX_SCANS)),
        )
        sessions_with_date = sessions.filter(cutoff_filter).withColumn(
            "date", utc_day("event_time").cast("string")
        )
        affected_sessions = NameSet.of(day.isoformat() for day in days).keep(
            sessions_with_date, "date"
        )
        self._rows.append(
            view("usage_daily", affected_sessions)
            .withColumnsRenamed({"period_start": "day", "unique_users": "active_users"})
            .withColumn("revision", lit(revision).cast("long"))
        )

    def read(self) -> DataFrame:
        return self.compared_with(None).drop("status")

    def compared_with(self, earlier_revision: int | None) -> DataFrame:
        """Return the summary with a ``status`` since ``earlier_revision``: new, changed or same."""
        revision = col("revision")
        counts = struct("sessions", "active_users")
        baseline_revision = when(revision <= lit(earlier_revision), revision)
        status = (
            when(col("then").isNull(), "new")
            .when(col("then") != col("now"), "changed")
            .otherwise("same")
        )
        return (
            self._rows.read()
            .filter(revision <= lit(self.revision))
            .groupBy(*_KEY_COLUMNS)
            .agg(
                max_by(counts, revision).alias("now"),
                max_by(counts, baseline_revision).alias("then"),
            )
            .select(*_KEY_COLUMNS, "now.*", status.alias("status"))
        )
