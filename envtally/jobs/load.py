"""Shared load logic: merge events into the store, then write an audit record.

Sessions are written first, then packages, then the audit row. An interrupted load keeps what it
has written, leaves no orphaned package rows, and can be completed by rerunning it.
"""

from __future__ import annotations

import json
from dataclasses import asdict, astuple, dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, trunc, when, zeroifnull

from envtally.counters import log_counters
from envtally.files.scratch import ScratchDir
from envtally.operators.packages import PackageRules
from envtally.operators.tally import (
    extract_packages,
    extract_sessions,
    aggregate_events,
)
from envtally.period import Period, utc_now
from envtally.sources.store import Store

# Loads store daily usage per user, without process-level details.
LOAD_MODE = "users_only"


@dataclass(frozen=True)
class LoadCounts:
    """Input counts for a load, including duplicate events and rows that were already stored."""

    rows_parsed: int = 0
    bad_rows: int = 0
    bad_lines: int = 0
    packages_inserted: int = 0
    packages_skipped_untracked: int = 0

    @property
    def rows_in_file(self) -> int:
        return self.rows_parsed + self.bad_rows

    def __add__(self, other: LoadCounts) -> LoadCounts:
        return LoadCounts(*map(add, astuple(self), astuple(other)))


@dataclass(frozen=True)
class RunSummary:
    """Summary of a completed run. Rows it inserted have an ``inserted_at`` within ``period``."""

    input_file: str
    period: Period
    counts: LoadCounts
    tracked_packages_count: int
    packages_deleted_existing: int = 0

    def counters(self) -> dict[str, int | str]:
        return {
            "input_file": self.input_file,
            "mode": LOAD_MODE,
            "tracked_packages_count": self.tracked_packages_count,
            "packages_deleted_existing": self.packages_deleted_existing,
            **asdict(self.counts),
        }

    def to_json(self) -> str:
        return json.dumps(self.counters(), sort_keys=True)


def merge_events(events: DataFrame, store: Store, rules: PackageRules) -> LoadCounts:
    """Insert new sessions and package rows from ``events``. Existing rows are never updated."""
    with ScratchDir(store.spark, "load") as scratch:
        aggregated = scratch.hold(aggregate_events(events, rules))
        totals = aggregated.agg(
            collect_set(trunc("day", "month")).alias("months"),
            struct(
                _occurrences("event").alias("rows_parsed"),
                _occurrences("bad_row").alias("bad_rows"),
                _occurrences("bad_line").alias("bad_lines"),
                _occurrences("package").alias("packages_inserted"),
                _occurrences("untracked").alias("packages_skipped_untracked"),
            ).alias("counts"),
        ).first()
        counts = LoadCounts(**totals.counts.asDict())
        if counts.rows_parsed:
            audit_columns = {"inserted_at": lit(utc_now())}
            sessions = extract_sessions(aggregated)
            packages = extract_packages(aggregated)
            store.add_days(
                sessions.withColumns(audit_columns),
                packages.withColumns(audit_columns),
                totals.months,
            )
    return counts


def _occurrences(kind: str) -> Column:
    return zeroifnull(F.sum(when(col("kind") == kind, col("occurrences"))))


def write_audit_record(store: Store, summary: RunSummary) -> RunSummary:
    """Append the audit row for a completed run and log its counters."""
    counts = summary.counts
    store.add_runs(
        store.spark.range(1, numPartitions=1).select(
            lit(1).alias("run_no"),
            lit(summary.input_file).alias("input_file"),
            lit(counts.rows_in_file).cast("long").alias("rows_in_file"),
            lit(counts.rows_parsed).cast("long").alias("rows_parsed"),
            lit(counts.bad_rows).cast("long").alias("bad_rows"),
        )
    )
    log_counters("load", **summary.counters())
    return summary


def delete_unwanted_packages(store: Store, rules: PackageRules) -> int:
    """Delete package rows whose stored name is rejected by ``rules`` and return the count."""
    return store.delete_packages(rules.with_verdict, col("verdict") != "kept")


def load_events(
    events: DataFrame,
    store: Store,
    rules: PackageRules,
    input_file: str,
    cleanup: bool = False,
) -> RunSummary:
    """Run an audited load. With ``cleanup``, first delete stored packages that ``rules`` reject.

    If another job is writing to the store, the load fails without making changes.
    """
    with store.writing():
        started_at = utc_now()
        deleted_count = delete_unwanted_packages(store, rules) if cleanup else 0
        counts = merge_events(events, store, rules)
        period = Period(started_at, utc_now())
        tracked_count = rules.allowlist.count()
        return write_audit_record(
            store, RunSummary(input_file, period, counts, tracked_count, deleted_count)
        )
