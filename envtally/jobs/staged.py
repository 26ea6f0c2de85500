"""Merge staged rows from other collectors. Keys and names are stored as received."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from envtally.counters import log_counters
from envtally.files.scratch import ScratchDir
from envtally.functions.nulls import any_null
from envtally.period import Period, utc_now
from envtally.schemas import PACKAGE_KEY, REQUIRED_SESSION_FIELDS
from envtally.sources.store import Store


@dataclass(frozen=True)
class StagedLoadResult:
    """Time range of a staged load and its rejected row counts by reason."""

    period: Period
    null_rows: int
    orphan_rows: int = 0


def merge_staged_sessions(staged: DataFrame, store: Store) -> StagedLoadResult:
    """Insert the earliest-arriving row with all required fields for each new key."""
    started_at = utc_now()
    valid = staged.dropna(subset=REQUIRED_SESSION_FIELDS)
    values = struct(*staged.drop("event_hash", "arrival_no").columns)
    deduplicated = (
        valid.groupBy("event_hash")
        .agg(min_by(values, "arrival_no").alias("first"))
        .select("event_hash", "first.*", lit(started_at).alias("inserted_at"))
    )
    store.add_sessions(deduplicated)
    null_rows = staged.filter(any_null(REQUIRED_SESSION_FIELDS)).count()
    log_counters("accept_sessions", null_rows=null_rows)
    return StagedLoadResult(Period(started_at, utc_now()), null_rows)


def merge_staged_packages(staged: DataFrame, store: Store) -> StagedLoadResult:
    """Insert new (session, package) pairs, rejecting null keys and rows with no stored session."""
    started_at = utc_now()
    session_keys = store.sessions().select("event_hash", lit(True).alias("is_known"))
    validation_status = (
        when(any_null(PACKAGE_KEY), "null")
        .when(col("is_known").isNull(), "orphan")
        .otherwise("accepted")
    )
    with ScratchDir(store.spark, "staged") as scratch:
        pairs = scratch.hold(
            staged.groupBy(*PACKAGE_KEY)
            .agg(count("*").alias("copies"))
            .join(session_keys, "event_hash", "left")
            .select(*PACKAGE_KEY, "copies", validation_status.alias("verdict"))
        )
        accepted = pairs.filter(col("verdict") == "accepted")
        store.add_packages(
            accepted.select(*PACKAGE_KEY, lit(started_at).alias("inserted_at"))
        )
        rejected_counts = (
            pairs.groupBy().pivot("verdict", ["null", "orphan"]).sum("copies").fillna(0)
        )
        null_rows, orphan_rows = rejected_counts.first()
    log_counters("accept_packages", null_rows=null_rows, orphan_rows=orphan_rows)
    return StagedLoadResult(Period(started_at, utc_now()), null_rows, orphan_rows)
