"""Spark session configuration that the jobs depend on."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# With dynamic allocation, the core count excludes executors that have not started yet.
_MIN_LISTING_TASKS = 32
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_LOCK = threading.Lock()
# Stack of previous values per (session, key), one per active context. The first is the original.
_PREVIOUS_VALUES: dict[tuple[SparkSession, str], list[str | None]] = {}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set ``key`` to ``value`` for the actions run inside the context.

    Threads share the session, so the original value is restored when the last context exits.
    """
    with _LOCK:
        _PREVIOUS_VALUES.setdefault((spark, key), []).append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _LOCK:
            previous_value = _PREVIOUS_VALUES[spark, key].pop()
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
            if not _PREVIOUS_VALUES[spark, key]:
                del _PREVIOUS_VALUES[spark, key]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files when it ends instead of waiting for garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps as ``TIMESTAMP_MICROS``.

    Unlike Spark's default encoding, it has the statistics needed to push down time filters.
    """
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List input directories with one task per core rather than one task per directory."""
    tasks = str(max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS))
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks
    )


def min_scan_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Split file scans into about ``num_partitions`` tasks, unless the session sets more."""
    current = int(
        spark.conf.get(_MIN_PARTITIONS_CONF) or spark.sparkContext.defaultParallelism
    )
    return session_setting(
        spark, _MIN_PARTITIONS_CONF, str(max(num_partitions, current))
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Called when opening logs or dumps.

    The setting is never restored: it is session-scoped and Spark reads it at execution time.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
