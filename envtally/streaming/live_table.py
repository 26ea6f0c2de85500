"""Result tables that are updated incrementally by a streaming query."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from envtally.files.table import Table
from envtally.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate that can be computed by merging partial results.

    ``contributions`` maps the input stream to rows of ``schema``. ``combine`` merges those rows
    into one per key. It must be associative: merging in stages equals merging all at once.
    """

    schema: str
    contributions: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. ``current_timestamp`` is constant within a micro-batch, so a row is new
    if and only if its first and last seen timestamps are equal.
    """
    return (
        stream.withColumn("seen_at", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class LiveTable:
    """An incremental aggregate stored under ``folder``, along with its streaming checkpoint.

    Each micro-batch appends its partial aggregates, which are merged on read, so the cost of a
    batch does not grow with the table. A replayed batch appends identical rows, which are
    deduplicated on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, measure: IncrementalAggregate
    ) -> None:
        self._measure = measure
        self._checkpoint = f"{folder}/checkpoint"
        self._parts = Table(
            spark, f"{folder}/rows", f"{measure.schema}, batch_id bigint"
        )
        self._parts.create_if_absent()

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at the interval given by ``every``."""
        contributions = self._measure.contributions(stream)
        return start_foreach_batch(
            contributions, self._add_batch, self._checkpoint, every
        )

    def read(self) -> DataFrame:
        return self._measure.combine(self._parts.read().distinct())

    def compact(self) -> None:
        """Merge all batches except the last, which may still be replayed. Call between runs."""
        partials_df = self._parts.read().distinct()
        last_batch_id = partials_df.agg(F.max("batch_id")).first()[0]
        if last_batch_id is not None:
            is_last_batch = col("batch_id") == last_batch_id
            compacted_df = self._as_batch(
                partials_df.filter(~is_last_batch), last_batch_id - 1
            )
            self._parts.replace(
                compacted_df.unionByName(partials_df.filter(is_last_batch))
            )

    def _as_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        return self._measure.combine(df).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._parts.append(self._as_batch(batch_df, batch_id))
