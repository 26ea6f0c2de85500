"""Gapless row numbers and running sums without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from envtally.files.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 by ``order_by``, restarting for each group of non-null ``within`` columns.

    Rows are range-partitioned and sorted locally, so a large group is spread over many tasks.
    Offsets come from a running sum of just one count per partition and group. The partitions are
    materialized because range boundaries are resampled on every evaluation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "row_id": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*within).orderBy("slice"))
    offsets_df = (
        partitioned_df.groupBy(*within, "slice")
        .agg(count("*").alias("size"), F.max("row_id").alias("last"))
        .select(*within, "slice", (cumulative_count - col("last")).alias("shift"))
    )
    # Without groups there is only one offset per partition, so the offsets are safe to broadcast.
    return partitioned_df.join(
        offsets_df if within else broadcast(offsets_df), [*within, "slice"]
    ).select(*df.columns, (col("row_id") + col("shift")).alias(output_col))


def with_running_sums(
    df: DataFrame,
    row_number_col: str,
    columns: Sequence[str],
    within: str,
    slice_rows: int = 100_000,
) -> DataFrame:
    """Replace ``columns`` with running sums ordered by ``row_number_col``, per ``within`` group.

    Each slice of a group is summed independently, then offset by the totals of preceding slices.
    """
    sliced_df = df.withColumn("slice", floor(col(row_number_col) / slice_rows))
    slice_window = Window.partitionBy(within, "slice").orderBy(row_number_col)
    preceding_window = (
        Window.partitionBy(within)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = sliced_df.groupBy(within, "slice").agg(
        *(
            zeroifnull(F.sum(F.sum(name)).over(preceding_window)).alias(
                f"{name}_before"
            )
            for name in columns
        )
    )
    return (
        sliced_df.join(offsets_df, [within, "slice"])
        .withColumns(
            {n: F.sum(n).over(slice_window) + col(f"{n}_before") for n in columns}
        )
        .select(*df.columns)
    )
