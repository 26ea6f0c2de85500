"""Distributed reads of listed files from a filesystem that is mounted on every worker.

Spark's text source lists and holds every path on the driver and assigns only a few dozen small
files to each task. Here the listing stays a DataFrame, and work is partitioned by byte range.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, udf

SPLIT_BYTES = 2 << 20
_TASK_BYTES = 64 << 20


def read_numbered_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Expand ``files`` to one row per line in the first ``size`` bytes of each ``source_file``.

    Adds a 1-based ``source_line`` and ``line_text``. Lines end with LF, which is optional on the
    last line, and a byte order mark is stripped. Only one row per split is ever shuffled.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_split_lines(path: str, start: int, size: int) -> list[bytes]:
        with open(path, "rb") as file:
            if start:
                file.seek(start - 1)
                file.readline(split_bytes + 1)
            data = file.read(max(min(start + split_bytes, size) - file.tell(), 0))
            if data and not data.endswith(b"\n"):
                data += file.readline(size - file.tell())
        text = data if start else data.removeprefix(BOM_UTF8)
        return text.removesuffix(b"\n").split(b"\n") if data else []

    @udf("long", useArrow=False)
    def count_nonfinal_split_lines(path: str, start: int, size: int) -> int:
        return (
            len(read_split_lines(path, start, size))
            if start + split_bytes < size
            else 0
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                batch.select(["source_file", "start", "size", "first"])
                .to_pydict()
                .values()
            )
            row_indices = []
            line_nums = []
            line_texts = []
            buffered_bytes = 0
            for row_index, (path, start, size, first_line_num) in enumerate(
                zip(*columns)
            ):
                lines = read_split_lines(path, start, size)
                row_indices.append(np.full(len(lines), row_index))
                line_nums.append(np.arange(first_line_num, first_line_num + len(lines)))
                line_texts += lines
                buffered_bytes += size - start
                if buffered_bytes >= split_bytes or row_index == len(batch) - 1:
                    rows = batch.take(np.concatenate(row_indices))
                    rows = rows.append_column(
                        "source_line", pa.array(np.concatenate(line_nums))
                    )
                    yield rows.append_column(
                        "line_text", pa.array(line_texts, pa.binary())
                    )
                    row_indices = []
                    line_nums = []
                    line_texts = []
                    buffered_bytes = 0

    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // _TASK_BYTES),
    )
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(split_bytes))
    file_window = Window.partitionBy("source_file", "size").orderBy("start")
    splits = (
        files.withColumn("start", explode(offsets))
        .repartition(num_tasks, "source_file", "start")
        .withColumn("ahead", count_nonfinal_split_lines("source_file", "start", "size"))
        .withColumn("first", F.sum("ahead").over(file_window) - col("ahead") + 1)
        .drop("ahead")
        .repartition(num_tasks, "source_file", "start")
    )
    line_cols = {
        "source_line": lit(None).cast("long"),
        "line_text": lit(None).cast("binary"),
    }
    return splits.mapInArrow(read_splits, splits.withColumns(line_cols).schema).select(
        *files.columns, "source_line", col("line_text").cast("string")
    )
