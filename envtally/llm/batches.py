"""Running numpy code on the texts of a DataFrame, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from envtally.llm.arrays import sizes_to_offsets, iter_chunk_slices

CHUNK_BYTES = 1 << 20
# Counted for every row, so that a portion or a sample of tiny texts is bounded too.
ROW_OVERHEAD_BYTES = 128

BatchAnnotator = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


def sanitize_text(text: Column) -> Column:
    """A text as tasks get it: empty if it is null, and with broken UTF-8 replaced."""
    return make_valid_utf8(coalesce(text, lit("")))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries as a ragged array, without a copy."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of non-null strings as a ragged array."""
    wide = str(to_utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of whole texts within ``limit`` bytes. A longer text is a slice of its own."""
    return (
        texts[part]
        for part in iter_chunk_slices(byte_lengths(texts) + ROW_OVERHEAD_BYTES, limit)
    )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """``text_portions`` for whole rows, whose texts are in ``column``."""
    for batch in batches:
        for part in iter_chunk_slices(
            byte_lengths(batch[column]) + ROW_OVERHEAD_BYTES, limit
        ):
            yield batch[part]


def add_text_features(
    docs: DataFrame,
    text_column: str,
    schema: str,
    prepare: Callable[[], BatchAnnotator],
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed from the text, without a shuffle.

    Each task calls ``prepare`` once and applies the function it returns to portions of texts.
    Null texts arrive as empty ones. No other column leaves the JVM.
    """
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    @arrow_udf(fields)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = prepare()
        for batch in batches:
            for texts in iter_text_chunks(batch, portion_bytes):
                found = measure(texts)
                columns = [
                    pa.array(found[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    text = sanitize_text(docs[text_column])
    # A generator's output is never copied into later filters, so each text is measured once.
    return docs.drop(*fields.names).select("*", inline(array(measured(text))))
