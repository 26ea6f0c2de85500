"""Helpers for joining results back to documents and filtering rows before a shuffle."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

DOC_KEY = ["text_hash", "doc"]
NULL_ID_SENTINEL = 2**63 - 1
BROADCAST_BYTES = 16 << 20
_MIN_ROW_BYTES = 32
_BLOOM_FILTER_WORDS = 1 << 18
_BLOOM_NUM_HASHES = 3


def build_document_key(
    docs: DataFrame, id_column: str, *content_columns: str
) -> dict[str, Column]:
    """Build the ``DOC_KEY`` columns, which identify a document even with a null or duplicate id.

    ``doc`` is the integer id, with nulls sorting last. ``text_hash`` distinguishes rows that share
    an id.
    """
    return {
        "text_hash": xxhash64(*(docs[name] for name in content_columns)),
        "doc": coalesce(docs[id_column].cast("long"), lit(NULL_ID_SENTINEL)),
    }


def named(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name() -> str:
    """Generate a column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    docs: DataFrame,
    join_key: Mapping[str, Column],
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    *,
    may_broadcast: bool = False,
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns from ``build_columns(result)``.

    ``result`` is a struct of the matching row, or null if there is none. ``results`` must be unique
    on the columns named in ``join_key``. Per-document results grow with the corpus, and file size
    is a poor estimate of the arrays they contain, so Spark is not allowed to auto-broadcast them.
    """
    results = broadcast_if_small(results) if may_broadcast else results.hint("merge")
    result_column = unique_column_name()
    key_aliases = {name: unique_column_name() for name in join_key}
    keyed_docs = docs.withColumns(
        {key_aliases[name]: column for name, column in join_key.items()}
    )
    result_structs = results.select(struct("*").alias(result_column))
    join_condition = [
        col(key_aliases[name]).eqNullSafe(col(result_column)[name]) for name in join_key
    ]
    joined = keyed_docs.join(result_structs, join_condition, "left")
    return joined.withColumns(build_columns(col(result_column))).drop(
        result_column, *key_aliases.values()
    )


def filter_by_keys(
    docs: DataFrame, join_key: Mapping[str, Column], keys_df: DataFrame, how: str
) -> DataFrame:
    """Return the rows whose key is in ``keys_df`` (``left_semi``) or is not (``left_anti``)."""
    key_aliases = {name: unique_column_name() for name in join_key}
    join_condition = [
        column == col(key_aliases[name]) for name, column in join_key.items()
    ]
    return docs.join(keys_df.withColumnsRenamed(key_aliases), join_condition, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if its JSON size is at most ``BROADCAST_BYTES``."""
    if df.count() * _MIN_ROW_BYTES > BROADCAST_BYTES:
        return df
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *key_columns: str
) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, with no false negatives or shuffle of ``df``.

    The Bloom filter has a fixed size, so the broadcast never grows with the data. An exact join
    must follow to remove false positives, which become more frequent beyond a few million keys.
    """
    word_column = unique_column_name()
    bits_column = unique_column_name()
    key_hash = xxhash64(*key_columns)
    word_index = pmod(
        shiftright(key_hash, 6 * _BLOOM_NUM_HASHES), lit(_BLOOM_FILTER_WORDS)
    )
    mask = lit(0)
    for hash_index in range(_BLOOM_NUM_HASHES):
        bit = pmod(shiftright(key_hash, 6 * hash_index), lit(64)).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    bitmap = keys_df.groupBy(word_index.alias(word_column)).agg(
        bit_or(mask).alias(bits_column)
    )
    might_contain = (word_index == col(word_column)) & (
        col(bits_column).bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bitmap), might_contain, "left_semi")
