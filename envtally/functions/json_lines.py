"""Strict parsing and typed field access for JSON lines.

Lines are parsed as variants, which preserve JSON types (``7`` is not ``"7"``). Spark's parser
stops after the first value, so it would accept two concatenated records. To detect this, each line
is wrapped in an array and followed by its checksum, which is the second element only if the line
is exactly one JSON value. The ``document`` parameters below refer to this parsed array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from envtally.functions.text import strip

# The result of casting false, zero and empty containers to string.
_FALSY_JSON_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")


def strip_json_line(line: Column) -> Column:
    """Strip whitespace, with a fast path for lines that already start and end with braces."""
    return when(line.startswith("{") & line.endswith("}"), line).otherwise(strip(line))


def parse_json_line(line: Column) -> Column:
    checksum = xxhash64(line).cast("string")
    return try_parse_json(concat(lit("["), line, lit(","), checksum, lit("]")))


def is_single_json_value(document: Column, line: Column) -> Column:
    """Check that the line ``document`` was parsed from is exactly one JSON value."""
    return try_variant_get(document, "$[1]", "bigint").eqNullSafe(xxhash64(line))


def _get_field(document: Column, key: str, target_type: str) -> Column:
    return try_variant_get(document, f"$[0].{key}", target_type)


def _get_field_type(document: Column, key: str) -> Column:
    return schema_of_variant(_get_field(document, key, "variant"))


def get_string_field(document: Column, key: str) -> Column:
    """Extract a field as a string, with non-strings as compact JSON; null if missing or null."""
    return _get_field(document, key, "string")


def get_truthy_string_field(document: Column, key: str) -> Column:
    """Like ``get_string_field``, but null for false, zero and empty strings, arrays or objects."""
    value = get_string_field(document, key)
    is_falsy = (value == "") | (
        value.isin(*_FALSY_JSON_VALUES) & (_get_field_type(document, key) != "STRING")
    )
    return when(~is_falsy, value)


def get_integer_field(document: Column, key: str) -> Column:
    """Extract a 64-bit JSON integer; null for any other value, including numeric strings."""
    return when(
        _get_field_type(document, key) == "BIGINT", _get_field(document, key, "bigint")
    )


def get_string_array_field(document: Column, key: str) -> Column:
    """Extract an array with non-string elements set to null; empty if the field is not an array."""
    validated_elements = transform(
        _get_field(document, key, "array<variant>"),
        lambda item: when(schema_of_variant(item) == "STRING", item.cast("string")),
    )
    return when(
        _get_field_type(document, key) == "ARRAY<STRING>",
        _get_field(document, key, "array<string>"),
    ).otherwise(coalesce(validated_elements, array().cast("array<string>")))
