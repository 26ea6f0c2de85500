"""Column expressions for slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
)


def get_path_segment_from_end(path: Column, position: int) -> Column:
    """Return the segment at ``position`` from the end (1 is last), or an empty string if absent."""
    padded = concat(lit("/" * position), path)
    return substring_index(substring_index(padded, "/", -position), "/", 1)


def path_sort_key(path: Column) -> Column:
    """Return a key that sorts paths segment by segment, so ``a/x`` precedes ``a-dev/x``."""
    return split(path, "/")


def uri_to_path(uri: Column) -> Column:
    """Percent-decode a file URI, removing the scheme only for local files."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\Afile:/+", "/")
