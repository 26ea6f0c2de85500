"""Session key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, sha2

from envtally.functions.text import ascii_json_escape


def build_session_key(day: Column) -> Column:
    """Return the SHA-256 of ``day``, ``env_name`` and ``user_id`` serialized as compact JSON.

    The JSON is pure ASCII, so every collector computes the same key regardless of its encoder.
    """
    canonical_json = concat(
        lit('{"day":"'),
        day.cast("string"),
        lit('","env_name":"'),
        ascii_json_escape(col("env_name")),
        lit('","user_id":"'),
        ascii_json_escape(col("user_id")),
        lit('"}'),
    )
    return sha2(canonical_json, 256)
