"""Parse text lines into typed, dated events. All transforms are shuffle-free and streaming-safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from envtally.functions import json_lines
from envtally.functions.days import epoch_day_to_date, to_epoch_day, parse_iso_fields
from envtally.functions.text import is_blank, strip
from envtally.operators.columns import with_column_computed_once
from envtally.settings import ALLOW_DUPLICATE_KEYS_CONF


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``document``, ``is_blank``, ``is_json`` and ``is_object``.

    Duplicate JSON keys resolve to the last value. Requires ``settings.allow_duplicate_json_keys``.
    """
    if lines.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"set {ALLOW_DUPLICATE_KEYS_CONF}, or lines with a repeated key would count as bad"
        )
    line = col("stripped")
    stripped_df = with_column_computed_once(
        lines, "stripped", json_lines.strip_json_line(col("line_text"))
    )
    parsed_df = with_column_computed_once(
        stripped_df, "document", json_lines.parse_json_line(line)
    )
    validated_df = with_column_computed_once(
        parsed_df, "is_json", json_lines.is_single_json_value(col("document"), line)
    )
    return validated_df.withColumns(
        {"is_blank": line == "", "is_object": col("is_json") & line.startswith("{")}
    ).drop("stripped")


def _payload_columns(document: Column) -> list[Column]:
    """Return the columns shared by log lines and dump records."""
    return [
        json_lines.get_string_field(document, "timestamp").alias("raw_timestamp"),
        json_lines.get_integer_field(document, "pid").alias("pid"),
        json_lines.get_string_field(document, "sys_executable").alias("sys_executable"),
        json_lines.get_string_field(document, "sys_prefix").alias("sys_prefix"),
        json_lines.get_string_array_field(document, "packages").alias("packages"),
    ]


def decode_log_lines(lines: DataFrame) -> DataFrame:
    """Decode each non-blank log line; ``is_record`` is true only for JSON objects.

    The environment always comes from the file path. The user falls back to the file path only if
    the line does not specify one.
    """
    document = col("document")
    user_id = coalesce(
        json_lines.get_truthy_string_field(document, "user"), col("path_user")
    )
    return (
        parse_lines(lines)
        .filter(~col("is_blank"))
        .select(
            *lines.drop("line_text", "path_user").columns,
            user_id.alias("user_id"),
            *_payload_columns(document),
            col("is_object").alias("is_record"),
        )
    )


def decode_dump_lines(lines: DataFrame) -> DataFrame:
    """Decode each non-blank dump line; ``is_record`` is true only for valid JSON values."""
    document = col("document")
    return (
        parse_lines(lines)
        .filter(~col("is_blank"))
        .select(
            *lines.drop("line_text").columns,
            json_lines.get_string_field(document, "env_name").alias("env_name"),
            json_lines.get_string_field(document, "user_id").alias("user_id"),
            *_payload_columns(document),
            json_lines.get_string_field(document, "source_file").alias("source_file"),
            json_lines.get_integer_field(document, "source_line").alias("source_line"),
            col("is_json").alias("is_record"),
        )
    )


def drop_malformed(decoded_df: DataFrame) -> DataFrame:
    """Filter out malformed lines and drop the ``is_record`` flag."""
    return decoded_df.filter("is_record").drop("is_record")


def with_utc_day(events_df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``raw_timestamp``, or null if it is not valid ISO 8601."""
    iso_fields_df = with_column_computed_once(
        events_df, "day", parse_iso_fields(strip(col("raw_timestamp")))
    )
    epoch_day_df = with_column_computed_once(
        iso_fields_df, "day", to_epoch_day(col("day"))
    )
    return epoch_day_df.withColumn("day", epoch_day_to_date(col("day")))


def filter_valid_timestamps(events_df: DataFrame) -> DataFrame:
    """Add ``day`` and keep only the events with a valid timestamp."""
    return with_utc_day(events_df).filter(col("day").isNotNull())


def is_loadable() -> Column:
    """Check that an event has a day, environment and user. Apply ``with_utc_day`` first."""
    return (
        col("day").isNotNull()
        & col("env_name").isNotNull()
        & col("user_id").isNotNull()
    )


def with_line_status(lines: DataFrame) -> DataFrame:
    """Add ``status``, which classifies how a load handles each log line.

    The value is ``blank``, ``bad_line``, ``no_timestamp``, ``bad_timestamp`` or ``accepted``.
    """
    timestamp = json_lines.get_string_field(col("document"), "timestamp")
    status = (
        when(col("is_blank"), "blank")
        .when(~col("is_object"), "bad_line")
        .when(col("day").isNotNull(), "accepted")
        .when(is_blank(col("raw_timestamp")), "no_timestamp")
        .otherwise("bad_timestamp")
    )
    dated_df = with_utc_day(parse_lines(lines).withColumn("raw_timestamp", timestamp))
    return dated_df.select(*lines.columns, status.alias("status"))
