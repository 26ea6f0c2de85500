"""Single-pass aggregation of everything a load needs from its input.

Parsing is by far the most expensive part of a load, and sessions, packages and counters all depend
on it. A single aggregation therefore reduces the events to a *tally*, which is about the size of
the output, and all three are derived from that. The counters are ordinary sums over the tally, so
unlike accumulators they stay exact when tasks are retried.

Each tally row has a ``kind`` and a count of ``occurrences``:

============= ===============================================================
``event``     accepted events of one session from one file
``package``   accepted events of one session that import one tracked package
``untracked`` package mentions rejected by the allowlist
``bad_row``   records missing a valid timestamp, an environment or a user
``bad_line``  malformed lines
============= ===============================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from envtally.functions.keys import build_session_key
from envtally.functions.paths import path_sort_key
from envtally.operators.columns import with_column_computed_once
from envtally.operators.events import is_loadable, with_utc_day
from envtally.operators.packages import PackageRules, explode_imports
from envtally.operators.sessions import deduplicate_sessions
from envtally.schemas import SESSION_GRAIN

# A dump record's position: its file split, and an increasing sequence number within that split.
_SPLIT_KEY = ("dump_file", "split_start")
_ORDER_WITHIN_SPLIT = ("line_no", "row_id")


def _existing_columns(df: DataFrame, columns: tuple[str, ...]) -> list[str]:
    return [column for column in columns if column in df.columns]


def _null_unless_kind(column: str, *kinds: str) -> Column:
    return when(col("kind").isin(*kinds), col(column)).alias(column)


def aggregate_events(events_df: DataFrame, rules: PackageRules) -> DataFrame:
    """Aggregate flat events, decoded log lines or decoded dump lines into a tally."""
    is_record = col("is_record") if "is_record" in events_df.columns else lit(True)
    is_event = col("is_event")
    verdict = col("verdict")
    kind = (
        when(~is_record, when(is_event, "bad_line"))
        .when(~is_loadable(), when(is_event, "bad_row"))
        .when(is_event, "event")
        .when(verdict == "untracked", "untracked")
        .when((verdict == "kept") & col("is_first"), "package")
    )
    classified_df = rules.with_verdict(explode_imports(with_utc_day(events_df)))
    return (
        with_column_computed_once(classified_df, "kind", kind)
        .filter(col("kind").isNotNull())
        .groupBy(
            "kind",
            *(
                _null_unless_kind(column, "event", "package")
                for column in SESSION_GRAIN
            ),
            _null_unless_kind("package_name", "package"),
            _null_unless_kind("source_file", "event"),
            *(
                _null_unless_kind(column, "event")
                for column in _existing_columns(events_df, _SPLIT_KEY)
            ),
        )
        .agg(
            count("*").alias("occurrences"),
            *(
                F.min(column).alias(column)
                for column in _existing_columns(events_df, _ORDER_WITHIN_SPLIT)
            ),
        )
    )


def extract_sessions(tally_df: DataFrame) -> DataFrame:
    """Extract sessions from a tally, ranking dump records by file and line, other events by path."""
    position_cols = _existing_columns(tally_df, _SPLIT_KEY + _ORDER_WITHIN_SPLIT)
    sort_key = struct(*position_cols, path_sort_key(col("source_file")))
    return deduplicate_sessions(tally_df.filter(col("kind") == "event"), sort_key)


def extract_packages(tally_df: DataFrame) -> DataFrame:
    """Extract the distinct (session key, tracked package) pairs from a tally, with their ``day``."""
    return tally_df.filter(col("kind") == "package").select(
        build_session_key(col("day")).alias("event_hash"), "package_name", "day"
    )
