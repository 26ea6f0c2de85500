"""Data quality checks on the logs, ingest runs and store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    lit,
    rtrim,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from envtally.functions.days import utc_day
from envtally.functions.nulls import any_null
from envtally.functions.paths import get_path_segment_from_end
from envtally.operators.events import (
    filter_valid_timestamps,
    decode_log_lines,
    parse_lines,
    drop_malformed,
)
from envtally.operators.sessions import session_days
from envtally.schemas import PACKAGE_KEY, REQUIRED_SESSION_FIELDS, SESSION_GRAIN
from envtally.sources.logs import LogTree


def scan_stats(logs: LogTree) -> DataFrame:
    """Return one row with the ``files``, ``events`` and ``bad_lines`` counts of a log tree."""
    counts = parse_lines(logs.lines).agg(
        count_if("is_object").alias("events"),
        count_if(~col("is_object") & ~col("is_blank")).alias("bad_lines"),
    )
    return counts.select(logs.files.agg(F.count("*")).scalar().alias("files"), "*")


def integrity_violations(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Count violations of each uniqueness, not-null and foreign key ``rule``.

    Both tables are scanned once, then unioned and aggregated by key, so heavily duplicated keys
    are partially aggregated before the shuffle.
    """
    session_counts = sessions.select(
        "event_hash",
        lit(1).alias("sessions"),
        any_null(REQUIRED_SESSION_FIELDS).cast("int").alias("null_sessions"),
    )
    row_count = F.count("*")
    has_null_key = any_null(PACKAGE_KEY)
    package_counts = packages.groupBy(*PACKAGE_KEY).agg(
        row_count.alias("packages"),
        when(has_null_key, row_count).alias("null_packages"),
        when(~has_null_key, row_count - 1).alias("repeated_packages"),
    )
    combined_df = session_counts.unionByName(
        package_counts.drop("package_name"), allowMissingColumns=True
    )
    counts_by_key = combined_df.groupBy("event_hash").agg(
        *(
            F.sum(column).alias(column)
            for column in combined_df.drop("event_hash").columns
        )
    )
    has_key = col("event_hash").isNotNull()
    rules = {
        "duplicate_session_key": when(has_key, col("sessions") - 1),
        "duplicate_package_key": col("repeated_packages"),
        "null_session_field": col("null_sessions"),
        "null_package_field": col("null_packages"),
        "orphan_package": when(has_key & col("sessions").isNull(), col("packages")),
    }
    totals = counts_by_key.agg(
        *(zeroifnull(F.sum(count)).alias(rule) for rule, count in rules.items())
    )
    return totals.unpivot([], list(rules), "rule", "violations")


def reconcile(log_lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count sessions found only in the logs, only in the store or in both.

    Counts are grouped by month and environment.
    """
    logged_keys = filter_valid_timestamps(
        drop_malformed(decode_log_lines(log_lines))
    ).select(*SESSION_GRAIN)
    combined_keys = logged_keys.withColumn("in_logs", lit(True)).unionByName(
        session_days(sessions).withColumn("in_logs", lit(False))
    )
    is_logged = col("is_logged")
    is_stored = col("is_stored")
    return (
        combined_keys.groupBy(*SESSION_GRAIN)
        .agg(
            F.max("in_logs").alias("is_logged"), (~F.min("in_logs")).alias("is_stored")
        )
        .groupBy(trunc("day", "month").alias("month_start"), "env_name")
        .agg(
            count_if(is_logged & is_stored).alias("in_both"),
            count_if(~is_stored).alias("only_logged"),
            count_if(~is_logged).alias("only_stored"),
        )
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Summarize the audit log by day: volume, bad rows, anomalous runs and gaps between runs."""
    rows_in_file = col("rows_in_file")
    bad_rows = col("bad_rows")
    daily_stats = runs.groupBy(utc_day("run_at").alias("day")).agg(
        F.count("*").alias("runs"),
        count_if(rows_in_file == 0).alias("empty_runs"),
        count_if(col("rows_parsed") + bad_rows != rows_in_file).alias(
            "unbalanced_runs"
        ),
        F.sum(rows_in_file).alias("rows_in_file"),
        F.sum(bad_rows).alias("bad_rows"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    previous_day = F.lag("day").over(Window.orderBy("day"))
    return daily_stats.withColumns(
        {
            "bad_share": try_divide(bad_rows, rows_in_file),
            "days_since_previous": datediff("day", previous_day).cast("long"),
        }
    )


def late_arrivals(sessions: DataFrame) -> DataFrame:
    """Summarize the lag in days from event time to insertion, per environment.

    Quantiles are exact and computed from a lag histogram, which avoids sorting the session rows.
    """
    lag, row_count = col("lag"), col("rows")
    lag_days = datediff(utc_day("inserted_at"), utc_day("event_time")).cast("long")
    env_window = Window.partitionBy("env_name")
    histogram = (
        sessions.groupBy("env_name", lag_days.alias("lag"))
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "so_far": F.sum(row_count).over(env_window.orderBy(lag)),
                "total": F.sum(row_count).over(env_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, lag))

    return histogram.groupBy("env_name").agg(
        F.sum(row_count).alias("session_rows"),
        F.sum(when(lag > 1, row_count).otherwise(0)).alias("late_rows"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def foreign_interpreters(events: DataFrame) -> DataFrame:
    """Count events per environment whose ``sys_prefix`` is unknown or names another environment."""
    interpreter_env = get_path_segment_from_end(rtrim("sys_prefix", lit("/")), 1)
    is_unknown = interpreter_env.isNull() | (interpreter_env == "")
    is_foreign = ~is_unknown & (interpreter_env != col("env_name"))
    return events.groupBy("env_name").agg(
        F.count("*").alias("events"),
        count_if(is_unknown).alias("unknown_events"),
        count_if(is_foreign).alias("foreign_events"),
        count_distinct(when(is_foreign, col("user_id"))).alias("foreign_users"),
    )
