"""The ten report views.

Each view is defined once, in SQL. ``create_views`` registers them in the catalog on top of the
stored tables; ``view`` runs the same query against arbitrary DataFrames.

A *session* in the usage views is a distinct combination of day, environment, user and process
details, so stores that still hold per-process rows count each process once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from envtally.operators.numbering import add_row_numbers

_DAY = "date_from_unix_date(CAST(floor(unix_seconds(event_time) / 86400) AS INT))"
_MIDNIGHT = "timestamp_seconds(floor(unix_seconds(event_time) / 86400) * 86400)"
_WEEK = f"trunc({_DAY}, 'week')"
_MONTH = f"trunc({_DAY}, 'month')"

_SESSION_COUNT = f"""count(DISTINCT {_DAY}, env_name, user_id, coalesce(CAST(pid AS STRING), ''),
    coalesce(sys_executable, ''), coalesce(sys_prefix, ''))"""


def _usage_sql(group_keys: str, users: str = "unique_users") -> str:
    return f"""
        SELECT {group_keys}, {_SESSION_COUNT} AS sessions, count(DISTINCT user_id) AS {users}
        FROM {{sessions}}
        GROUP BY ALL"""


_PACKAGE_DAILY_USAGE = f"""
    SELECT {_MIDNIGHT} AS day, env_name, package_name,
           count(*) AS package_uses, count(DISTINCT user_id) AS users_using_package
    FROM {{sessions}} JOIN {{packages}} USING (event_hash)
    GROUP BY ALL"""

_PACKAGE_USAGE = """
    SELECT env_name, package_name, count(*) AS package_uses
    FROM {sessions} JOIN {packages} USING (event_hash)
    GROUP BY ALL"""

_PACKAGE_RANKING = f"""
    SELECT *, CAST(row_number() OVER most_used_first AS BIGINT) AS package_rank
    FROM ({_PACKAGE_USAGE})
    WINDOW most_used_first AS (PARTITION BY env_name ORDER BY package_uses DESC, package_name)"""

VIEWS = {
    "daily_usage": _usage_sql(f"{_MIDNIGHT} AS day, env_name", users="active_users"),
    "package_daily_usage": _PACKAGE_DAILY_USAGE,
    "usage_daily": _usage_sql(f"{_DAY} AS period_start, env_name"),
    "usage_weekly": _usage_sql(f"{_WEEK} AS period_start, env_name"),
    "usage_monthly": _usage_sql(f"{_MONTH} AS period_start, env_name"),
    "usage_daily_total": _usage_sql(f"{_DAY} AS period_start"),
    "usage_weekly_total": _usage_sql(f"{_WEEK} AS period_start"),
    "usage_monthly_total": _usage_sql(f"{_MONTH} AS period_start"),
    "package_usage_by_env": _PACKAGE_USAGE,
    "package_ranking_by_env": _PACKAGE_RANKING,
}


def view(
    name: str, sessions: DataFrame, packages: DataFrame | None = None
) -> DataFrame:
    """Run a view's query on the given DataFrames. Only the package views need ``packages``."""
    tables = {"sessions": sessions}
    if "{packages}" in VIEWS[name]:
        if packages is None:
            raise ValueError(f"the view {name} needs the packages table")
        tables["packages"] = packages
    # Add a no-op filter: Spark would uncache a DataFrame that is passed directly to ``sql``.
    table_copies = {table: df.filter("true") for table, df in tables.items()}
    return sessions.sparkSession.sql(VIEWS[name], **table_copies)


def package_ranking(sessions: DataFrame, packages: DataFrame) -> DataFrame:
    """Compute ``package_ranking_by_env`` using a distributed sort within each environment.

    Without an allowlist, the number of package names in a single environment is unbounded.
    """
    usage = view("package_usage_by_env", sessions, packages)
    return add_row_numbers(
        usage, [desc("package_uses"), "package_name"], "package_rank", ["env_name"]
    )


def create_views(spark: SparkSession, database: str) -> None:
    """Create or replace all views over the tables of a catalog database."""
    tables = {
        "sessions": f"`{database}`.env_sessions",
        "packages": f"`{database}`.env_packages",
    }
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query.format(**tables)}"
        )
