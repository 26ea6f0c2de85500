"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

SESSIONS_SCHEMA = (
    "event_hash string, event_time timestamp, env_name string, user_id string, pid bigint, "
    "sys_executable string, sys_prefix string, source_file string, source_line bigint, "
    "inserted_at timestamp"
)
PACKAGES_SCHEMA = "event_hash string, package_name string, inserted_at timestamp"
RUNS_SCHEMA = (
    "id bigint, run_at timestamp, input_file string, "
    "rows_in_file bigint, rows_parsed bigint, bad_rows bigint"
)

PACKAGE_KEY = ["event_hash", "package_name"]
SESSION_GRAIN = ["day", "env_name", "user_id"]
REQUIRED_SESSION_FIELDS = ["event_hash", "event_time", "env_name", "user_id"]

SNAPSHOT_SCHEMAS = {
    "env_sessions": SESSIONS_SCHEMA,
    "env_packages": PACKAGES_SCHEMA,
    "ingest_runs": RUNS_SCHEMA,
    "log_files": "source_file string, is_file boolean, modified_at timestamp",
    "log_lines": "source_file string, source_line bigint, line_text string",
    "dump_lines": "dump_file string, line_no bigint, line_text string",
    "flat_events": (
        "env_name string, user_id string, raw_timestamp string, pid bigint, "
        "sys_executable string, sys_prefix string, packages array<string>, "
        "source_file string, source_line bigint"
    ),
    "staged_sessions": (
        "arrival_no bigint, event_hash string, event_time timestamp, env_name string, "
        "user_id string, pid bigint, sys_executable string, sys_prefix string, "
        "source_file string, source_line bigint"
    ),
    "staged_packages": "event_hash string, package_name string",
    "env_spec_lines": "spec_file string, line_no bigint, env_name string, line_text string",
    "allowlist_lines": "line_no bigint, line_text string",
    "stdlib_modules": "module_name string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the flat DDL schemas above, in order."""
    return [field.split()[0] for field in schema.split(",")]
