"""Test helpers for building small DataFrames and collecting results as plain rows."""

import hashlib
import json
import re
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from envtally import schemas
from envtally.files.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_after_append(monkeypatch, append_number):
    """Raise ``SimulatedCrash`` once, right after the nth successful append across all tables."""
    original_append = Table.append
    call_counter = count(1)

    def append_and_maybe_crash(table, new_rows):
        original_append(table, new_rows)
        if next(call_counter) == append_number:
            raise SimulatedCrash

    monkeypatch.setattr(Table, "append", append_and_maybe_crash)


def utc(timestamp):
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def arrow_table(schema, records):
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    field_types = dict(field.split() for field in schema.split(","))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(field_types, row)) for row in records
    ]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name]) for name, type_name in field_types.items()
    )
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, records):
    return spark.createDataFrame(
        arrow_table(schemas.SNAPSHOT_SCHEMAS.get(schema, schema), records)
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value


def table_rows(table):
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table))
    ]


def rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return table_rows((df.select(*columns) if columns else df).toArrow())


def row_multiset(df, *columns):
    """Collect a DataFrame as a multiset of rows, ignoring order but counting duplicates."""
    return Counter(rows(df, *columns))


def make_session_key(day, env_name, user_id):
    payload = '{"day":"%s","env_name":%s,"user_id":%s}' % (
        day,
        *map(json.dumps, (env_name, user_id)),
    )
    return hashlib.sha256(payload.encode()).hexdigest()


def make_session(timestamp, env_name="lab", user_id="ada", **overrides):
    """Build a session row, keyed by day, environment and user unless ``event_hash`` is given."""
    return {
        "event_hash": make_session_key(utc(timestamp).date(), env_name, user_id),
        "event_time": utc(timestamp),
        "env_name": env_name,
        "user_id": user_id,
        "inserted_at": utc("2025-07-01"),
        **overrides,
    }


def package_rows(session, *package_names):
    return [
        (session["event_hash"], name, session["inserted_at"]) for name in package_names
    ]


@dataclass
class InMemoryTables:
    """Usage tables backed by in-memory DataFrames."""

    session_rows: DataFrame
    package_rows: DataFrame

    @classmethod
    def of(cls, spark, sessions, packages=()):
        return cls(
            make_df(spark, "env_sessions", sessions),
            make_df(spark, "env_packages", packages),
        )

    def sessions(self, period=None):
        return self.session_rows.filter(
            period.contains("event_time") if period else "true"
        )

    def packages(self, period=None):
        return self.package_rows


def populate_store(store, sessions, packages=()):
    tables = InMemoryTables.of(store.spark, sessions, packages)
    return store.restore(tables.sessions(), tables.packages())


def duckdb_result(snapshot_dir, query):
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.SNAPSHOT_SCHEMAS:
            connection.read_parquet(f"{snapshot_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_matches_sql(df, snapshot_dir, query):
    expected_table = duckdb_result(snapshot_dir, query)
    assert df.columns == expected_table.column_names
    actual = rows(df)
    expected = table_rows(expected_table)
    assert (
        Counter(actual) - Counter(expected),
        Counter(expected) - Counter(actual),
    ) == ({}, {})
    if re.search(r"\nORDER BY [^()]*\Z", query):
        assert actual == expected


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
