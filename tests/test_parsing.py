"""Tests for timestamps, session keys, names and JSON lines. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from envtally.functions.keys import build_session_key
from envtally.functions.names import parse_spec_name
from envtally.operators.events import (
    decode_dump_lines,
    decode_log_lines,
    with_line_status,
    with_utc_day,
)
from envtally.operators.name_set import NameSet
from envtally.operators.packages import (
    explode_imports,
    extract_import_names,
    explode_mentions,
)
from envtally.operators.sessions import sessionize
from envtally.settings import ALLOW_DUPLICATE_KEYS_CONF
from envtally.sources.allowlist import default_stdlib
from envtally.sources.logs import open_logs
from tests.support import row_multiset, make_df, make_session_key, physical_plan, rows


def batches_of(strategy):
    """Run a Hypothesis test on a few large batches, since each example costs a Spark job."""
    batch_settings = settings(
        max_examples=4,
        deadline=None,
        derandomize=True,
        suppress_health_check=HealthCheck,
    )
    return lambda test: batch_settings(
        given(batch=st.lists(strategy, min_size=60, max_size=120))(test)
    )


def parse_utc_days(spark, timestamps):
    events = make_df(spark, "raw_timestamp string", [(text,) for text in timestamps])
    return dict(rows(with_utc_day(events), "raw_timestamp", "day"))


def log_lines(spark, lines):
    schema = "source_line bigint, line_text string, env_name string, path_user string"
    return make_df(
        spark, schema, [(n, text, "lab", "folder") for n, text in enumerate(lines)]
    )


def test_valid_timestamps_parse_to_utc_day(spark):
    new_year_timestamps = [
        *(
            "2024-01-01",
            "20240101",
            "2024-01-01T10",
            "2024-01-01 10:00:00",
            "20240101T100000",
        ),
        *(
            "2024-01-01T10:00Z",
            "2024-01-01T10:00:00,5",
            "2024-01-01T23:59:59.99999999999Z",
        ),
        *(
            "2024-01-02T08:00:00+11:00",
            "2024-01-02T0800+1100",
            "2024-01-02T23:58+23:59",
        ),
        *("2023-12-31T23:30-00:30", "2023-12-31T22-02", "\u00a0 2024-01-01T00:00\t"),
    ]
    expected = {
        **dict.fromkeys(new_year_timestamps, date(2024, 1, 1)),
        "2024-03-01T00:00+00:01": date(2024, 2, 29),
        "0001-01-01T00:00:00Z": date.min,
        "9999-12-31T23:59:59Z": date.max,
    }
    assert parse_utc_days(spark, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    timestamps = [
        *(
            None,
            "",
            " ",
            "2024",
            "2024-01",
            "2024-1-1",
            "2024-0101",
            "10:00:00",
            "1704067200",
        ),
        *(
            "2023-02-29",
            "2024-13-01",
            "0000-12-31T23-02",
            "0001-01-01T00+01",
            "9999-12-31T23-01",
        ),
        *(
            "2024-01-01T",
            "2024-01-01Z",
            "2024-01-01t10",
            "2024-01-01  10",
            "2024-01-01T24:00",
        ),
        *(
            "2024-01-01T10:60",
            "2024-01-01T10:00:60",
            "2024-01-01T10:0000",
            "2024-01-01T10:00.5",
        ),
        *(
            "2024-01-01T10:00:00.",
            "2024-01-01T10+24",
            "2024-01-01T10+01:60",
            "2024-01-01T10z",
        ),
        *(
            "2024-01-01 10:00:00 UTC",
            "2024-01-01\n2024-01-01",
            "٢٠٢٤-01-01",
            "2024-01-01,1,1,1,1",
        ),
    ]
    assert parse_utc_days(spark, timestamps) == dict.fromkeys(timestamps)


@batches_of(
    st.datetimes(
        datetime(2, 1, 1),
        datetime(9998, 1, 1),
        timezones=st.integers(-1439, 1439).map(
            lambda n: timezone(timedelta(minutes=n))
        ),
    )
)
def test_timestamps_with_any_offset_parse_to_utc_day(spark, batch):
    expected = {
        timestamp.isoformat(): timestamp.astimezone(UTC).date() for timestamp in batch
    }
    assert parse_utc_days(spark, expected) == expected


@batches_of(st.text() | st.text('\\"u05c%2+ \b\f\n\r\t\x00\x7f~é𠮷'))
def test_session_key_is_hash_of_ascii_json(spark, batch):
    records = [(date(2024, 1, 28), text, text[::-1]) for text in batch]
    df = make_df(spark, "day date, env_name string, user_id string", records)
    assert rows(df, build_session_key(col("day"))) == [
        (make_session_key(*row),) for row in records
    ]


def test_session_source_file_is_first_in_path_component_order(spark):
    events = [
        {"env_name": "e", "user_id": "u", "raw_timestamp": time, "source_file": file}
        for time, file in [
            ("2024-01-01T01", "/r/e/u-2/x"),
            ("2024-01-01T09", "/r/e/u/x"),
        ]
    ]
    sessions = sessionize(make_df(spark, "flat_events", events))
    assert rows(sessions, "source_file", "pid", "source_line") == [
        ("/r/e/u/x", None, None)
    ]


def test_log_line_must_be_a_single_strict_json_object(spark):
    valid = '{"timestamp": "2024-01-01"}'
    malformed = [
        valid + valid,
        f"{valid},{valid}",
        f"{valid} x",
        f"{valid}]",
        f"{valid},0] x",
        valid[:-1],
    ]
    malformed += [
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        "[]",
        "null",
        "7",
    ]
    expected = {
        **dict.fromkeys(malformed, "bad_line"),
        **dict.fromkeys(["", " \t\u00a0"], "blank"),
        **dict.fromkeys(
            ["{}", '{"timestamp": null}', '{"timestamp": "\\t"}'], "no_timestamp"
        ),
        **dict.fromkeys(['{"timestamp": 0}', '{"timestamp": "soon"}'], "bad_timestamp"),
        f"\u00a0{valid}\t": "accepted",
        '{"timestamp": 20240101}': "accepted",
        '{"timestamp": "soon", "timestamp": "2024-01-01"}': "accepted",
        '{"timestamp": "2024-01-01", "timestamp": null}': "no_timestamp",
        '{"job": {"timestamp": "2024-01-01"}, "Timestamp": "2024-01-01"}': "no_timestamp",
    }
    status_df = with_line_status(log_lines(spark, expected))
    assert dict(rows(status_df, "line_text", "status")) == expected


def test_falsy_user_falls_back_to_folder_name(spark):
    falsy_users = ["null", '""', "0", "-0.0", "0e3", "false", "[]", "{ }"]
    string_users = {'" a "': " a ", '"0"': "0", '"[]"': "[]"}
    non_string_users = {"42": "42", "true": "true", "[1, 2]": "[1,2]"}
    expected = {
        **dict.fromkeys(falsy_users, "folder"),
        **string_users,
        **non_string_users,
    }
    decoded = decode_log_lines(
        log_lines(spark, [f'{{"user": {user}}}' for user in expected])
    )
    assert dict(rows(decoded, "source_line", "user_id")) == dict(
        enumerate(expected.values())
    )


def test_numbers_in_string_fields_drop_trailing_zeros(spark):
    lines = [
        '{"user": 1.0, "timestamp": 20240101.0}',
        '{"user": 1.50, "timestamp": 20240101.5}',
    ]
    events = with_utc_day(decode_log_lines(log_lines(spark, lines)))
    assert rows(events, "user_id", "day") == [("1", date(2024, 1, 1)), ("1.5", None)]


def test_parsing_requires_duplicate_keys_config_set_by_open_logs(
    spark, settings, log_root
):
    settings(ALLOW_DUPLICATE_KEYS_CONF, "false")
    with pytest.raises(RuntimeError, match=ALLOW_DUPLICATE_KEYS_CONF):
        decode_log_lines(log_lines(spark, []))
    assert decode_log_lines(open_logs(spark, log_root).lines).count() == 11


_SCALARS = (
    st.none() | st.booleans() | st.integers(-(2**64), 2**64) | st.text() | st.just(1.5)
)
_VALUES = _SCALARS | st.lists(_SCALARS | st.lists(_SCALARS, max_size=1), max_size=4)


@batches_of(st.tuples(st.text(), _VALUES, _VALUES))
def test_dump_fields_discard_values_of_the_wrong_type(spark, batch):
    lines = [
        ("dump", n, json.dumps({"user_id": user, "pid": pid, "packages": packages}))
        for n, (user, pid, packages) in enumerate(batch)
    ]
    decoded = decode_dump_lines(make_df(spark, "dump_lines", lines))
    actual = rows(decoded, "user_id", "pid", "packages")
    for (user, pid, packages), fields in zip(batch, actual, strict=True):
        items = packages if type(packages) is list else []
        assert fields == (
            user,
            pid if type(pid) is int and -(2**63) <= pid < 2**63 else None,
            tuple(item if type(item) is str else None for item in items),
        )


def test_physical_plan_parses_json_only_once(spark):
    accepted = with_line_status(log_lines(spark, ["{}"])).filter("status = 'accepted'")
    assert physical_plan(accepted).count("parseJson") == 1


def test_mentions_are_normalized_to_public_top_level_names(spark):
    imported = [
        "b.x.y",
        "\tb\u00a0",
        "a._c",
        "B",
        "c .d",
        "b",
        "_p",
        ".rel",
        "",
        " ",
        None,
    ]
    events = make_df(
        spark, "id bigint, packages array<string>", [(1, imported), (2, [])]
    )
    assert row_multiset(explode_mentions(events), "package_name") == {
        ("b",): 3,
        ("a",): 1,
        ("B",): 1,
        ("c ",): 1,
    }
    assert row_multiset(
        explode_imports(events), "id", "package_name", "is_event", "is_first"
    ) == {
        **{(event_id, None, True, False): 1 for event_id in (1, 2)},
        **{(1, name, False, True): 1 for name in ("a", "b", "B", "c ")},
        (1, "b", False, False): 2,
    }


def test_parse_spec_name_extracts_package_name(spark):
    expected = {
        "- gridkit==3.12.*": "gridkit",
        "\t-grid-kit >= 1 # why": "grid-kit",
        "channel/label::a::b=1": "a::b",
        "- tidal[all]~=1": "tidal[all]",
        "- tidal\t<2": "tidal",
        "- --index-url x": "--index-url",
        **dict.fromkeys(
            ["dependencies:", "- pip:  # more", "# - a", "-", "", "- ==1", "c:: a"]
        ),
    }
    lines = make_df(spark, "line_text string", [(line,) for line in expected])
    assert dict(rows(lines, "line_text", parse_spec_name(col("line_text")))) == expected


def test_allowlist_has_hyphen_and_underscore_variants_of_third_party_names(spark):
    lines = [
        "- a-b.c-d 1",
        "- a_b",
        "- Case",
        "- os.path",
        "- _private",
        "- .x",
        "- -e",
    ]
    names = extract_import_names(
        make_df(spark, "allowlist_lines", enumerate(lines)), NameSet.of(["os"])
    )
    assert sorted(rows(names)) == [("-e",), ("Case",), ("a-b",), ("a_b",)]


def test_default_stdlib_matches_python_3_11(spark, data_dir):
    stdlib_df = spark.read.parquet(str(data_dir / "sf0.001" / "stdlib_modules.parquet"))
    assert default_stdlib() == NameSet.from_column(stdlib_df, "module_name")
