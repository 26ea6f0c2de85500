"""Generate test tables in which nearly every value is an edge case.

All data is synthetic, including the malformed lines.
"""

import json
from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from envtally.schemas import SNAPSHOT_SCHEMAS
from tests.support import arrow_table, make_session_key, package_rows, make_session, utc

ENVIRONMENTS = ["meridian"] * 4 + [
    "meridian-dev",
    "Meridian",
    "meridian ",
    "a+b%20",
    "_é",
    'q"\\',
]
USERS = [
    "svc_nightly",
    "ada",
    "Ada",
    "ada ",
    "ada-b",
    "zoë",
    "𠮷",
    "\uffee",
    "a|b",
    "0",
    "x\ty",
]
MODULES = [
    *(
        "quencore",
        "quencore.io",
        "quencore._libs.x",
        "quencore.",
        "quencore..x",
        "quencore .io",
    ),
    *(
        "\ttolvar\u00a0",
        "Tolvar",
        "brisk_regrid",
        "brisk-regrid",
        "BRISK_regrid",
        "other",
    ),
    *(
        "os",
        "os.path",
        "OS",
        "_private",
        ".relative",
        "",
        " ",
        "解析",
        "a,b",
        "it's",
        None,
    ),
]
STORED_NAMES = [
    *(
        "quencore",
        "quencore ",
        "tolvar",
        "brisk_regrid",
        "brisk-regrid",
        "other",
        "os",
        "os.path",
    ),
    *("_private", "", "解析", "𠮷", "\uffee", "it's"),
]
TIMES = [
    *(
        "2025-05-31",
        "2025-05-31T23:30-01",
        "2025-06-01T00:15:00+23:59",
        "20250630T235959,9999999",
    ),
    *(
        "\u2003 2025-06-30T00Z ",
        "2024-12-31 23:59:59",
        "1970-01-01T00:00:00Z",
        "1582-10-10",
    ),
    *(
        "0001-01-01T00:00:00Z",
        "0001-01-01T00:00+01",
        "9999-12-31T23:59",
        "9999-12-31T23:59-01",
    ),
    *("2025-02-29", "2025-06-01T24:00", "2025-6-1", "1748736000", " ", "", None),
]
SPECS = [
    *(
        "dependencies:",
        "- quencore>=1",
        "\t-  c/l::brisk-regrid 2 # x",
        "tolvar.ext",
        "- it's",
    ),
    *(
        "- never-used",
        "- os",
        "- _hidden",
        "- --pre",
        "- extra[all]~=1",
        "# - other",
        "-",
        "- ==1",
    ),
    *("- pip:", "- a::", "- 解析\u3000"),
]

# Number of leading columns that form each table's key. Unlisted tables default to 1.
_KEY_WIDTHS = {
    "log_lines": 2,
    "dump_lines": 2,
    "env_packages": 2,
    "env_spec_lines": 2,
    "flat_events": 0,
    "staged_packages": 0,
}


def _random_payload(rng):
    return {
        "timestamp": rng.choice([*TIMES, *TIMES[:6], 20250531, False]),
        "pid": rng.choice([7, -7, "7", 7.5, 2**63, None]),
        "sys_executable": rng.choice(["/bin/python", "", None, 3, ["a", 1]]),
        "sys_prefix": rng.choice(["/e/meridian", None, True, {"a": 1}]),
        "packages": rng.choice(
            [rng.choices([*MODULES, 7, ["tolvar"], {}], k=5)] * 5 + [[], "tolvar", None]
        ),
    }


def _random_line(rng, record):
    line = json.dumps(
        {key: value for key, value in record.items() if rng.random() < 0.95},
        ensure_ascii=rng.random() < 0.5,
    )
    corrupted_lines = [
        *(
            "",
            " \t",
            line[:-3],
            line + line,
            f"{line},{line}",
            f"{line},0] x",
            f"{line} x",
        ),
        *(f"[{line}]", "null", "17", line[:-1] + ",}", '{"a": NaN}', f"\u00a0{line}\t"),
        line[:-1] + ', "timestamp": "2025-06-02", "user": "last"}',
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.3 else line


def _logs(rng):
    log_dirs = {f"{rng.choice(ENVIRONMENTS)}/{rng.choice(USERS)}" for _ in range(300)}
    paths = [f"/logs/{log_dir}/imports.jsonl" for log_dir in sorted(log_dirs)]
    paths += [
        *(
            "/logs//ada/imports.jsonl",
            "/logs/a/imports.jsonl",
            "/logs/a/b/c/imports.jsonl",
        ),
        *(
            "/logs/a/b/Imports.jsonl",
            "/logs/a/b/imports.jsonl\n",
            "/x/logs/a/b/imports.jsonl",
        ),
    ]
    modified_times = [
        utc("2025-06-22T23:59:59.999999"),
        utc("2025-06-23"),
        utc("2025-06-29"),
    ]
    files = [
        (path, rng.random() < 0.95, rng.choice(modified_times)) for path in paths[1:]
    ]
    user_values = [*USERS, "", 0, 0.0, False, [], {}, None, 42, True, "false"]
    lines = [
        (
            path,
            line_no,
            _random_line(
                rng, {"user": rng.choice(user_values), **_random_payload(rng)}
            ),
        )
        for path in paths
        for line_no in range(1, rng.randrange(16))
    ]
    return {"log_files": files, "log_lines": lines}


def _random_dump_lines(rng):
    def make_record():
        return {
            "env_name": rng.choice([*ENVIRONMENTS, None, ""]),
            "user_id": rng.choice([*USERS[:4], None, "", 0]),
            "source_file": rng.choice(["/a", "/b", None, 1]),
            "source_line": rng.choice([1, "1", None]),
            **_random_payload(rng),
        }

    files = ["/spool/a/1", "/spool/a-b/1", "/spool/𠮷", "/spool/\uffee"]
    lines = [
        (file, n, _random_line(rng, make_record()))
        for file in files
        for n in range(1, 120)
    ]
    return [*lines, ("/spool/blank", 1, " "), ("/spool/torn", 1, "{")]


def _random_flat_events(rng):
    def make_event():
        env = rng.choice(ENVIRONMENTS)
        user_dir = rng.choice(["ada", "ada-b", "chain", ""])
        user = rng.choice([*USERS, ""])
        return {
            "env_name": env,
            "user_id": user,
            "raw_timestamp": rng.choice([*TIMES, *TIMES[:6]]),
            "sys_prefix": rng.choice(
                [f"/e/{env}", f"/e/{env}//", env, "/usr", "/", "", None]
            ),
            "packages": rng.choices(MODULES, k=rng.randrange(7)),
            "source_file": (
                f"/r/{env}/{user_dir}/imports.jsonl" if "d" in user else "imports.jsonl"
            ),
            "source_line": 1,
        }

    events = [make_event() for _ in range(500)]
    return events + events[:1] * 250


def _store(rng):
    start_dates = [
        "2024-12-29",
        "2025-01-01",
        "2025-03-31",
        "2025-05-30",
        "2025-05-31",
        "2025-06-29",
    ]
    sessions = [
        make_session("2025-03-31T23:59:59.999999", "retired", user)
        for user in ("ada", "gone")
    ]
    for i in range(500):
        day = utc(rng.choice(start_dates)).date() + timedelta(days=rng.randrange(2))
        row = make_session(
            str(day),
            rng.choice(ENVIRONMENTS),
            rng.choice([*USERS, ""]),
            source_file=rng.choice(["/mnt/west/x", "/mnt/western/x", "/logs/x", None]),
            inserted_at=utc(
                rng.choice(["2025-01-02", "2025-06-01", "2025-06-30T01:02:03.4"])
            ),
        )
        if i % 4 == 0:
            row["event_hash"] = f"{i:064x}"
            row["event_time"] += timedelta(
                microseconds=rng.choice([0, 1, 86_399_999_999])
            )
            row["pid"], row["sys_prefix"] = rng.choice([1, None]), rng.choice(
                ["", None, "|"]
            )
        elif i % 9 == 0:
            # Use a fixed date so that the key can belong to a different month than the row.
            row["event_hash"] = make_session_key(
                "2025-05-31", row["env_name"], row["user_id"]
            )
        sessions.append(row)
    sessions = list({row["event_hash"]: row for row in sessions}.values())
    packages = [
        package
        for row in sessions
        for package in package_rows(
            row, *rng.sample(STORED_NAMES, rng.choice([0, 1, 2, 6]))
        )
    ]
    # Drop some sessions to create orphaned package rows.
    return {"env_sessions": sessions[:-12], "env_packages": packages}


def _random_staged_tables(rng, stored_sessions):
    keys = [row["event_hash"] for row in stored_sessions[:5]] + [
        "a",
        "A",
        "b",
        "c",
        "",
        None,
    ]

    def make_staged_session(arrival_no):
        row = make_session(
            "2025-06-05T10:00", user_id=rng.choice(USERS), pid=arrival_no
        )
        row.update(arrival_no=arrival_no, event_hash=rng.choice(keys))
        return {
            **row,
            rng.choice(["event_time", "env_name", "user_id", "pid", "pid"]): None,
        }

    packages = [
        (rng.choice([*keys, "nowhere"]), rng.choice([*STORED_NAMES, None]))
        for _ in range(300)
    ]
    return {
        "staged_sessions": [
            make_staged_session(n) for n in rng.sample(range(-50, 50), 60)
        ],
        "staged_packages": packages,
    }


def generate_edge_case_tables(seed=1):
    rng = Random(seed)
    store_tables = _store(rng)
    run_times = ["2025-01-01", "2025-01-01T23:59:59", "2025-01-04", "2025-02-01"]
    run_counts = [(9, 8, 1), (9, 9, 1), (0, 0, 0), (2**40, 0, 2**40)]
    tables = {
        **_logs(rng),
        **store_tables,
        **_random_staged_tables(rng, store_tables["env_sessions"]),
        "dump_lines": _random_dump_lines(rng),
        "flat_events": _random_flat_events(rng),
        "ingest_runs": [
            (90 - 7 * i, utc(time), "/spool/a/1", *counts)
            for i, (time, counts) in enumerate(zip(run_times, run_counts))
        ],
        "env_spec_lines": [
            (f"/specs/{env}", line_no, env, line)
            for env, lines in [
                ("meridian", [*SPECS, "- other", "- OS"]),
                ("_é", ["# none"]),
            ]
            for line_no, line in enumerate(lines, 1)
        ],
        "allowlist_lines": list(enumerate(SPECS, 1)),
        "stdlib_modules": [("os",), ("json",)],
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def write_snapshot(output_dir, tables, base_dir=None):
    """Write the tables as a Parquet snapshot, upserting by key over an optional base snapshot."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        table = arrow_table(schema, tables.get(name, []))
        if base_dir:
            base_table = pq.read_table(base_dir / f"{name}.parquet").cast(table.schema)
            if key_columns := table.column_names[: _KEY_WIDTHS.get(name, 1)]:
                base_table = base_table.join(
                    table.select(key_columns), key_columns, join_type="left anti"
                )
            table = pa.concat_tables([table, base_table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
