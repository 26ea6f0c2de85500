"""A small log directory tree with hand-computed expected tables and counters.

All data is synthetic, including the malformed lines.
"""

from envtally.reports.contents import sessions_with_packages
from tests.support import make_session_key, rows

LOGS = {
    "lab/ada/imports.jsonl": [
        '{"timestamp":"2024-01-28T10:00:00Z","user":"ada","pid":11,'
        '"packages":["gridkit.linalg","gridkit","os","_abc","webget","webget.auth"]}',
        '{"timestamp":"2024-01-29T08:00:00+11:00","pid":12,"packages":["tidal"," gridkit "]}',
        "",
        '{"timestamp":',
        '{"timestamp":"2024-01-29T09:00:00Z","user":"","packages":["fluxcore.io",7,null]}',
        '{"timestamp":"2024-02-01T00:00:00","packages":"gridkit"}',
    ],
    "lab/bo/imports.jsonl": [
        '{"timestamp":"2024-01-29T12:00:00Z","packages":["gridkit","fluxcore","MAPLET"]}',
        '{"timestamp":"2024-01-29T01:00:00Z","user":"ada","packages":["coast_mesh"]}',
        '{"packages":["gridkit"]}',
        '{"timestamp":"not a time","packages":["gridkit"]}',
    ],
    "lab-dev/ada/imports.jsonl": [
        '{"timestamp":"2024-01-31T23:30:00-02:00","sys_executable":"/e/bin/python",'
        '"sys_prefix":"/e","packages":["tidal","maplet"]}'
    ],
    "lab-dev/cy/imports.jsonl": ['{"timestamp":"2024-01-29","packages":["json"]}'],
    "lab-dev/idle/imports.jsonl": [],
    **dict.fromkeys(
        [
            "lab/imports.jsonl",
            "lab/bo/imports.jsonl.1",
            "lab/bo/old/imports.jsonl",
            "lab/di/imports.jsonl/imports.jsonl",
        ],
        ['{"timestamp":"2020-01-01","user":"not a proper log","packages":["gridkit"]}'],
    ),
}

ALLOWLIST = """dependencies:
- gridkit>2.0
- tidal==2026.1.0  # pinned
- channel::coast-mesh==1.0
- fluxcore
- maplet
## - webget
"""

# Each tuple is (day, environment, user, source file directory, tracked packages).
EXPECTED_SESSIONS = {
    ("2024-01-28", "lab", "ada", "lab/ada", "gridkit,tidal"),
    ("2024-01-29", "lab", "ada", "lab/ada", "coast_mesh,fluxcore"),
    ("2024-01-29", "lab", "bo", "lab/bo", "fluxcore,gridkit"),
    ("2024-01-29", "lab-dev", "cy", "lab-dev/cy", ""),
    ("2024-02-01", "lab", "ada", "lab/ada", ""),
    ("2024-02-01", "lab-dev", "ada", "lab-dev/ada", "maplet,tidal"),
}


def write_tree(root, files):
    for relative_path, lines in files.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(root)


def stored_sessions(store):
    """Validate the store's session keys and return its rows in ``EXPECTED_SESSIONS`` format."""
    records = rows(sessions_with_packages(store))
    assert [key for key, *_ in records] == [
        make_session_key(ts.date(), env, user) for _, ts, env, user, *_ in records
    ]
    assert len({key for key, *_ in records}) == len(records)
    return {
        (
            str(event_time.date()),
            env,
            user,
            source_file and "/".join(source_file.split("/")[-3:-1]),
            packages,
        )
        for _, event_time, env, user, source_file, packages in records
    }
