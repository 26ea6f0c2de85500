"""Tests that streaming results match a single batch run across micro-batches and restarts.

The malformed lines are synthetic test data.
"""

import json
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from envtally.files.location import Location
from envtally.jobs.dump import dump_log_folder
from envtally.jobs.upload import upload_dump_files
from envtally.sources.logs import stream_log_lines
from envtally.sources.mounted_files import read_numbered_lines
from envtally.sources.store import Store
from envtally.sources.tables import stream_table
from envtally.streaming import measures
from envtally.streaming.growing_logs import LogSpool
from envtally.streaming.ingest import stream_dump_folder, stream_log_folder
from envtally.streaming.live_table import LiveTable
from tests.sample_tree import EXPECTED_SESSIONS, stored_sessions, write_tree
from tests.support import arrow_table, make_df, rows, crash_after_append, utc

EVENT_SCHEMA = (
    "raw_timestamp string, env_name string, user_id string, packages array<string>"
)
EVENT_FILES = [
    [
        ("2024-01-02", "lab", "ada", ["tidal.io"]),
        ("2024-01-02", "lab", "ada", ["tidal"]),
    ],
    [("2024-01-02", "dev", "ada", [" tidal"]), ("never", "lab", "bo", ["tidal"])],
    [("2024-01-02", "lab", "ada", ["tidal"]), ("2020-01-01", "a", "ada", [])],
]
LATE, DAY = date(2020, 1, 1), date(2024, 1, 2)


def test_dump_stream_resumes_after_crash_and_is_audited_once(
    spark, tmp_path, store_root, monkeypatch
):
    def make_record(day, *packages):
        return json.dumps(
            {"env_name": "e", "user_id": "u", "timestamp": day, "packages": packages}
        )

    def run_stream():
        paths = str(tmp_path / "spool"), store_root, str(tmp_path / "checkpoint")
        return stream_dump_folder(spark, *paths, batch_bytes=1)

    dump_files = {
        "1.ndjson": [make_record("2024-05-01", "a"), make_record("never", "a")],
        "2.ndjson": [
            make_record("2024-05-01", "a", "b"),
            make_record("2020-01-01", "c"),
        ],
    }
    write_tree(tmp_path / "spool", dump_files)
    crash_after_append(monkeypatch, 4)
    with pytest.raises(StreamingQueryException, match="raise Stop"):
        run_stream()
    store = Store(spark, store_root)
    assert store.runs().isEmpty()

    run_stream()
    run_stream()
    assert stored_sessions(store) == {
        ("2024-05-01", "e", "u", None, "a,b"),
        ("2020-01-01", "e", "u", None, "c"),
    }
    assert sorted(rows(store.runs(), "id", "rows_parsed", "bad_rows")) == [
        (1, 3, 1),
        (2, 0, 0),
    ]


def test_streaming_log_ingest_matches_batch_load(
    spark, log_root, store_root, allowlist_file, tmp_path
):
    stream_log_folder(
        spark, log_root, store_root, str(tmp_path / "checkpoint"), allowlist_file
    )
    assert stored_sessions(Store(spark, store_root)) == EXPECTED_SESSIONS


def test_batch_and_stream_read_the_same_dump_files(spark, log_root, tmp_path):
    def make_dump_lines(user):
        return [
            json.dumps({"env_name": "e", "user_id": user, "timestamp": "2024-05-01"})
        ]

    spool_dir = tmp_path / "spool"
    store_roots = [str(tmp_path / name) for name in ("at_once", "streamed")]
    dump_log_folder(spark, log_root, str(spool_dir / "own"))
    dump_log_folder(spark, log_root, str(spool_dir / "own"), max_files=2)
    folders = ["east", "west/v20240501", "own/v00000003", "own/_draft"]
    write_tree(
        spool_dir, {f"{folder}/1.ndjson": make_dump_lines(folder) for folder in folders}
    )

    batch_result = upload_dump_files(spark, str(spool_dir), store_roots[0])
    stream_result = stream_dump_folder(
        spark, str(spool_dir), store_roots[1], str(tmp_path / "checkpoint")
    )
    batch_sessions, stream_sessions = (
        stored_sessions(Store(spark, root)) for root in store_roots
    )
    assert (batch_result.counts, batch_sessions) == (
        stream_result.counts,
        stream_sessions,
    )
    assert batch_result.counts.rows_parsed == 6 + 2
    assert {user for _, env, user, *_ in batch_sessions if env != "lab"} == set(
        folders[:2]
    )


def test_tailed_log_lines_are_ingested_exactly_once(
    spark, tmp_path, store_root, monkeypatch
):
    def make_line(day):
        return (
            json.dumps({"timestamp": f"2024-05-{day:02}", "packages": ["tidal"]}) + "\n"
        )

    def write_and_ingest(**logs_by_user):
        for user, text in logs_by_user.items():
            (log_dir / "lab" / user).mkdir(parents=True, exist_ok=True)
            (log_dir / "lab" / user / "imports.jsonl").write_bytes(text.encode())
        stream_log_folder(spark, str(log_dir), store_root, quality_folder=quality_dir)
        quality_rows = rows(
            LiveTable(spark, quality_dir, measures.line_quality()).read()
        )
        return {file.split("/")[-2]: counts for file, *counts in quality_rows}

    log_dir = tmp_path / "logs"
    quality_dir = str(tmp_path / "quality")
    assert write_and_ingest() == {}
    initial_counts = write_and_ingest(
        ada=make_line(1) + make_line(2)[:9],
        bo=make_line(1),
        cy="\ufeff\r\n",
        di=make_line(1)[:-1],
    )
    assert initial_counts == {
        "ada": [0, 0, 0, 1],
        "bo": [0, 0, 0, 1],
        "cy": [1, 0, 0, 0],
    }

    crash_after_append(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="raise Stop"):
        # ada's partial line is completed and duplicated; bo's log is rotated and has grown again.
        write_and_ingest(
            ada=make_line(1) + make_line(2) * 2, bo=make_line(3) + "{torn\n"
        )
    assert write_and_ingest(di=make_line(1)) == {
        "ada": [0, 0, 0, 3],
        "bo": [0, 1, 0, 2],
        "cy": [1, 0, 0, 0],
        "di": [0, 0, 0, 1],
    }
    store = Store(spark, store_root)
    assert (len(stored_sessions(store)), store.packages().count()) == (5, 5)
    assert sorted(rows(store.runs(), "id", "rows_parsed")) == [(1, 0), (2, 2), (3, 4)]


def test_unchanged_logs_do_not_create_new_spool_version(spark, log_root, tmp_path):
    for _ in range(2):
        LogSpool(spark, log_root, str(tmp_path / "spool")).take_new_lines()
    assert [entry.name for entry in (tmp_path / "spool").iterdir()] == ["v00000001"]


def test_large_log_is_split_into_small_spool_files(spark, tmp_path):
    root = write_tree(tmp_path / "logs", {"lab/ada/imports.jsonl": ["{}"] * 60_000})
    LogSpool(spark, root, str(tmp_path / "spool")).take_new_lines()
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("spool/*/lines/*.parquet")
    ]
    assert sum(row_counts) == 60_000 and max(row_counts) <= 25_000


@pytest.mark.parametrize("mounted_at_first", [True, False])
def test_mounted_and_remote_readers_resume_from_each_others_offsets(
    spark, tmp_path, monkeypatch, mounted_at_first
):
    def write_and_spool(is_mounted, **logs_by_user):
        for user, data in logs_by_user.items():
            (tmp_path / "logs/lab" / user).mkdir(parents=True, exist_ok=True)
            (tmp_path / "logs/lab" / user / "imports.jsonl").write_bytes(data)
        monkeypatch.setattr(Location, "is_mounted", is_mounted)
        LogSpool(
            spark, str(tmp_path / "logs"), str(tmp_path / "spool")
        ).take_new_lines()
        lines_df = spark.read.parquet(str(max(tmp_path.glob("spool/*/lines"))))
        return sorted(
            text for (text,) in rows(lines_df.selectExpr("binary(line_text)"))
        )

    initial_content = b"\xef\xbb\xbfa\r\n\xff\nb\rb\nc"
    initial_lines = write_and_spool(mounted_at_first, ada=initial_content, bo=b"x\n")
    assert initial_lines == [b"a", b"b", b"b", b"x", "\ufffd".encode()]
    assert write_and_spool(
        not mounted_at_first, ada=initial_content + b"d\n", bo=b"y\nz\nw"
    ) == [b"cd", b"y", b"z"]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_mounted_reader_numbers_lines_across_splits_up_to_listed_file_size(
    spark, tmp_path, split_bytes
):
    text = "one\n\n\n" + "x" * 30 + "\ntwo\r\nthree\n"
    file = tmp_path / "log"
    file.write_bytes(text.encode())
    sizes = range(1, len(text) + 1)
    files_df = make_df(
        spark, "source_file string, size bigint", [(str(file), size) for size in sizes]
    )
    lines_df = read_numbered_lines(files_df, split_bytes)
    assert sorted(rows(lines_df, "size", "source_line", "line_text")) == [
        (size, *line)
        for size in sizes
        for line in enumerate(text[:size].removesuffix("\n").split("\n"), 1)
    ]


def test_plain_file_stream_of_logs_is_rejected(spark, log_root):
    with pytest.raises(ValueError, match="follow_logs"):
        stream_log_lines(spark, log_root)


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (
            measures.daily_active_users,
            [(LATE, "a", 1), (DAY, "dev", 1), (DAY, "lab", 1)],
        ),
        (lambda: measures.key_package_usage(["tidal"]), [(DAY, "tidal", 1, 2)]),
        (measures.user_activity, [("ada", LATE, DAY, 2, 3, "dev")]),
    ],
)
def test_live_table_is_correct_after_replay_and_compaction(
    spark, tmp_path, monkeypatch, settings, measure, expected
):
    def write_and_stream(*file_indexes):
        for index in file_indexes:
            file = events_dir / f"{index}.parquet"
            pq.write_table(arrow_table(EVENT_SCHEMA, EVENT_FILES[index]), file)
            # Set each file's mtime a year before the previous one's, as can happen with copies.
            os.utime(file, (0, utc(f"{2020 - index}-01-01").timestamp()))
        stream_df = stream_table(spark, str(events_dir), "flat_events", batch_bytes=1)
        table.follow(stream_df).awaitTermination()

    settings("spark.sql.shuffle.partitions", "2")
    events_dir = tmp_path / "flat_events.parquet"
    events_dir.mkdir()
    table = LiveTable(spark, str(tmp_path / "live"), measure())
    crash_after_append(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="raise Stop"):
        write_and_stream(0, 1)
    table.compact()
    write_and_stream(2)

    assert sorted(rows(table.read())) == expected
    table.compact()
    assert sorted(rows(table.read())) == expected
