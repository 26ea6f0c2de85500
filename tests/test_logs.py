"""Tests for log directories and dumps on disk. The malformed lines are synthetic."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from envtally.files.scratch import ScratchDir
from envtally.jobs.dump import dump_log_folder, dump_logs, quarantine_lines
from envtally.reports.monitoring import scan_stats
from envtally.sources.dumps import read_dump_records, read_written_dump
from envtally.sources.logs import open_logs
from tests.awkward import write_snapshot
from tests.sample_tree import write_tree
from tests.support import row_multiset, make_df, physical_plan, rows, utc


def test_valid_log_files_are_ordered_by_environment_then_user(spark, log_root):
    logs = open_logs(spark, log_root)
    folders = ["lab/ada", "lab/bo", "lab-dev/ada", "lab-dev/cy", "lab-dev/idle"]
    assert set(rows(logs.in_load_order())) == {
        (f"{log_root}/{folder}/imports.jsonl", *folder.split("/"), position)
        for position, folder in enumerate(folders, 1)
    }
    assert rows(scan_stats(logs)) == [(5, 10, 1)]
    assert rows(scan_stats(logs.first(2))) == [(2, 8, 1)]


def test_special_characters_in_folder_names_are_preserved(spark, tmp_path):
    folders = ["_e/.u", "a b+c/d%20e", "k=v/zoë", "x[1]/{y}*"]
    root = write_tree(
        tmp_path / "my [logs]", {f"{name}/imports.jsonl": ["{}"] for name in folders}
    )
    logs = open_logs(spark, root + "/")
    expected = sorted(
        (f"{root}/{name}/imports.jsonl", *name.split("/")) for name in folders
    )
    assert sorted(rows(logs.files, "source_file", "env_name", "path_user")) == expected
    assert (
        sorted(rows(logs.first(4).lines, "source_file", "env_name", "path_user"))
        == expected
    )


def test_excluded_log_files_are_not_opened(spark, log_root):
    excluded_file = Path(log_root, "lab-dev/cy/imports.jsonl")
    os.utime(excluded_file, (0, 0))
    logs = open_logs(spark, log_root)
    first_logs = logs.first(2)
    changed_logs = logs.changed_since(utc("2000-01-01"))
    excluded_file.unlink()
    assert (len(rows(first_logs.lines)), len(rows(changed_logs.lines))) == (10, 11)


def test_file_listing_is_distributed_and_paths_are_decoded_once(spark, log_root):
    logs = open_logs(spark, log_root)
    assert "LocalTableScan" not in physical_plan(logs.files)
    assert physical_plan(logs.lines).count("UrlCodec") == 1


def test_lines_are_numbered_across_the_splits_of_a_large_file(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "700")
    large_file = [
        "x" * 2500 if n == 40 else "" if n % 7 == 0 else f"line {n}" for n in range(600)
    ]
    files = {"e/large/imports.jsonl": large_file, "e/small/imports.jsonl": ["a\r", "b"]}
    logs = open_logs(spark, write_tree(tmp_path, files))
    with ScratchDir(spark, "test") as scratch:
        numbered = rows(
            logs.numbered_lines(scratch), "path_user", "source_line", "line_text"
        )

    assert logs.lines.rdd.getNumPartitions() > 8
    assert sorted(numbered) == [
        *(("large", number, text) for number, text in enumerate(large_file, 1)),
        ("small", 1, "a"),
        ("small", 2, "b"),
    ]


def test_dump_has_sorted_keys_and_overwrites_previous_dump(spark, log_root, tmp_path):
    output = str(tmp_path / "dump")
    summary = dump_log_folder(spark, log_root, output)
    parts = Path(summary.output).glob("part-*")
    events = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]

    assert (summary.files, summary.events, summary.bad_lines) == (5, 10, 1)
    assert all(list(event) == sorted(event) for event in events)
    assert {
        "env_name": "lab",
        "packages": ["fluxcore.io", None, None],
        "pid": None,
        "source_file": f"{log_root}/lab/ada/imports.jsonl",
        "source_line": 5,
        "sys_executable": None,
        "sys_prefix": None,
        "timestamp": "2024-01-29T09:00:00Z",
        "user_id": "ada",
    } in events

    dump_log_folder(spark, log_root, output, max_files=1)
    assert sorted(rows(read_written_dump(spark, output), "source_line")) == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]


def test_dump_raises_on_missing_log_folder_unless_allowed(spark, tmp_path):
    missing = str(tmp_path / "missing")
    output = str(tmp_path / "dump")
    with pytest.raises(FileNotFoundError):
        dump_log_folder(spark, missing, output)
    summary = dump_log_folder(spark, missing, output, allow_missing=True)
    assert (summary.files, summary.events, summary.bad_lines) == (0, 0, 0)
    assert read_written_dump(spark, output).isEmpty()


@pytest.mark.parametrize("files", [{"e/u/imports.jsonl": []}, {"e/u/notes.txt": ["x"]}])
def test_dump_is_empty_when_there_are_no_log_lines(spark, tmp_path, files):
    summary = dump_log_folder(
        spark, write_tree(tmp_path / "logs", files), str(tmp_path / "dump")
    )
    assert (summary.events, summary.bad_lines) == (0, 0)
    assert open_logs(spark, str(tmp_path / "logs")).first(3).lines.isEmpty()


def test_read_dump_records_skips_malformed_lines(spark, tmp_path):
    root = write_tree(
        tmp_path, {"a.ndjson": ['{"user_id": 7}', "", '{"user_id"', "[1]"]}
    )
    records = read_dump_records(spark, f"{root}/a.ndjson")
    assert sorted(rows(records, "dump_file", "line_no", "user_id", "packages")) == [
        (f"{root}/a.ndjson", 1, "7", ()),
        (f"{root}/a.ndjson", 4, None, ()),
    ]


def test_quarantine_appends_without_duplicates(spark, log_root, tmp_path):
    def run_quarantine():
        quarantined_df = quarantine_lines(
            open_logs(spark, log_root), str(tmp_path / "quarantine")
        )
        return sorted(rows(quarantined_df, "source_line", "reason"))

    initial_rows = [(3, "no_timestamp"), (4, "bad_line"), (4, "bad_timestamp")]
    assert run_quarantine() == initial_rows
    write_tree(Path(log_root), {"lab/bo/imports.jsonl": ["rotated and torn"]})
    assert run_quarantine() == [(1, "bad_line"), *initial_rows]


def test_dump_is_sorted_across_part_files_of_bounded_size(spark, tmp_path, settings):
    settings("spark.sql.shuffle.partitions", "1")
    sizes = {"a/x": 1500, "a-dev/x": 300}
    line = json.dumps({"sys_prefix": "p" * 1000})
    files = {f"{folder}/imports.jsonl": [line] * size for folder, size in sizes.items()}
    logs = open_logs(spark, write_tree(tmp_path / "logs", files))
    summary = dump_logs(logs, str(tmp_path / "dump"), part_bytes=100_000)
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(summary.output).glob("part-*"))
    ]

    assert max(map(len, parts)) <= 100
    events = (json.loads(text) for part in parts for text in part)
    assert [(f"{event['env_name']}/x", event["source_line"]) for event in events] == [
        (folder, number + 1) for folder, size in sizes.items() for number in range(size)
    ]


def test_snapshot_logs_are_fully_dumped_in_part_files_of_bounded_size(spark, tmp_path):
    file = "/logs/lab/ada/imports.jsonl"
    line = json.dumps({"sys_prefix": "p" * 1000})
    lines = [
        {"source_file": file, "source_line": n, "line_text": line}
        for n in range(1, 2001)
    ]
    logs = open_logs(spark, write_snapshot(tmp_path, {"log_lines": lines}))
    output = str(tmp_path / "dump")
    summary = dump_logs(logs, output, part_bytes=100_000)

    assert (
        max(
            part.read_text().count("\n") for part in Path(summary.output).glob("part-*")
        )
        <= 100
    )
    line_numbers = rows(read_written_dump(spark, output), "source_line")
    assert (summary.events, sorted(line_numbers)) == (
        2000,
        [(n,) for n in range(1, 2001)],
    )


@pytest.mark.parametrize("own_splits", [None, "2"])
def test_dump_reads_compressed_logs_in_splits_of_bounded_size(
    spark, tmp_path, own_splits
):
    session = spark.newSession()
    min_partitions_key = "spark.sql.files.minPartitionNum"
    if own_splits:
        session.conf.set(min_partitions_key, own_splits)
    file = "/logs/lab/ada/imports.jsonl"
    line = json.dumps({"user": "?", "sys_prefix": "p" * 1000})
    lines = make_df(session, "log_lines", [(file, n, line) for n in range(1, 4001)])
    writer = lines.coalesce(1).write.option("maxRecordsPerFile", 40)
    writer.parquet(f"{tmp_path}/log_lines.parquet")
    make_df(session, "log_files", []).write.parquet(f"{tmp_path}/log_files.parquet")
    logs = open_logs(session, str(tmp_path))
    output = str(tmp_path / "dump")
    # Set each line's user to its input partition ID, so rows can be counted per split.
    tagged_line = F.replace("line_text", lit("?"), spark_partition_id().cast("string"))
    logs = replace(logs, scan=logs.scan.withColumn("line_text", tagged_line))
    dump_logs(logs, output, part_bytes=50_000)

    events = read_written_dump(session, output)
    assert max(row_multiset(events, "user_id").values()) <= 200
    assert sorted(rows(events, "source_line")) == [(n,) for n in range(1, 4001)]
    assert session.conf.get(min_partitions_key) == own_splits
