"""Test the CLI end to end, from log ingestion to dashboard publishing."""

import json
from datetime import date

import pytest

from envtally.cli import main
from envtally.jobs.dashboard import read_panel
from tests.support import package_rows, rows


def test_ingest_query_and_publish(
    spark, log_root, store_root, allowlist_file, tmp_path, capsys
):
    main(
        [
            "ingest",
            log_root,
            store_root,
            "--allowlist",
            allowlist_file,
            "--max-files",
            "2",
        ]
    )
    load_summary, scan_summary = map(json.loads, capsys.readouterr().out.splitlines())
    assert (
        load_summary["rows_parsed"],
        scan_summary["files"],
        scan_summary["bad_lines"],
    ) == (6, 2, 1)

    main(
        [
            "sql",
            store_root,
            "SELECT env_name, count(*) FROM env_sessions GROUP BY env_name",
        ]
    )
    assert "|lab     |4       |" in capsys.readouterr().out

    dashboard_dir = str(tmp_path / "dashboard")
    main(["watch", store_root, "--end", "2024-02-01", "--watch", "fluxcore"])
    assert "|fluxcore    |true      |2 " in capsys.readouterr().out
    main(["run", log_root, store_root, dashboard_dir, "--end", "2024-02-01"])
    assert rows(read_panel(spark, dashboard_dir, "key_package_totals")) == [
        ("lab", "fluxcore", 2, 2)
    ]


def test_live_commands_build_tables_from_dumps_and_logs(spark, log_root, tmp_path):
    dump_dir, usage_dir, quality_dir = (
        str(tmp_path / name) for name in ("dump", "usage", "quality")
    )
    main(["dump", log_root, dump_dir])
    main(
        [
            "live-usage",
            "key-packages",
            dump_dir,
            usage_dir,
            "--watch",
            "fluxcore",
            "--save",
            f"{usage_dir}.1",
        ]
    )
    main(["live-quality", log_root, quality_dir, "--save", f"{quality_dir}.1"])

    assert rows(spark.read.parquet(f"{usage_dir}.1")) == [
        (date(2024, 1, 29), "fluxcore", 2, 2)
    ]
    counters = rows(spark.read.parquet(f"{quality_dir}.1"))
    assert (f"{log_root}/lab/ada/imports.jsonl", 1, 1, 0, 4) in counters


def test_plan_command_saves_result(spark, data_dir, tmp_path):
    snapshot_dir = data_dir / "sf0.001"
    output_dir = str(tmp_path / "count")
    main(["plan", "session_count", str(snapshot_dir), "--save", output_dir])
    sessions_df = spark.read.parquet(str(snapshot_dir / "env_sessions.parquet"))
    assert rows(spark.read.parquet(output_dir)) == [(sessions_df.count(),)]


def test_missing_store_fails_without_creating_it(tmp_path):
    with pytest.raises(SystemExit, match="no store at"):
        main(["dashboard", str(tmp_path / "mistyped"), str(tmp_path / "dashboard")])
    assert not list(tmp_path.iterdir())
