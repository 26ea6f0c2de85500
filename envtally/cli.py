"""Command-line interface with one subcommand per job. Counters are printed as JSON lines."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from envtally.analytics.packages import build_watch_report
from envtally.counters import LOGGER
from envtally.files.guard import WriterLockError
from envtally.files.location import Location
from envtally.jobs import maintenance
from envtally.jobs.dashboard import (
    load_and_publish,
    publish_dashboard,
    save_watch_list,
    watch_list,
)
from envtally.jobs.dump import dump_log_folder, quarantine_lines
from envtally.jobs.export import export_tables
from envtally.jobs.ingest import ingest_log_folder
from envtally.jobs.store_setup import run_sql, set_up_store
from envtally.jobs.summary import DailySummary
from envtally.jobs.upload import upload_dump_files
from envtally.period import Period
from envtally.plans.index import PLANS
from envtally.reports.monitoring import integrity_violations
from envtally.reports.panels import ALL_ENVIRONMENTS, Selection
from envtally.sources.allowlist import read_rules
from envtally.sources.database import Database
from envtally.sources.dumps import stream_dump_events
from envtally.sources.logs import open_logs
from envtally.sources.store import TARGET_FILE_BYTES, Store
from envtally.streaming import measures
from envtally.streaming.growing_logs import follow_logs
from envtally.streaming.ingest import stream_dump_folder, stream_log_folder
from envtally.streaming.live_table import LiveTable, IncrementalAggregate

_USAGE_MEASURES = {
    "active-users": lambda _: measures.daily_active_users(),
    "key-packages": measures.key_package_usage,
    "user-activity": lambda _: measures.user_activity(),
}

_ARGUMENTS = {
    "logs": {"help": "folder that holds ENV/USER/imports.jsonl"},
    "dump": {"help": "a dump file or a folder of them"},
    "store": {"help": "folder of the store"},
    "archive": {"help": "folder of an archive store"},
    "source": {"help": "folder of a store, or the JDBC URL of a database"},
    "output": {"help": "folder to write to"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "condition": {"help": "SQL condition on the columns of a session"},
    "query": {"help": "SQL over the tables and views"},
    "url": {"help": "JDBC URL"},
    "measure": {"choices": _USAGE_MEASURES},
    "name": {"choices": PLANS, "metavar": "name", "help": "one of the plans below"},
    "snapshot": {"help": "folder of NAME.parquet tables"},
    "--allowlist": {
        "help": "package list that names what to track (default: everything)"
    },
    "--database": {
        "help": "catalog database for tables and views (default: the store's name)"
    },
    "--max-files": {
        "type": int,
        "default": 0,
        "help": "read only the first files (0: all)",
    },
    "--allow-missing": {
        "action": "store_true",
        "help": "take a missing log folder as empty",
    },
    "--changed-only": {
        "action": "store_true",
        "help": "skip logs unchanged since the last run",
    },
    "--cleanup": {
        "action": "store_true",
        "help": "first delete stored packages not tracked",
    },
    "--every": {
        "help": "keep running and look for input at this interval, e.g. '5 minutes'"
    },
    "--before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO 8601 time",
    },
    "--months": {
        "type": lambda month: date.fromisoformat(f"{month}-01"),
        "nargs": "+",
        "required": True,
        "metavar": "YYYY-MM",
    },
    "--file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size of the merged files",
    },
    "--quality": {
        "help": "folder of a live table of each log's blank, bad and accepted lines"
    },
    "--compact": {
        "action": "store_true",
        "help": "first fold the table's past batches into one",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "default: 30 days before the end",
    },
    "--end": {"type": datetime.fromisoformat, "help": "default: now"},
    "--environment": {"default": ALL_ENVIRONMENTS, "help": "default: all"},
    "--watch": {
        "nargs": "*",
        "default": (),
        "metavar": "PACKAGE",
        "help": "default: as saved",
    },
    "--properties": {
        "type": Path,
        "help": "local file of key=value lines, such as the password",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
_SELECTION_ARGS = "--start", "--end", "--environment", "--watch"
_STREAMING_ARGS = "checkpoint", "--allowlist", "--database", "--every"

Handler = Callable[[SparkSession, Namespace], object]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command(
    "ingest",
    "logs",
    "store",
    "--allowlist",
    "--database",
    "--max-files",
    "--changed-only",
    "--cleanup",
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a tree of import logs into a store."""
    ingest_log_folder(
        spark,
        args.logs,
        args.store,
        args.allowlist,
        max_files=args.max_files,
        changed_only=args.changed_only,
        cleanup=args.cleanup,
        database=args.database,
    )


@_register_command(
    "run", "logs", "store", "output", "--allowlist", "--database", *_SELECTION_ARGS
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Load a tree of import logs, then publish the dashboard."""
    paths = args.logs, args.store, args.output, args.allowlist
    load_and_publish(
        spark, *paths, selection=_parse_selection(args), database=args.database
    )


@_register_command("dump", "logs", "output", "--max-files", "--allow-missing")
def _dump(spark: SparkSession, args: Namespace) -> None:
    """Flatten a tree of import logs into a dump of JSON lines."""
    dump_log_folder(
        spark,
        args.logs,
        args.output,
        max_files=args.max_files,
        allow_missing=args.allow_missing,
    )


@_register_command("upload", "dump", "store", "--allowlist", "--database", "--cleanup")
def _upload(spark: SparkSession, args: Namespace) -> None:
    """Load event dumps into a store."""
    upload_dump_files(
        spark,
        args.dump,
        args.store,
        args.allowlist,
        cleanup=args.cleanup,
        database=args.database,
    )


@_register_command("stream-dumps", "dump", "store", *_STREAMING_ARGS)
def _stream_dumps(spark: SparkSession, args: Namespace) -> None:
    """Load dump files as they arrive."""
    paths = args.dump, args.store, args.checkpoint, args.allowlist
    stream_dump_folder(spark, *paths, every=args.every, database=args.database)


@_register_command("stream-logs", "logs", "store", *_STREAMING_ARGS, "--quality")
def _stream_logs(spark: SparkSession, args: Namespace) -> None:
    """Load the lines of new and growing logs, each once."""
    paths = args.logs, args.store, args.checkpoint, args.allowlist
    stream_log_folder(
        spark,
        *paths,
        quality_folder=args.quality,
        every=args.every,
        database=args.database,
    )


@_register_command(
    "live-usage",
    "measure",
    "dump",
    "output",
    "--watch",
    "--every",
    "--compact",
    "--save",
)
def _live_usage(spark: SparkSession, args: Namespace) -> None:
    """Keep a usage table current from arriving dump files, and show it when they end."""
    if args.measure == "key-packages" and not args.watch:
        sys.exit("envtally: key-packages needs --watch")
    table = _create_live_table(spark, _USAGE_MEASURES[args.measure](args.watch), args)
    table.follow(stream_dump_events(spark, args.dump), args.every).awaitTermination()
    _save_or_show(table.read(), args)


@_register_command("live-quality", "logs", "output", "--every", "--compact", "--save")
def _live_quality(spark: SparkSession, args: Namespace) -> None:
    """Keep count of each log's blank, bad and accepted lines, and show them when the logs end."""
    table = _create_live_table(spark, measures.line_quality(), args)
    for lines_df in follow_logs(spark, args.logs, f"{args.output}/spool", args.every):
        table.follow(lines_df).awaitTermination()
    _save_or_show(table.read(), args)


@_register_command("quarantine", "logs", "output")
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Set aside the log lines that a load would lose."""
    quarantine_lines(open_logs(spark, args.logs), args.output)


@_register_command("cleanup", "store", "--allowlist", "--database")
def _cleanup(spark: SparkSession, args: Namespace) -> None:
    """Delete private, standard-library and untracked package rows."""
    maintenance.clean_packages(
        _open_cataloged_store(spark, args), read_rules(spark, args.allowlist)
    )


@_register_command("delete", "store", "condition", "--database")
def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete sessions together with their packages."""
    maintenance.delete_sessions(_open_cataloged_store(spark, args), args.condition)


@_register_command("archive", "store", "output", "--before", "--database")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old sessions and their packages to an archive store."""
    maintenance.archive_sessions(
        _open_cataloged_store(spark, args), Store(spark, args.output), args.before
    )


@_register_command("restore", "archive", "store", "--months", "--database")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Bring archived months back into a store."""
    maintenance.restore_months(
        _open_existing_store(spark, args.archive),
        _open_cataloged_store(spark, args),
        args.months,
    )


@_register_command("collapse", "store", "output")
def _collapse(spark: SparkSession, args: Namespace) -> None:
    """Write a new store in which per-process rows are merged into daily sessions."""
    maintenance.collapse_sessions(
        _open_existing_store(spark, args.store), Store(spark, args.output)
    )


@_register_command("check", "store", "--save")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Count repeated keys, missing values and orphan packages."""
    store = _open_existing_store(spark, args.store)
    _save_or_show(integrity_violations(store.sessions(), store.packages()), args)


@_register_command("compact", "store", "--file-mb", "--database")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a store's small files."""
    maintenance.compact_store(_open_cataloged_store(spark, args), args.file_mb << 20)


@_register_command("superseded", "store")
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the table versions that are no longer in use."""
    for path in _open_existing_store(spark, args.store).superseded():
        print(path)


@_register_command("summary", "store", "output")
def _summary(spark: SparkSession, args: Namespace) -> None:
    """Bring a stored daily usage summary up to date."""
    DailySummary(spark, args.output).refresh(_open_existing_store(spark, args.store))


@_register_command("dashboard", "source", "output", *_SELECTION_ARGS, "--properties")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish all dashboard panels."""
    is_jdbc_url = args.source.startswith("jdbc:")
    tables = (
        _open_database(spark, args.source, args)
        if is_jdbc_url
        else _open_existing_store(spark, args.source)
    )
    publish_dashboard(spark, tables, _parse_selection(args), args.output)


@_register_command(
    "watch", "store", "--watch", "--allowlist", "--start", "--end", "--save"
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Report on the watched packages. Naming some saves them as the standing watch list."""
    store = _open_existing_store(spark, args.store)
    if args.watch:
        save_watch_list(store, args.watch)
    rules = read_rules(spark, args.allowlist)
    _save_or_show(
        build_watch_report(store, watch_list(store), rules, _parse_period(args)), args
    )


@_register_command("export", "store", "url", "--properties")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Add the rows that a SQL database lacks."""
    export_tables(
        _open_existing_store(spark, args.store), _open_database(spark, args.url, args)
    )


@_register_command("sql", "store", "query", "--database", "--save")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query a store's tables and views."""
    _save_or_show(run_sql(_open_cataloged_store(spark, args), args.query), args)


@_register_command("plan", "name", "snapshot", "--save")
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a snapshot."""
    _save_or_show(PLANS[args.name](spark, args.snapshot), args)


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    """Open a store or raise if it is missing, so a mistyped path is not treated as empty.

    Only load jobs create a store.
    """
    if not (Location(spark, root) / "env_sessions").exists():
        raise FileNotFoundError(f"no store at {root}")
    return Store(spark, root)


def _open_cataloged_store(spark: SparkSession, args: Namespace) -> Store:
    return set_up_store(
        spark, _open_existing_store(spark, args.store).root.uri, args.database
    )


def _open_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    lines = args.properties.read_text().splitlines() if args.properties else []
    return Database(
        spark, url, dict(line.split("=", 1) for line in lines if "=" in line)
    )


def _parse_selection(args: Namespace) -> Selection:
    return Selection(_parse_period(args), args.environment, args.watch)


def _parse_period(args: Namespace) -> Period:
    default_period = Period.last_days(30, args.end)
    return Period(args.start or default_period.start, default_period.end)


def _create_live_table(
    spark: SparkSession, aggregate: IncrementalAggregate, args: Namespace
) -> LiveTable:
    table = LiveTable(spark, args.output, aggregate)
    if args.compact:
        table.compact()
    return table


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(100, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "envtally", description="Usage telemetry for shared environments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    plan_descriptions = (
        f"  {name}\n      {plan.__doc__}" for name, plan in PLANS.items()
    )
    subparsers.choices["plan"].epilog = "\n".join(["plans:", *plan_descriptions])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("envtally").getOrCreate()
    stdout_handler = logging.StreamHandler(sys.stdout)
    LOGGER.addHandler(stdout_handler)
    LOGGER.setLevel(logging.INFO)
    try:
        args.handler(spark, args)
    except (FileNotFoundError, WriterLockError) as error:
        sys.exit(f"envtally: {error}")
    finally:
        LOGGER.removeHandler(stdout_handler)
