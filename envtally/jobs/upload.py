"""Load event dumps into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from envtally.jobs.load import RunSummary, load_events
from envtally.jobs.store_setup import set_up_store
from envtally.operators.events import (
    decode_dump_lines,
    is_loadable,
    drop_malformed,
    with_utc_day,
)
from envtally.operators.name_set import NameSet
from envtally.operators.numbering import add_row_numbers
from envtally.operators.packages import PackageRules
from envtally.sources.allowlist import read_rules
from envtally.sources.dumps import read_dump_lines
from envtally.sources.store import Store


def upload_dump_files(
    spark: SparkSession,
    dump_path: str,
    store_root: str,
    allowlist_file: str | None = None,
    *,
    cleanup: bool = False,
    database: str | None = None,
    stdlib: NameSet | None = None,
) -> RunSummary:
    """Set up the store, then load a dump file or a folder of dump files in a single run."""
    rules = read_rules(spark, allowlist_file, stdlib)
    lines = read_dump_lines(spark, dump_path)
    store = set_up_store(spark, store_root, database)
    return upload_dump_lines(lines, store, rules, dump_path, cleanup)


def upload_dump_lines(
    lines: DataFrame,
    store: Store,
    rules: PackageRules,
    input_file: str,
    cleanup: bool = False,
) -> RunSummary:
    """Load dump lines. A new session takes its ``source_file`` from its first record."""
    return load_events(decode_dump_lines(lines), store, rules, input_file, cleanup)


def audit_dump_files(lines: DataFrame, store: Store) -> None:
    """Append one audit row per dump file, ordered by file name."""
    counts = (
        with_utc_day(drop_malformed(decode_dump_lines(lines)))
        .groupBy("dump_file")
        .agg(
            count("*").alias("rows_in_file"),
            count_if(is_loadable()).alias("rows_parsed"),
            count_if(~is_loadable()).alias("bad_rows"),
        )
    )
    counts_per_file = (
        lines.select("dump_file").distinct().join(counts, "dump_file", "left").fillna(0)
    )
    runs = counts_per_file.withColumnRenamed("dump_file", "input_file")
    store.add_runs(add_row_numbers(runs, ["input_file"], "run_no"))
