"""Publish dashboard panels as small Parquet tables for a front end to read."""

import warnings
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from envtally.files.location import Location, glob_escape, write_and_read_parquet
from envtally.files.scratch import short_lived_results
from envtally.files.versions import VersionedFolder
from envtally.jobs.ingest import ingest_log_folder
from envtally.operators.name_set import NameSet
from envtally.reports.panels import PANELS, Selection, list_environments
from envtally.sources.store import Store
from envtally.sources.usage_tables import UsageTables

ENVIRONMENTS = "environments"
_WATCH_LIST = "watch_list"


def save_watch_list(store: Store, packages: Iterable[str]) -> None:
    """Save the default key packages for later runs that do not specify any."""
    store.bookmark(_WATCH_LIST).save({"packages": sorted(set(packages))})


def watch_list(store: Store) -> list[str]:
    return store.bookmark(_WATCH_LIST).load().get("packages", [])


def publish_dashboard(
    spark: SparkSession, tables: UsageTables, selection: Selection, folder: str
) -> dict[str, DataFrame]:
    """Write every panel and the environment list, and return the written DataFrames by name.

    If the selection has no key packages, the store's watch list is used. The new version replaces
    the previous one only after all writes succeed. Writes are submitted concurrently because the
    final stages of each are too small to saturate a cluster.
    """
    if not selection.key_packages and isinstance(tables, Store):
        selection = replace(selection, key_packages=watch_list(tables))
    if not selection.key_packages:
        warnings.warn(
            "no watch list is named or saved: two panels will be empty", stacklevel=2
        )
    builders = {panel.__name__: partial(panel, tables, selection) for panel in PANELS}
    builders[ENVIRONMENTS] = partial(list_environments, tables)

    def publish(name: str, version: Location) -> DataFrame:
        with short_lived_results(spark):
            return write_and_read_parquet(builders[name](), version / name)

    with (
        VersionedFolder(spark, folder).next_version() as version,
        ThreadPoolExecutor(len(builders)) as pool,
    ):
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish), n, version)
            for n in builders
        ]
        return {name: future.result() for name, future in zip(builders, futures)}


def load_and_publish(
    spark: SparkSession,
    log_root: str,
    store_root: str,
    dashboard_folder: str,
    allowlist_file: str | None = None,
    *,
    selection: Selection | None = None,
    database: str | None = None,
    stdlib: NameSet | None = None,
) -> dict[str, DataFrame]:
    """Run the scheduled ingest and publish. If the load fails, the previous dashboard is kept."""
    ingest_log_folder(
        spark, log_root, store_root, allowlist_file, database=database, stdlib=stdlib
    )
    store = Store(spark, store_root)
    return publish_dashboard(spark, store, selection or Selection(), dashboard_folder)


def read_panel(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a panel, or ``environments``, from the latest published version."""
    version = VersionedFolder(spark, folder).require_current()
    return spark.read.parquet(glob_escape(f"{version.uri}/{name}"))
