"""Scratch folders and stores for running jobs in isolation."""

from pyspark.sql import SparkSession

from envtally.files.scratch import ScratchDir
from envtally.sources.snapshot import Snapshot
from envtally.sources.store import Store


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    return ScratchDir(spark, label).uri


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))


def create_store_from_snapshot(snapshot: Snapshot) -> Store:
    """Create a scratch store populated with the snapshot's sessions and packages."""
    return create_empty_store(snapshot.spark).restore(
        snapshot.sessions(), snapshot.packages()
    )
