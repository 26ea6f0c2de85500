import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from envtally.settings import ALLOW_DUPLICATE_KEYS_CONF
from envtally.sources.store import Store
from tests.awkward import generate_edge_case_tables, write_snapshot
from tests.sample_tree import ALLOWLIST, LOGS, write_tree

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -Xms2g "
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(ALLOW_DUPLICATE_KEYS_CONF, "true")
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # The remaining settings reduce startup overhead for the many small test jobs.
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_snapshot(tmp_path_factory, data_dir):
    """Return the path to a snapshot that merges edge-case rows into the sf0.01 tables."""
    return write_snapshot(
        tmp_path_factory.mktemp("mixed"),
        generate_edge_case_tables(),
        data_dir / "sf0.01",
    )


@pytest.fixture
def store_root(tmp_path):
    """Return a store path named after the test, which also isolates its catalog database."""
    return str(tmp_path / tmp_path.name)


@pytest.fixture
def store(spark, store_root):
    return Store(spark, store_root)


@pytest.fixture
def log_root(tmp_path):
    return write_tree(tmp_path / "logs", LOGS)


@pytest.fixture
def allowlist_file(tmp_path):
    path = tmp_path / "tracked.txt"
    path.write_text(ALLOWLIST)
    return str(path)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
