"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from envtally.files.location import Location, write_and_read_parquet
from envtally.settings import eager_shuffle_cleanup

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ACTIVE_SCRATCH_DIR: ContextVar[ScratchDir | None] = ContextVar(
    "short_lived", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local Spark may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="envtally-"))
    return sc.getCheckpointDir()


class ScratchDir(Location):
    """A uniquely named directory under the checkpoint directory.

    When used as a context manager, it is deleted on exit. Otherwise it is kept so that lazily
    evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/envtally/{prefix}_{uuid.uuid4().hex}"
        )

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate its lineage and give it size statistics."""
        with eager_shuffle_cleanup(df.sparkSession):
            return write_and_read_parquet(df, self / uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``ScratchDir.hold``, keeping the files for downstream lazy reads."""
    return (_ACTIVE_SCRATCH_DIR.get() or ScratchDir(df.sparkSession, "rows")).hold(df)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete the files written by ``materialize`` within the block when it exits.

    Any DataFrame that depends on them must be written out before the block ends.
    """
    with ScratchDir(spark, "results") as scratch_dir:
        token = _ACTIVE_SCRATCH_DIR.set(scratch_dir)
        try:
            yield
        finally:
            _ACTIVE_SCRATCH_DIR.reset(token)
