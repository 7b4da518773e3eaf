"""Intermediate tables in the cluster's shared directory.

Writing a table truncates lineage and survives executor loss. Unlike a cached or checkpointed DataFrame, the table
also has accurate size statistics and supports column pruning, which gives downstream steps better query plans.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from paystrata.files import hadoop_path

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="paystrata-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory under the shared one. It is deleted when its `scratch_scope` or the application ends."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete directories created by `create_scratch_dir` in this scope. Write results elsewhere first."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            file_system, path = hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to an intermediate table and read it back, so it is computed only once."""
    return _write_and_read(
        df, f"{create_scratch_dir(df.sparkSession, 'stage')}/rows", compression
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the last two checkpoints on disk."""

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._folder = create_scratch_dir(spark, "iterations")
        self._count = 0

    def store(self, state: DataFrame) -> DataFrame:
        """Write the next state and read it back, deleting the checkpoint from two iterations ago."""
        checkpointed = _write_and_read(
            state, f"{self._folder}/{self._count}", self._compression
        )
        if self._count >= 2:
            file_system, stale_path = hadoop_path(
                self._spark, f"{self._folder}/{self._count - 2}"
            )
            file_system.delete(stale_path, True)
        self._count += 1
        return checkpointed

    def store_and_measure(
        self, state: DataFrame, metric: Column
    ) -> tuple[DataFrame, object]:
        """Call `store` and evaluate an aggregate metric during the write, typically to check for convergence."""
        observation = Observation()
        checkpointed = self.store(state.observe(observation, metric.alias("measure")))
        return checkpointed, observation.get["measure"]


def _write_and_read(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
