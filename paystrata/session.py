"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All day, hour and month calculations use UTC.
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Use a shuffled hash join to avoid sorting the large side when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payments are written several times across the warehouse layers, and zstd compresses them better.
    "spark.sql.parquet.compression.codec": "zstd",
    # Payments take 10-20x their stored or shuffled size in memory, so larger partitions would spill during sorts.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library's results and query plans depend on."""
    for name, value in (
        REQUIRED_SETTINGS | get_unset_settings(spark, PREFERRED_SETTINGS)
    ).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Return the entries of `settings` that are not already set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def create_local_session(
    cores: int | str = "*", memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured local session for development and tests."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Listing local directories on the driver is faster than launching a task for each.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Iterative and incremental jobs repeat their plans. A shared class loader and larger cache avoid recompilation.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("paystrata")
    return configure(builder.config(map=defaults | (settings or {})).getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is still running after an error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
