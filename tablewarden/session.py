"""Spark session setup, recommended settings, and configuration helpers for the jobs."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile longer methods, which masking a very wide table would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs share many steps, so cache their generated code to compile it once per executor.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Names and statements are highly repetitive, so they expand more than tenfold when decompressed.
STORED_BYTES_PER_TASK = 16 * 2**20
# Approximate ratio of shuffle size to on-disk size, as shuffle data is not dictionary-encoded.
_SHUFFLE_EXPANSION_FACTOR = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which `settings` may override.

    The jobs produce the same results in any other session.
    """
    builder = SparkSession.builder.appName("tablewarden")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def compute_partition_count(spark: SparkSession, stored_bytes: int) -> int:
    """Return the partition count for this on-disk size, at least the configured shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 1), ceil(stored_bytes / STORED_BYTES_PER_TASK))


def compute_task_count(spark: SparkSession, stored_bytes: int = 0) -> int:
    """Return `compute_partition_count`, raised to the default parallelism to use every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        compute_partition_count(spark, stored_bytes),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small stages do not leave executors idle.

    Returns the results in order. If a step fails, its error is raised after all steps finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for settings that are unset in the session."""
    unset_names = [name for name in defaults if spark.conf.get(name, None) is None]
    try:
        for name in unset_names:
            spark.conf.set(name, defaults[name])
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def limit_task_size(spark: SparkSession, stored_bytes: int) -> AbstractContextManager:
    """Return a context manager that caps task size, so that the task count scales with the input.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
    A row that expands into several statements takes about twenty times its size in memory.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions,
        ceil(stored_bytes * _SHUFFLE_EXPANSION_FACTOR / STORED_BYTES_PER_TASK),
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": STORED_BYTES_PER_TASK // 2,
        # Use a shuffled hash join, which avoids sorting, if one side's partitions are all this small.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": STORED_BYTES_PER_TASK
        // 2,
        "spark.sql.files.maxPartitionBytes": STORED_BYTES_PER_TASK,
    }
    return session_defaults(
        spark, {name: str(value) for name, value in settings.items()}
    )
