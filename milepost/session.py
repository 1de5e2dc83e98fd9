"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correct results: dates are in UTC, and a duplicate JSON key keeps its last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning defaults, applied only where the session has no explicit value.
DEFAULT_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, and codegen for parsing wide records can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task that writes to a few run partitions keep a writer open for each instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A row may hold a whole page of records, and a Python worker needs several times the batch size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Streaming jobs must not drop late data, so state is never evicted. Store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which hides skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Disable the relation cache so that a session sees updates to published tables without REFRESH TABLE.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's settings. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("milepost")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to a session, which may have been started elsewhere."""
    for name, value in {**DEFAULT_SETTINGS, **REQUIRED_SETTINGS}.items():
        if name in REQUIRED_SETTINGS or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for actions inside the block, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_max_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Return an equivalent session with at most `max_partitions` shuffle partitions, without modifying `spark`."""
    config_key = "spark.sql.shuffle.partitions"
    if int(spark.conf.get(config_key)) <= max_partitions:
        return spark
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    new_session.conf.set(config_key, str(max_partitions))
    return new_session


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items concurrently, so that small tables do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all actions finish.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
