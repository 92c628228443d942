"""Spark session setup, shuffle partition sizing and concurrent execution of actions."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_shuffle_setting_lock = threading.Lock()
# Session config for the target number of rows per sort task.
SORT_ROWS = "spark.wardflow.sortRows"
DEFAULT_SORT_ROWS = 500_000
# Above this many partitions (the bypass merge threshold) Spark also sorts its shuffle output,
# so task size grows by up to this factor before more partitions are added.
UNSORTED_SHUFFLE_TASKS, MAX_SORT_GROWTH = 200, 8

# These only affect performance: no result depends on session config, including the time zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Vitals compress to a few bytes per row, so even a small file holds enough rows for several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Refreshes and micro-batches rerun the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in a streaming query.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``conf``."""
    builder = SparkSession.builder.appName("wardflow").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def sort_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows in memory."""
    target_tasks = math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS, str(DEFAULT_SORT_ROWS)))
    )
    return min(
        target_tasks,
        max(UNSORTED_SHUFFLE_TASKS, math.ceil(target_tasks / MAX_SORT_GROWTH)),
    )


@contextmanager
def at_most_shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily cap the session's shuffle partitions at ``tasks``. Holds a lock, so keep the block short."""
    with _shuffle_setting_lock:
        original_partitions = shuffle_tasks(spark)
        spark.conf.set(SHUFFLE_PARTITIONS, min(original_partitions, tasks))
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs can use the cores a large job leaves idle.

    Returns the results in input order. If any action fails, the first error is raised once all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
