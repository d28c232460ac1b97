"""Spark session setup for the CLI and tests, partitioning helpers and concurrent job submission."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming state per user-movie pair or request is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings do not affect results, so the library works with any session."""
    builder = SparkSession.builder.appName("tallyfit").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def compute_task_count(
    spark: SparkSession, total_work: float, max_per_task: float, min_per_task: float = 0
) -> int:
    """Return a task count that limits the work per task to ``max_per_task``.

    The count is rounded up to a multiple of the core count, but may drop below the core count to meet ``min_per_task``.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, math.ceil(total_work / max_per_task))
    if min_tasks > n_cores or not min_per_task:
        return n_cores * math.ceil(min_tasks / n_cores)
    return max(min_tasks, min(n_cores, math.ceil(total_work / min_per_task)))


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, so expensive per-row work on small inputs uses them all."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def repartition_if_needed(df: DataFrame, n_partitions: int) -> DataFrame:
    """Resize to about ``n_partitions``. Large inputs with enough partitions are coalesced to avoid a shuffle."""
    is_large = n_partitions > df.sparkSession.sparkContext.defaultParallelism
    if is_large and df.rdd.getNumPartitions() >= n_partitions / 2:
        return df.coalesce(n_partitions)
    return df.repartition(n_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
