"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# A build exceeds the default codegen cache of 100 classes and creates many column expressions.
_STATIC_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings`, using `DEFAULT_SETTINGS` for any unset keys."""
    builder = SparkSession.builder.appName("orderloom")
    spark = builder.config(map={**_STATIC_SETTINGS, **(settings or {})}).getOrCreate()
    current_settings = spark.conf.getAll
    for key, value in DEFAULT_SETTINGS.items():
        if key not in current_settings:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    on_success: Callable[[Item], None] = lambda item: None,
) -> dict[Item, Result]:
    """Run `action` on the items concurrently, so small jobs use cores that large ones leave idle.

    `on_success` is called for an item as soon as it and all preceding items have succeeded. The
    first failure in the order of `items` is raised once all actions have finished.
    """
    results = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        for item, future in futures.items():
            results[item] = future.result()
            on_success(item)
    return results


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run distinct actions concurrently and return their results in argument order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
