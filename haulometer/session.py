"""Helpers for creating a Spark session and running concurrent jobs in it."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings only affect performance: results are the same in any session, regardless of its time zone.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are narrow and hot keys compress well, so skewed partitions cause stragglers well below the default 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split skewed join partitions even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches and histograms aggregate into a few hundred groups, where hash aggregation is faster than sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Adaptive execution regenerates the plan description after every stage; the simple format is sufficient.
    "spark.sql.ui.explainMode": "simple",
    # The digests compile more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs ten JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs; ``settings`` add to or override the defaults."""
    builder = SparkSession.builder.appName("haulometer").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def memoize_step(step: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap a step so it runs on first call and caches its result. Concurrent callers block and share that result."""
    lock, cached_step = Lock(), cache(step)

    def get_result() -> Result:
        with lock:
            return cached_step()

    return get_result


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], Result]],
    max_workers: int = 16,
) -> dict[str, Result]:
    """Run independent steps as concurrent Spark jobs and return their results by name.

    A report's final stages process only a few rows, so overlapping them with another report's scan keeps the
    executors busy. The steps inherit the caller's job group, and the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        try:
            return {name: future.result() for name, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
