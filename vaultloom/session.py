"""Helpers for creating a Spark session and running independent jobs concurrently."""

import threading
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Extracts compress to a few bytes per row, so even a small file or shuffle block justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Write output partitions (the quarters of a year, or current and closed rows) concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # Listing a year of weekly loads on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A run builds hundreds of plans, many of which can reuse generated code across loads.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class SingleFlightCache:
    """Bounded FIFO cache. Concurrent requests for the same key wait for the first caller's result."""

    def __init__(self, capacity: int = 256) -> None:
        self._capacity = capacity
        self._entries: dict[Hashable, tuple[threading.Lock, list]] = {}
        self._lock = threading.Lock()

    def get[R](self, key: Hashable, compute: Callable[[], R]) -> R:
        with self._lock:
            entry_lock, result = self._entries.setdefault(key, (threading.Lock(), []))
            if len(self._entries) > self._capacity:
                del self._entries[next(iter(self._entries))]
        with entry_lock:
            if not result:
                result.append(compute())
        return result[0]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("vaultloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `job` to the items concurrently, so that one table's final tasks overlap with the next table's first.

    All calls finish before the first exception, if any, is raised.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(max_workers=min(len(items), 16)) as pool:
        futures = [
            pool.submit(_wrap_with_job_context(spark, job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def _wrap_with_job_context(spark: SparkSession, job: Callable) -> Callable:
    """Wrap `job` to inherit the caller's job group and tags when pinned thread mode is enabled."""
    decorator = inheritable_thread_target(spark)
    return decorator(job) if callable(decorator) else job
