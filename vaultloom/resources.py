"""Session tuning that sizes tasks to fit in memory and cleans up shuffle files.

Spark sizes tasks by compressed bytes. Extracts expand tenfold when decoded and further with hash columns, so every
sort spills at the default sizes. Spark also retains a job's shuffle files until the driver runs garbage collection.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from vaultloom.session import get_shuffle_partitions

# Maximum bytes a task reads from files or a shuffle, unless the session sets a lower limit.
TASK_BYTES = 16 << 20
# Initial shuffle partitions per scan task of the largest input; AQE coalesces the small ones.
PARTITIONS_PER_TASK = 2
MAX_PARTITIONS = 2000
# Output partitions (e.g. the quarters of a year) a task can write concurrently before it falls back to sorting.
MAX_CONCURRENT_WRITERS = 6
# Size estimates at or above this threshold mean the optimizer has no statistics for the input.
UNKNOWN_SIZE_BYTES = 1 << 56

FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass
class _SessionTuningState:
    """A session's original settings, their effective values, and the input sizes of the active `bounded` contexts."""

    own: dict[str, str | None]
    task_bytes: dict[str, int]
    n_partitions: int
    input_bytes: list[int] = field(default_factory=list)

    def settings(self) -> dict[str, str | None]:
        if not self.input_bytes:
            return self.own
        target_partitions = _estimate_partitions_for_bytes(max(self.input_bytes))
        partition_overrides = (
            {INITIAL_PARTITIONS_KEY: str(target_partitions)}
            if target_partitions > self.n_partitions
            else {}
        )
        size_overrides = {
            key: str(TASK_BYTES)
            for key, size in self.task_bytes.items()
            if size > TASK_BYTES
        }
        return (
            self.own
            | partition_overrides
            | size_overrides
            | {
                FILE_CLEANUP_KEY: "true",
                CONCURRENT_WRITERS_KEY: self.own[CONCURRENT_WRITERS_KEY]
                or str(MAX_CONCURRENT_WRITERS),
            }
        )


_lock = threading.Lock()
_tuning_states: dict[str, _SessionTuningState] = {}


@contextmanager
def bounded(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap task size, scale shuffle partitions to the input of `rows`, and enable shuffle file cleanup.

    Contexts may overlap across threads. The original session settings are restored when the last one exits.
    """
    spark, size = rows.sparkSession, input_bytes(rows)
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        state = _tuning_states[session_id] = _tuning_states.get(
            session_id
        ) or _create_tuning_state(spark)
        state.input_bytes.append(size)
        _apply_settings(spark, state.settings())
    try:
        yield
    finally:
        with _lock:
            state.input_bytes.remove(size)
            if not state.input_bytes:
                del _tuning_states[session_id]
            _apply_settings(spark, state.settings())


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest file relation in the DataFrame's plan, or 0 if no size is known."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    file_relations = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return max(
        (
            size
            for leaf in file_relations
            if (size := leaf.relation().sizeInBytes()) < UNKNOWN_SIZE_BYTES
        ),
        default=0,
    )


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the shuffle partitions needed to keep tasks small, using the session's setting as the minimum."""
    return max(
        get_shuffle_partitions(rows.sparkSession),
        _estimate_partitions_for_bytes(input_bytes(rows)),
    )


def _estimate_partitions_for_bytes(n_bytes: int) -> int:
    return min(MAX_PARTITIONS, PARTITIONS_PER_TASK * n_bytes // TASK_BYTES)


def _create_tuning_state(spark: SparkSession) -> _SessionTuningState:
    conf = spark._jsparkSession.sessionState().conf()
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overridden_keys = (
        FILE_CLEANUP_KEY,
        SCAN_BYTES_KEY,
        SHUFFLE_BYTES_KEY,
        INITIAL_PARTITIONS_KEY,
        CONCURRENT_WRITERS_KEY,
    )
    original_settings = {key: spark.conf.get(key, None) for key in overridden_keys}
    task_bytes = {
        key: parse_bytes(spark.conf.get(key))
        for key in (SCAN_BYTES_KEY, SHUFFLE_BYTES_KEY)
    }
    return _SessionTuningState(
        original_settings, task_bytes, conf.numShufflePartitions()
    )


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
