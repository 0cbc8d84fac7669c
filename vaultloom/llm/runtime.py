"""Spark session helpers for corpus operators: shipping code to executors, scratch tables and bucket sizing."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from vaultloom.operators.joins import estimate_size_bytes_or_zero
from vaultloom.session import get_shuffle_partitions
from vaultloom.sources.filesystem import Folder, ManagedFolder
from vaultloom.sources.scratch import create_scratch_folder

ARCHIVE = "vaultloom.zip"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Inputs in this size range are large enough to parallelize and still cheap to shuffle.
REPARTITION_BYTES_RANGE = range(2 << 20, 128 << 20)

_ship_library_lock = threading.Lock()
# Scratch tables written by `materialize` during the current `run_stages` call.
_tables: ContextVar[list[ManagedFolder]] = ContextVar("tables")
_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python tasks, whether or not it is installed on the executors."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            path.endswith(ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, create_scratch_folder(spark))
        folder.replace_file(ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{ARCHIVE}")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch folder as Parquet and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = Folder(spark, create_scratch_folder(spark)).new_subfolder("rows")
    with _shuffle_cleanup_enabled(spark):
        df.write.option("parquet.compression.codec.zstd.level", "1").parquet(
            folder.path, compression="zstd"
        )
    _tables.get([]).append(folder)
    table = spark.read.schema(df.schema).parquet(folder.path)
    _folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They and any derived DataFrames can no longer be read."""
    for table in tables:
        _folders.pop(table).remove()


def run_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run the stages in order, materializing each result as the input to the next.

    Once a result is written, its upstream scratch tables are deleted, so at most two results exist at a time.
    """
    scratch_folders: list[ManagedFolder] = []
    token = _tables.set(scratch_folders)
    try:
        for stage in stages:
            df = materialize(stage(df))
            while len(scratch_folders) > 1:
                scratch_folders.pop(0).remove()
    finally:
        _tables.reset(token)
    return df


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores.

    Such an input may be a single row group, which only one task can read.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        estimate_size_bytes_or_zero(df) in REPARTITION_BYTES_RANGE
        and 0 < len(df.inputFiles()) < n_cores / 2
    )
    return df.repartition(n_cores) if should_repartition else df


def bucket_count(df: DataFrame, bytes_per_bucket: int) -> int:
    """Return a bucket count that targets `bytes_per_bucket`, with at least four buckets per shuffle partition."""
    return max(
        4 * get_shuffle_partitions(df.sparkSession),
        estimate_size_bytes_or_zero(df) // bytes_per_bucket,
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
