"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultloom.resources import bounded
from vaultloom.session import is_local
from vaultloom.sources.filesystem import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Vault data is mostly hex hashes. The fastest zstd level halves their size; snappy does not compress them at all.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared scratch root. It is deleted when the application exits."""
    folder = _create_managed_folder(spark)
    folder.remove_at_exit()
    return folder.path


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory, if none is set, so iterative MLlib algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to scratch storage and reading it back.

    Unlike caching, this survives executor loss, and downstream joins are planned with the actual data size.
    """
    return write_and_read(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def stashed(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block."""
    folder = _create_managed_folder(rows.sparkSession)
    try:
        yield write_and_read(rows, folder.path)
    finally:
        folder.remove()


@contextmanager
def stashed_and_counted(
    rows: DataFrame, condition: Column | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Materialize a DataFrame for a `with` block, counting the rows that match `condition` in the same job."""
    observation = Observation()
    with stashed(_observe_count(rows, observation, condition)) as materialized_df:
        yield materialized_df, observation.get["n"]


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame, counting the rows that match `condition` in the same job."""
    return IterationCheckpointer().add(rows, condition)


class IterationCheckpointer:
    """Manages the checkpoints of an iterative algorithm, deleting each as soon as it is replaced."""

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []

    def add(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint a DataFrame and count the rows that match `condition`, keeping earlier checkpoints."""
        observation = Observation()
        folder = _create_managed_folder(rows.sparkSession)
        folder.remove_at_exit()
        self._folders.append(folder)
        return (
            write_and_read(
                _observe_count(rows, observation, condition), f"{folder.path}/rows"
            ),
            observation.get["n"],
        )

    def replace(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like `add`, but delete earlier checkpoints, whose DataFrames can then no longer be read."""
        result = self.add(rows, condition)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return result


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The folder must not exist yet."""
    with bounded(rows):
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _observe_count(
    rows: DataFrame, observation: Observation, condition: Column | None
) -> DataFrame:
    return rows.observe(
        observation,
        F.count_if(F.lit(True) if condition is None else condition).alias("n"),
    )


def _create_managed_folder(spark: SparkSession) -> ManagedFolder:
    return Folder(spark, _get_scratch_root(spark)).new_subfolder("vaultloom")


def _get_scratch_root(spark: SparkSession) -> str:
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_folder:
        return shared_folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
