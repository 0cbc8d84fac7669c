"""Folder and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def names(self) -> list[str]:
        return self.matching("*")

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self.path)
        statuses = (
            self._fs.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or ()
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_file(self, name: str, content: bytes) -> None:
        """Replace a file atomically by writing and renaming a temporary file, so readers never see a partial write."""
        # Use the raw file system locally: Hadoop's checksum sidecar file cannot be replaced in the same atomic step.
        fs = self._fs.getRawFileSystem() if self.path.startswith("file:") else self._fs
        temp_path = self._child(f".{uuid.uuid4().hex}.tmp")
        target_path = self._child(name)
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.path.startswith("file:"):
            if not fs.rename(temp_path, target_path):
                raise OSError(f"{self.path}/{name} could not be replaced")
        else:
            self._rename_over(temp_path, target_path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the new name already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder without creating it."""
        return ManagedFolder(self._fs, self._child(f"{prefix}-{uuid.uuid4().hex[:16]}"))

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def _rename_over(self, source_path, target_path) -> None:
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            target_path.toUri(), self._spark._jsc.hadoopConfiguration()
        )
        context.rename(source_path, target_path, options)


class ManagedFolder:
    """A folder created by the current run. These are the only paths the library can delete."""

    def __init__(self, fs, path) -> None:
        self._fs, self._path = fs, path
        self.path: str = path.toString()

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only the given subfolder."""
        self._fs.delete(
            self._path.suffix(f"/{subfolder}") if subfolder else self._path, True
        )

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
