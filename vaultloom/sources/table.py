"""Table storage: plain Parquet folders and a manifest that lists the active ones.

    <table>/_write=<id>/_part=<value>/   immutable data files
    <table>/current.json                 manifest of the table's active folders

A job writes new folders and then commits by replacing the manifest, so readers never see a partial write and a failed
job leaves the table intact. Replaced folders stay readable until purged. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultloom.operators.joins import naming_any, naming_none, union_all
from vaultloom.operators.merge import CHANGE_TYPE_COLUMN, DELETE, INSERT
from vaultloom.resources import bounded
from vaultloom.sources.filesystem import Folder, ManagedFolder
from vaultloom.sources.scratch import PARQUET_OPTIONS, stashed_and_counted

log = logging.getLogger(__name__)

type Marks = Mapping[str, Any]
type Transform = Callable[[DataFrame], DataFrame]

MANIFEST_FILE = "current.json"
WRITE, PART = "_write", "_part"
# Partition value for unpartitioned writes. It sorts after every load and quarter value.
DEFAULT_PARTITION = "all"
# Load timestamp columns: `active_since` in SCD Type 2 tables, `load_ts` in all others.
LOAD_COLUMNS = ("load_ts", "active_since")


@dataclass(frozen=True)
class PartitionLayout:
    """How writes are partitioned: first by the SQL expression `part`, then by the `split_by` columns."""

    part: str | None = None
    split_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def levels(self) -> list[str]:
        return [WRITE, PART, *self.split_by]

    @property
    def folder_of_row(self) -> str:
        """SQL expression for the relative path of a row's partition folder."""
        return " || '/' || ".join(
            f"'{column}=' || string({column})" for column in self.levels
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    `number` is the table version, and `folders` maps each folder to the version that added its newest rows. `marks`
    holds writer metadata, such as the last applied micro-batch, that is committed atomically with the data.
    """

    layout: PartitionLayout = PartitionLayout()
    columns: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, int] = field(default_factory=dict)
    newest_load: str = str(datetime.min)
    marks: Marks = field(default_factory=dict)
    number: int = -1

    @property
    def last_load(self) -> datetime:
        """The latest load timestamp ever written."""
        return datetime.fromisoformat(self.newest_load)

    def folders_of(self, predicate: Callable[[str], bool]) -> list[str]:
        """Return the folders whose partition value matches `predicate`, plus those in the default partition."""
        partition_values = {
            folder: folder.split("/")[1].removeprefix(f"{PART}=")
            for folder in self.folders
        }
        return [
            folder
            for folder, value in partition_values.items()
            if value == DEFAULT_PARTITION or predicate(value)
        ]


class Table:
    """A table stored at `path`. It is created with `layout` on the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout = PartitionLayout(),
    ) -> None:
        self.spark, self.layout = spark, layout
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.name = self.path.rpartition("/")[2]
        self._own_writes: dict[str, ManagedFolder] = {}
        self._last_scan: tuple[tuple, DataFrame] | None = None
        self._scan_lock = threading.Lock()

    @property
    def exists(self) -> bool:
        return self._folder.has(MANIFEST_FILE)

    @property
    def contents(self) -> Manifest:
        return self._pointed_to("current") or Manifest(self.layout)

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given folders."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.rows_of(self.contents, folders)

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists else None

    def read_previous(self) -> DataFrame:
        """Read the previous version of the table."""
        if not (previous := self._pointed_to("previous")):
            raise LookupError(f"{self.name} has no earlier contents")
        return self.rows_of(previous)

    def rows_of(
        self, manifest: Manifest, folders: Collection[str] | None = None
    ) -> DataFrame:
        return self._scan(manifest, folders).selectExpr(
            *[f"`{name}`" for name in manifest.columns]
        )

    def folders_with(
        self, row_filter: Transform, among: Collection[str] | None = None
    ) -> list[str]:
        """Return the folders with at least one row that passes `row_filter`."""
        manifest = self.contents
        partitions_df = (
            row_filter(self._scan(manifest, among))
            .select(*manifest.layout.levels)
            .distinct()
        )
        with bounded(partitions_df):
            return [
                row[0]
                for row in partitions_df.selectExpr(
                    manifest.layout.folder_of_row
                ).collect()
            ]

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append rows, adding any new columns to the schema. No-op if there are neither rows nor new columns."""
        self.switch(self.write(df), marks=marks)

    def overwrite(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Overwrite the table's data and schema."""
        current, staged = self.contents, self.write(df)
        self._point_to(
            replace(staged, marks={**current.marks, **(marks or {})}), current
        )

    def rewrite(
        self,
        transform: Transform,
        folders: Collection[str] | None = None,
        marks: Marks | None = None,
        compact: bool = False,
    ) -> None:
        """Rewrite all folders, or the given ones, with `transform` applied. Rewritten rows do not count as new."""
        folders = list(self.contents.folders if folders is None else folders)
        if folders:
            self.switch(
                self.write(transform(self.read(folders)), compact),
                folders,
                marks,
                is_new=False,
            )
        elif marks:
            self.mark(marks)

    def merge(self, changes_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Apply a change set from `operators.merge`. The table's keys must be unique and contain no nulls."""
        if CHANGE_TYPE_COLUMN not in changes_df.columns:
            return self.append(changes_df)
        with stashed_and_counted(changes_df, F.col(CHANGE_TYPE_COLUMN) != INSERT) as (
            materialized_df,
            n_non_inserts,
        ):
            if n_non_inserts:
                self.revise(materialized_df, key_columns)
            else:
                self.append(materialized_df.drop(CHANGE_TYPE_COLUMN))

    def revise(
        self,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        among: Collection[str] | None = None,
        is_new: bool = True,
    ) -> None:
        """Apply a materialized change set with updates or deletes by rewriting the affected folders (copy-on-write).

        `among` limits the search to the given folders, which must contain every row to update or delete.
        """
        stale_keys_df = changes_df.filter(F.col(CHANGE_TYPE_COLUMN) != INSERT).select(
            *key_columns
        )
        folders = list(self.contents.folders if among is None else among)
        if len(folders) > 1:
            folders = self.folders_with(
                lambda df: naming_any(df, [stale_keys_df]), folders
            )
        output_df = changes_df.filter(F.col(CHANGE_TYPE_COLUMN) != DELETE).drop(
            CHANGE_TYPE_COLUMN
        )
        if folders:
            output_df = union_all(
                [naming_none(self.read(folders), stale_keys_df), output_df]
            )
        self.switch(self.write(output_df), folders, is_new=is_new)

    def mark(self, marks: Marks) -> None:
        """Commit writer metadata without changing any data."""
        current = self.contents
        if (merged := {**current.marks, **marks}) != current.marks:
            self._point_to(replace(current, marks=merged), self._pointed_to("previous"))

    def purge(self) -> list[str]:
        """Expire earlier table versions and return the unreferenced folders that still need to be deleted.

        Unreferenced folders written by this run are deleted immediately. The rest are left to the storage owner.
        """
        manifest = self.contents
        if self._pointed_to("previous"):
            self._point_to(manifest, None)
        active_writes = {folder.partition("/")[0] for folder in manifest.folders}
        orphaned_paths = []
        for write_name in self._folder.matching(f"{WRITE}=*"):
            folders = (
                self._folders_in(write_name, manifest.layout)
                if write_name in active_writes
                else [write_name]
            )
            for folder in sorted(set(folders) - set(manifest.folders)):
                if write_name in self._own_writes:
                    self._own_writes[write_name].remove(folder.partition("/")[2])
                else:
                    orphaned_paths.append(f"{self.path}/{folder}")
        return orphaned_paths

    def write(
        self,
        df: DataFrame,
        compact: bool = False,
        derived: Mapping[str, Column] | None = None,
    ) -> Manifest:
        """Stage rows in new folders, which are invisible to readers until `switch` commits them.

        With `compact`, all rows go to the default partition. `derived` columns are computed from the other columns,
        only after sorting.
        """
        current = self.contents
        if not self.exists and any(
            not name.startswith((f"{WRITE}=", ".")) for name in self._folder.names()
        ):
            raise FileExistsError(
                f"{self.path} holds data that is not a table of this warehouse"
            )
        layout = current.layout
        columns = dict(df.dtypes)
        write_folder = self._folder.new_subfolder(f"{WRITE}=w")
        name = write_folder.path.rpartition("/")[2]
        self._own_writes[name] = write_folder

        path = f"{write_folder.path}/{PART}={DEFAULT_PARTITION}"
        partition_columns = layout.split_by
        if layout.part and not compact:
            path = write_folder.path
            partition_columns = layout.levels[1:]
            df = df.withColumn(PART, F.expr(layout.part))
            df = (
                df.sortWithinPartitions(*partition_columns, *layout.sort_by)
                if layout.sort_by
                else df
            )
        df = df.withColumns(dict(derived)) if derived else df
        observation = Observation()
        load_col = next((name for name in LOAD_COLUMNS if name in columns), "NULL")
        observed_df = df.observe(
            observation,
            F.expr("count(*) AS n_rows"),
            F.expr(f"string(max({load_col})) AS newest"),
        )
        try:
            with bounded(df):
                observed_df.write.options(**PARQUET_OPTIONS).parquet(
                    path, partitionBy=list(partition_columns) or None
                )
        except Exception:
            write_folder.remove()
            raise
        if not observation.get["n_rows"]:
            write_folder.remove()
        version = current.number + 1
        folders = dict.fromkeys(self._folders_in(name, layout), version)
        return Manifest(
            layout,
            columns,
            folders,
            observation.get["newest"] or Manifest.newest_load,
            number=version,
        )

    def switch(
        self,
        staged: Manifest,
        replaced_folders: Collection[str] = (),
        marks: Marks | None = None,
        is_new: bool = True,
    ) -> None:
        """Commit the staged folders and remove `replaced_folders` from the manifest."""
        current = self.contents
        if type_conflicts := [
            name
            for name, dtype in staged.columns.items()
            if current.columns.get(name, dtype) != dtype
        ]:
            raise TypeError(
                f"{self.name} stores other types in: {', '.join(type_conflicts)}"
            )
        columns, folders = {**current.columns, **staged.columns}, dict(current.folders)
        inherited_version = max(
            [folders.pop(folder) for folder in replaced_folders], default=-1
        )
        folders |= dict.fromkeys(
            staged.folders, current.number + 1 if is_new else inherited_version
        )
        if (folders, columns) == (current.folders, current.columns):
            log.info("%s: nothing new, not written", self.name)
            return
        newest_load = max(current.newest_load, staged.newest_load)
        marks = {**current.marks, **(marks or {})}
        self._point_to(
            Manifest(
                current.layout, columns, folders, newest_load, marks, current.number + 1
            ),
            current,
        )

    def _point_to(self, current: Manifest, previous: Manifest | None) -> None:
        payload = {
            "current": asdict(current),
            "previous": asdict(previous) if previous and previous.columns else None,
        }
        self._folder.replace_file(MANIFEST_FILE, json.dumps(payload).encode())
        log.info(
            "%s: change %d, %d folders", self.name, current.number, len(current.folders)
        )

    def _pointed_to(self, manifest_key: str) -> Manifest | None:
        entry = (
            json.loads(self._folder.read_text(MANIFEST_FILE))[manifest_key]
            if self.exists
            else None
        )
        return entry and Manifest(
            **{**entry, "layout": PartitionLayout(**entry["layout"])}
        )

    def _folders_in(self, write_name: str, layout: PartitionLayout) -> list[str]:
        return self._folder.matching(
            "/".join([write_name, *(f"{column}=*" for column in layout.levels[1:])])
        )

    def _scan(self, manifest: Manifest, folders: Collection[str] | None) -> DataFrame:
        """Read rows with their partition columns. Consecutive scans of the same folders reuse one file listing."""
        column_types = {**manifest.columns, WRITE: "string", PART: "string"}
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        paths = [
            f"{self.path}/{folder}"
            for folder in sorted(manifest.folders if folders is None else folders)
        ]
        with self._scan_lock:
            if not self._last_scan or self._last_scan[0] != (schema, paths):
                reader = self.spark.read.schema(schema)
                reader = reader.option("basePath", self.path) if paths else reader
                self._last_scan = (schema, paths), reader.parquet(*paths)
            return self._last_scan[1]
