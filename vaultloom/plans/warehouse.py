"""Storage and change tracking for a model's tables under one root folder."""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.model import Declared, Link, Model, Source, VaultTable
from vaultloom.operators.joins import union_all
from vaultloom.session import SingleFlightCache
from vaultloom.sources.filesystem import Folder
from vaultloom.sources.scratch import create_scratch_folder
from vaultloom.sources.table import PartitionLayout, Table

log = logging.getLogger(__name__)

# Table metadata key for the retention cutoff. Loads before it may be incomplete.
COMPLETE_FROM = "complete_from"
# Table metadata key for the loads that had rows removed from a raw table, each with the removal's change number.
WITHDRAWN = "withdrawn"

# Raw tables are partitioned by load. Vault tables are partitioned by quarter, since most corrections are recent.
LOAD_PARTITION_EXPR = "translate(string(load_ts), ' :-', 'T')"
QUARTER_PARTITION_EXPR = "concat(year(load_ts), 'Q', quarter(load_ts))"


@dataclass(frozen=True)
class TableChanges:
    """Changes to a raw or vault table since a downstream table was last updated.

    Loads before `since` are unaffected. `rows` holds the new rows and, for a vault table, the keys of corrected rows.
    `in_order` is true if all changes are newer than anything the table held before.
    """

    since: datetime
    rows: DataFrame
    withdrawn: tuple[datetime, ...]
    in_order: bool


type InputChanges = Mapping[Source | VaultTable, TableChanges]
# Callback invoked with each change set before it is applied to a table. The DataFrame is valid only during the call.
type Watcher = Callable[[Declared, DataFrame], None]


def load_part(load: datetime) -> str:
    """Return the `LOAD_PARTITION_EXPR` value for a load timestamp. These values sort chronologically."""
    return (
        load.isoformat(timespec="microseconds")
        .replace("-", "")
        .replace(":", "")
        .rstrip("0")
        .rstrip(".")
    )


def complete_from(table: Table) -> datetime:
    """Return the retention cutoff, from which the table's history is complete."""
    return datetime.fromisoformat(
        table.contents.marks.get(COMPLETE_FROM, str(datetime.min))
    )


def get_earliest_changed_load(changes: InputChanges) -> datetime:
    """Return the earliest affected load timestamp, or `datetime.min` (a full build) if `changes` is empty."""
    return min((change.since for change in changes.values()), default=datetime.min)


class Warehouse:
    """Stores each table in a subfolder of `root`. All state is persisted under `root`, so any later run can resume."""

    def __init__(self, spark: SparkSession, root: str, model: Model) -> None:
        self.spark = spark
        self.model = model
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._notes = Folder(spark, f"{self.root}/_notes")
        self._tables: dict[str, Table] = {}
        self._changes = SingleFlightCache()

    @classmethod
    def in_scratch(cls, spark: SparkSession, *tables: Declared) -> "Warehouse":
        """Create an empty temporary warehouse for these tables that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark), Model(*tables))

    def table(self, table: Declared | str) -> Table:
        """Return the `Table` for a definition or name; it need not exist yet."""
        name = table if isinstance(table, str) else table.name
        if name not in self._tables:
            layout = _get_layout(self.model.tables.get(name, table))
            self._tables.setdefault(
                name, Table(self.spark, f"{self.root}/{name}", layout)
            )
        return self._tables[name]

    def quarantine(self, source: Source) -> Table:
        """Return the quarantine table for a source's rejected rows."""
        return self.table(f"quarantine_{source.entity.name}")

    def corrections(self, table: Source | VaultTable) -> Table:
        """Return a vault table's corrections log: the corrected keys, each with its earliest affected load."""
        return self.table(f"corrections_{table.name}")

    def stored_tables(self, prefix: str = "") -> list[Table]:
        """List existing tables whose names start with `prefix`, whether or not the model declares them."""
        names = [
            name
            for name in self._folder.matching(f"{prefix}*")
            if not name.startswith("_")
        ]
        return [table for table in map(self.table, names) if table.exists]

    def read(self, table: Declared | str) -> DataFrame:
        """Read a table's current contents."""
        return self.table(table).read()

    def read_inputs(self, table: Declared) -> dict[Declared, DataFrame]:
        """Read each of the table's upstream tables."""
        return {upstream: self.read(upstream) for upstream in table.inputs}

    def note(self, name: str) -> dict:
        """Return the JSON state last saved under `name`, or an empty dict if there is none."""
        return (
            json.loads(self._notes.read_text(f"{name}.json"))
            if self._notes.has(f"{name}.json")
            else {}
        )

    def save_note(self, name: str, state: dict) -> None:
        self._notes.replace_file(f"{name}.json", json.dumps(state).encode())

    def catch_up(self, table: Declared, update: Callable[[InputChanges], None]) -> None:
        """Call `update` with the changes to the table's raw or vault inputs since its last checkpoint, if any.

        If the table does not exist yet, `update` gets an empty mapping. The checkpoint is saved only afterwards,
        so an interrupted update is rerun and must be idempotent.
        """
        inputs = {
            upstream: self.table(upstream).contents
            for upstream in table.inputs
            if isinstance(upstream, Source | VaultTable)
        }
        new_checkpoint = {
            upstream.name: [contents.number, contents.newest_load]
            for upstream, contents in inputs.items()
        }
        checkpoint = self.note(f"progress_{table.name}")
        if not self.table(table).exists:
            update({})
        elif changes := {
            upstream: change
            for upstream in inputs
            if (
                change := self._changes_of(upstream, *checkpoint.get(upstream.name, ()))
            )
        }:
            update(changes)
        else:
            log.info("%s: inputs unchanged, skipped", table.name)
        if new_checkpoint != checkpoint:
            self.save_note(f"progress_{table.name}", new_checkpoint)

    def _changes_of(
        self,
        upstream: Source | VaultTable,
        last_change_no: int = -1,
        last_load_ts: str = "0001-01-01",
    ) -> TableChanges | None:
        """Return a table's changes after `last_change_no`, if any. The result is cached for all downstream tables."""
        table = self.table(upstream)
        corrections = self.corrections(upstream)
        contents = table.contents

        def compute_changes() -> TableChanges | None:
            changed_df = table.read(
                [
                    folder
                    for folder, change_no in contents.folders.items()
                    if change_no > last_change_no
                ]
            )
            if corrections.exists:
                changed_df = union_all(
                    [
                        changed_df,
                        corrections.read()
                        .filter(F.col("change_no") > last_change_no)
                        .drop("change_no"),
                    ]
                )
            all_withdrawn = contents.marks.get(WITHDRAWN, {})
            withdrawn = tuple(
                datetime.fromisoformat(load)
                for load, change_no in all_withdrawn.items()
                if change_no > last_change_no
            )
            since = min(
                filter(None, (changed_df.agg(F.min("load_ts")).first()[0], *withdrawn)),
                default=None,
            )
            return since and TableChanges(
                since,
                changed_df,
                withdrawn,
                since > datetime.fromisoformat(last_load_ts),
            )

        return (
            self._changes.get(
                (upstream.name, last_change_no, contents.number), compute_changes
            )
            if contents.number > last_change_no
            else None
        )


def _get_layout(table: Declared | str) -> PartitionLayout:
    if isinstance(table, Source):
        return PartitionLayout(LOAD_PARTITION_EXPR, sort_by=table.key)
    if isinstance(table, Link):
        return PartitionLayout(QUARTER_PARTITION_EXPR, sort_by=table.sort_key)
    return (
        PartitionLayout(QUARTER_PARTITION_EXPR)
        if isinstance(table, VaultTable)
        else PartitionLayout()
    )
