"""Declarations of a warehouse: its sources, vault tables and star tables.

Each declaration names the declarations it is built from, so a `Model` only has to list the tables
that are wanted in the end.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.types import StructType

from vaultloom.functions.masking import Policy


@dataclass(frozen=True)
class Entity:
    """A kind of business object and the columns of its business key."""

    name: str
    key: tuple[str, ...]

    @property
    def hash_key(self) -> str:
        return f"{self.name}_hk"

    def keyed_by(self, *key: str) -> Entity:
        """The same entity in a source that has other names for its key columns."""
        return Entity(self.name, key)


@dataclass(frozen=True)
class Field:
    """A business column, with its name in CSV headers if that differs."""

    name: str
    type: str = "string"
    header: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "header", self.header or self.name)


def fields_from_schema(schema: StructType) -> tuple[Field, ...]:
    """One field for each column of an existing table."""
    return tuple(
        Field(column.name, column.dataType.simpleString()) for column in schema
    )


@dataclass(frozen=True, eq=False)
class Source:
    """A feed of rows about one entity, and the raw table they land in. `policy` masks personal columns."""

    record_source: str
    entity: Entity
    fields: tuple[Field, ...]
    policy: Policy = field(default_factory=dict)
    inputs = ()

    def __post_init__(self) -> None:
        _require_columns(self.name, self.key, self.columns)

    @property
    def name(self) -> str:
        return f"raw_{self.entity.name}"

    @property
    def key(self) -> tuple[str, ...]:
        return self.entity.key

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(declared.name for declared in self.fields)

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.key)


@dataclass(frozen=True, eq=False)
class VaultTable:
    """A hub, link or satellite: a table loaded from the raw rows of one source."""

    name: str
    source: Source

    @property
    def entity(self) -> Entity:
        return self.source.entity

    @property
    def key(self) -> tuple[str, ...]:
        return self.entity.key

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that identify one stored row."""
        return self.key

    @property
    def nullable_key(self) -> tuple[str, ...]:
        """The columns of the key that a row may lack: those of other entities than its source's own."""
        return tuple(column for column in self.key if column not in self.entity.key)

    @property
    def inputs(self) -> tuple[Source]:
        return (self.source,)

    def key_of(self, entity: Entity) -> tuple[str, ...]:
        """What this table calls the key columns of an entity that it is about."""
        return self.key


@dataclass(frozen=True, eq=False)
class Hub(VaultTable):
    """Every business key of a source, once."""


@dataclass(frozen=True, eq=False)
class Link(VaultTable):
    """Every combination of business keys that a source has named. `entities` is in hashing order."""

    entities: tuple[Entity, ...]

    def __post_init__(self) -> None:
        _require_columns(self.name, self.key, self.source.columns)

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(column for entity in self.entities for column in entity.key)
        )

    @property
    def row_key(self) -> tuple[str, ...]:
        """The link's hash, which unlike the keys it stands for is never null."""
        return ("link_hk",)

    @property
    def sort_key(self) -> tuple[str, ...]:
        """The order of stored rows. Keys that many rows share come first, so that their hashes are stored only once."""
        return tuple(
            sorted(reversed(self.key), key=lambda column: column in self.entity.key)
        )

    def key_of(self, entity: Entity) -> tuple[str, ...]:
        return next(
            member.key for member in self.entities if member.name == entity.name
        )


@dataclass(frozen=True, eq=False)
class Satellite(VaultTable):
    """The history of a source's attributes, by default of all of them."""

    attributes: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "attributes", self.attributes or self.source.attributes
        )
        _require_columns(self.name, self.attributes, self.source.attributes)

    @property
    def row_key(self) -> tuple[str, ...]:
        return (*self.key, "load_ts")


@dataclass(frozen=True, eq=False)
class MultiActiveSatellite(VaultTable):
    """The history of a source in which all of a key's distinct rows in a load hold at once.

    Its rows are told apart by the hash of their values, which an erasure would have to destroy. It therefore takes no
    source with personal columns.
    """

    def __post_init__(self) -> None:
        if self.source.policy:
            raise ValueError(f"{self.name} cannot hold personal columns")

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.source.attributes

    @property
    def row_key(self) -> tuple[str, ...]:
        return (*self.key, "load_ts", "hash_diff")


@dataclass(frozen=True, eq=False)
class VersionLog:
    """Numbers the loads that changed a satellite and keeps their row counts, for time travel."""

    satellite: Satellite

    @property
    def name(self) -> str:
        return f"{self.satellite.name}_versions"

    @property
    def inputs(self) -> tuple[Source, Satellite]:
        return (self.satellite.source, self.satellite)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A type 2 dimension over a hub and one of its satellites.

    With `unknown_member` it has one more row, without a key, for facts to point at that it cannot describe.
    """

    name: str
    hub: Hub
    satellite: Satellite
    unknown_member: bool = False
    history = True

    def __post_init__(self) -> None:
        _require_columns(self.name, self.satellite.key, self.hub.key)

    @property
    def key(self) -> tuple[str, ...]:
        return self.hub.key

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.satellite.attributes

    @property
    def inputs(self) -> tuple[Hub, Satellite]:
        return (self.hub, self.satellite)


@dataclass(frozen=True, eq=False)
class Fact:
    """A link with chosen columns of its satellites: with type 2 history, or only as it is now.

    Facts are compared by value. For other readers, `record_hash` lists columns to hash into a `record_hk`, which about
    triples the table's size.
    """

    name: str
    link: Link
    columns: Mapping[Satellite, tuple[str, ...]]
    history: bool = True
    record_hash: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for satellite, columns in self.columns.items():
            _require_columns(self.name, satellite.key, self.link.key)
            _require_columns(self.name, columns, satellite.attributes)
        if len({*self.key, *self.attributes}) < len(self.key) + len(self.attributes):
            raise ValueError(f"{self.name} takes a column from more than one table")
        _require_columns(
            self.name, self.record_hash, (*self.key, *self.attributes, "link_load_ts")
        )

    @property
    def entity(self) -> Entity:
        return self.link.entity

    @property
    def key(self) -> tuple[str, ...]:
        return self.link.key

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(column for columns in self.columns.values() for column in columns)

    @property
    def inputs(self) -> tuple[VaultTable, ...]:
        return (self.link, *self.columns)


@dataclass(frozen=True, eq=False)
class KeyedFact(Fact):
    """Every link row as it is now, with the surrogate key of the version that each dimension had when it was loaded."""

    history: bool = False
    dimensions: tuple[Dimension, ...] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.history or not all(
            dimension.unknown_member for dimension in self.dimensions
        ):
            raise ValueError(
                f"{self.name} keeps no history, and needs an unknown member in each dimension"
            )

    @property
    def inputs(self) -> tuple[VaultTable | Dimension, ...]:
        return (
            *super().inputs,
            *self.dimensions,
            *(dimension.satellite for dimension in self.dimensions),
        )


@dataclass(frozen=True, eq=False)
class PointInTime:
    """Every key of a hub at each of some instants, with what its satellites held then."""

    name: str
    hub: Hub
    satellites: tuple[Satellite, ...]
    instants: tuple[datetime, ...]

    @property
    def inputs(self) -> tuple[VaultTable, ...]:
        return (self.hub, *self.satellites)


type Declared = Source | VaultTable | VersionLog | Dimension | Fact | PointInTime


class Model:
    """The given tables and all that they are built from, inputs first."""

    def __init__(self, *tables: Declared) -> None:
        self.tables: dict[str, Declared] = {}
        for table in tables:
            self._add(table)

    def of_kind[T](self, *kinds: type[T]) -> list[T]:
        """The tables of these classes, inputs first."""
        return [table for table in self.tables.values() if isinstance(table, kinds)]

    def _add(self, table: Declared) -> None:
        for upstream in table.inputs:
            self._add(upstream)
        if self.tables.setdefault(table.name, table) is not table:
            raise ValueError(f"two different tables are named {table.name}")


def _require_columns(
    table: str, wanted: tuple[str, ...], available: tuple[str, ...]
) -> None:
    unknown = [column for column in wanted if column not in available]
    if unknown:
        raise ValueError(f"{table} names unknown columns: {', '.join(unknown)}")
