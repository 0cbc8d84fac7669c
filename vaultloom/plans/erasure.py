"""Apply data subject erasure requests to every stored table in a warehouse.

Affected keys are first written to registry tables. This lets an interrupted erasure be retried after the rows
used to find those keys are gone, and prevents later deliveries from reintroducing the subjects.
Old snapshots are purged, so no read can return erased values. Both nullification and deletion return the folders
from earlier runs that still contain such values, which the storage owner must delete.
"""

import logging
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import all_not_null
from vaultloom.model import (
    Declared,
    Dimension,
    Entity,
    Fact,
    Link,
    Satellite,
    Source,
    VaultTable,
)
from vaultloom.operators import privacy
from vaultloom.operators.joins import (
    skew_aware_join,
    naming_any,
    naming_none,
    union_all,
    with_missing_columns,
)
from vaultloom.operators.merge import compute_inserts
from vaultloom.operators.star import with_record_hashes
from vaultloom.operators.vault import (
    ERASED_CHANGES,
    find_changed_columns,
    build_hash_keys,
    with_hashes,
)
from vaultloom.plans.publish import COPY_PREFIX, purge_old_snapshots
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import map_concurrently
from vaultloom.sources.scratch import stashed, write_and_read
from vaultloom.sources.table import Table, Transform

log = logging.getLogger(__name__)

# Table name prefixes for the erasure registries.
DELETED, NULLIFIED = "deleted_", "nullified_"
# Warehouse metadata entry with the key columns and last applied registry versions of each entity with deleted subjects.
DELETIONS = "deletions"


def nullify_subjects(
    warehouse: Warehouse, source: Source, subjects: DataFrame
) -> list[str]:
    """Null the source's masked columns for the subjects in every layer and in future deliveries. No rows are deleted."""
    subjects = register_erased_keys(warehouse, NULLIFIED, source.entity, subjects)

    def nullify_table(table: Table) -> None:
        definition = warehouse.model.tables.get(table.name)
        if not (
            pii_columns := get_source_columns(table, source, _get_pii_columns(source))
        ):
            return

        def find_rows_with_pii(rows: DataFrame) -> DataFrame:
            return naming_any(
                rows.filter(
                    " OR ".join(f"`{column}` IS NOT NULL" for column in pii_columns)
                ),
                [subjects],
            )

        if isinstance(definition, Satellite):
            _nullify_versions(
                table,
                definition,
                find_rows_with_pii(table.read()).select(*definition.key),
                pii_columns,
            )
        else:
            _rewrite_matching_partitions(
                table,
                find_rows_with_pii,
                lambda rows: recompute_hashes(
                    privacy.nullify_subject_columns(rows, subjects, pii_columns),
                    definition,
                ),
            )

    map_concurrently(warehouse.spark, nullify_table, list_data_tables(warehouse))
    return purge_old_snapshots(warehouse)


def delete_subjects(
    warehouse: Warehouse, entity: Entity, subjects: DataFrame
) -> list[str]:
    """Delete the subjects from every layer, cascading to records that ever referenced them directly or transitively."""
    register_erased_keys(warehouse, DELETED, entity, subjects)
    return _delete_registered_rows(
        warehouse, entity, _cascade_deletions(warehouse, entity, {}, {})
    )


def propagate_deletions(
    warehouse: Warehouse, deliveries: Mapping[Source, DataFrame]
) -> None:
    """Cascade earlier deletions to records that incoming rows link to a deleted subject, such as a reassigned order."""
    for name, checkpoint in warehouse.note(DELETIONS).items():
        entity = Entity(name, tuple(checkpoint["key"]))
        registries = _cascade_deletions(
            warehouse, entity, deliveries, checkpoint["registers"]
        )
        if _get_register_versions(registries) != checkpoint["registers"] and (
            stale_folders := _delete_registered_rows(warehouse, entity, registries)
        ):
            log.warning(
                "folders of earlier runs still hold deleted rows: %s",
                ", ".join(stale_folders),
            )


def apply_erasures(warehouse: Warehouse, source: Source, rows: DataFrame) -> DataFrame:
    """Filter deleted subjects out of incoming rows and null the PII columns of nullified subjects."""
    for table in warehouse.stored_tables(DELETED):
        if set(table.contents.columns) <= set(source.columns):
            rows = privacy.exclude_subjects(rows, table.read())
    if (
        source.policy
        and (nullified := warehouse.table(f"{NULLIFIED}{source.entity.name}")).exists
    ):
        rows = privacy.nullify_subject_columns(
            rows, nullified.read(), _get_pii_columns(source)
        )
    return rows


def register_erased_keys(
    warehouse: Warehouse, prefix: str, entity: Entity, keys: DataFrame
) -> DataFrame:
    """Add keys to an entity's `DELETED` or `NULLIFIED` registry and return the full registry."""
    table = warehouse.table(f"{prefix}{entity.name}")
    incoming = keys.select(*entity.key).filter(all_not_null(entity.key)).distinct()
    table.append(compute_inserts(incoming, table.read_if_exists(), entity.key))
    return table.read()


def export_subjects(
    records: Mapping[Source, DataFrame], subjects: DataFrame, folder: str
) -> DataFrame:
    """Write the subjects' full rows from all sources to a new folder, and return them as read back."""
    subject_rows = union_all(
        privacy.rows_of(rows, subjects).withColumn(
            "record_source", F.lit(source.record_source)
        )
        for source, rows in records.items()
    )
    return write_and_read(subject_rows, folder)


def list_data_tables(warehouse: Warehouse) -> list[Table]:
    """List all stored tables except erasure registries and published copies."""
    excluded_prefixes = (DELETED, NULLIFIED, COPY_PREFIX)
    return [
        table
        for table in warehouse.stored_tables()
        if not table.name.startswith(excluded_prefixes)
    ]


def get_source_columns(
    table: Table, source: Source, columns: Iterable[str]
) -> list[str]:
    """Return the given source columns that exist in the table, provided it also contains the source's key."""
    return [column for column in columns if _has_columns(table, [*source.key, column])]


def recompute_hashes(rows: DataFrame, table: Declared | None) -> DataFrame:
    """Recompute record hashes, since the old ones could be used to confirm a guess at the replaced values."""
    match table:
        case Satellite():
            return with_hashes(rows, table)
        case Dimension() | Fact():
            return with_record_hashes(rows, table)
    return rows


def _nullify_versions(
    table: Table, satellite: Satellite, subjects: DataFrame, pii_columns: list[str]
) -> None:
    """Null the PII columns in all versions of the subjects, recording which of those columns each version changed."""
    key = list(satellite.row_key)
    with stashed(
        find_changed_columns(
            naming_any(table.read(), [subjects]), satellite.key, pii_columns
        )
    ) as versions:

        def nullify_rows(rows: DataFrame) -> DataFrame:
            subject_rows = skew_aware_join(
                naming_any(rows.drop(ERASED_CHANGES), [versions.select(*key)]),
                versions,
                key,
            )
            nulls = {
                name: F.lit(None).cast(rows.schema[name].dataType)
                for name in pii_columns
            }
            unaffected_rows = naming_none(rows, versions.select(*key))
            return union_all(
                [
                    unaffected_rows,
                    with_hashes(subject_rows.withColumns(nulls), satellite),
                ]
            )

        _rewrite_matching_partitions(
            table, partial(naming_any, key_sets=[versions.select(*key)]), nullify_rows
        )


def _cascade_deletions(
    warehouse: Warehouse,
    entity: Entity,
    deliveries: Mapping[Source, DataFrame],
    applied_versions: Mapping[str, int],
) -> dict[Entity, Table]:
    """For each source, register the keys of existing and incoming rows that reference an already registered key.

    Existing rows are scanned only if a registry has grown since `applied_versions`. In that case the vault is scanned
    as well as the raw tables, because retention may have removed raw rows.
    """
    registries = {entity: warehouse.table(f"{DELETED}{entity.name}")}
    for source in _get_referencing_sources(warehouse, entity):
        vault_tables = [
            table
            for table in warehouse.model.of_kind(Link, Satellite)
            if table.source is source
        ]
        has_new_keys = (
            not _get_register_versions(registries).items() <= applied_versions.items()
        )
        inputs = [
            table.read()
            for table in map(warehouse.table, (source, *vault_tables))
            if has_new_keys and table.exists
        ]
        inputs += [deliveries[source]] if source in deliveries else []
        key_sets = [
            table.read()
            for other, table in registries.items()
            if set(other.key) <= set(source.columns)
        ]
        if inputs and key_sets:
            id_columns = dict.fromkeys(
                [
                    *source.key,
                    "load_ts",
                    *(name for keys in key_sets for name in keys.columns),
                ]
            )
            column_types = {field.name: field.type for field in source.fields}
            rows = with_missing_columns(union_all(inputs), column_types).select(
                *id_columns
            )
            register_erased_keys(
                warehouse, DELETED, source.entity, naming_any(rows, key_sets)
            )
        if (
            key_sets
            and (
                source_registry := warehouse.table(f"{DELETED}{source.entity.name}")
            ).exists
        ):
            registries[source.entity] = source_registry
    return registries


def _delete_registered_rows(
    warehouse: Warehouse, subject: Entity, registries: Mapping[Entity, Table]
) -> list[str]:
    def delete_from_table(table: Table) -> None:
        if key_sets := [
            registries[entity].read()
            for entity in _get_deletion_entities(warehouse, table, subject, registries)
        ]:
            definition = warehouse.model.tables.get(table.name)
            hash_keys = (
                build_hash_keys(table.read(), definition)
                if isinstance(definition, VaultTable)
                else None
            )
            exclude_keys = partial(naming_none, derived=hash_keys)
            _rewrite_matching_partitions(
                table,
                partial(naming_any, key_sets=key_sets),
                partial(reduce, exclude_keys, key_sets),
            )

    def save_checkpoint(applied_versions: Mapping[str, int]) -> None:
        checkpoint = {subject.name: {"key": subject.key, "registers": applied_versions}}
        warehouse.save_note(DELETIONS, warehouse.note(DELETIONS) | checkpoint)

    save_checkpoint({})
    map_concurrently(warehouse.spark, delete_from_table, list_data_tables(warehouse))
    stale_folders = purge_old_snapshots(warehouse)
    save_checkpoint(_get_register_versions(registries))
    return stale_folders


def _get_register_versions(registries: Mapping[Entity, Table]) -> dict[str, int]:
    return {table.name: table.contents.number for table in registries.values()}


def _get_deletion_entities(
    warehouse: Warehouse, table: Table, subject: Entity, erased: Iterable[Entity]
) -> list[Entity]:
    """Return the entities whose registries determine which rows to delete from a table.

    The cascade has registered the key of every raw and vault row that references an erased key, so these
    tables and their facts need only a single join on their own key.
    """
    referenced = [entity for entity in erased if _has_columns(table, entity.key)]
    definition = warehouse.model.tables.get(table.name)
    if (
        isinstance(definition, Source | VaultTable | Fact)
        and definition.entity in referenced
    ):
        return [definition.entity]
    for source in warehouse.model.of_kind(Source):
        if table is warehouse.quarantine(source):
            return [
                entity for entity in referenced if entity in (subject, source.entity)
            ]
    return referenced


def _get_referencing_sources(warehouse: Warehouse, entity: Entity) -> list[Source]:
    """Return the sources of all other entities in topological order, each after those whose keys it references."""
    sources = [
        source for source in warehouse.model.of_kind(Source) if source.entity != entity
    ]
    dependencies = {
        source: [
            other
            for other in sources
            if other.key != source.key and set(other.key) <= set(source.columns)
        ]
        for source in sources
    }
    return list(TopologicalSorter(dependencies).static_order())


def _rewrite_matching_partitions(
    table: Table, find_matches: Transform, transform: Transform
) -> None:
    """Rewrite only the partitions for which `find_matches` returns rows."""
    table.rewrite(transform, table.folders_with(find_matches))


def _get_pii_columns(source: Source) -> list[str]:
    return [column for column in source.policy if column not in source.key]


def _has_columns(table: Table, columns: Iterable[str]) -> bool:
    return set(columns) <= set(table.contents.columns)
