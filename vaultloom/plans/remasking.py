"""Apply stricter masking to an existing warehouse without re-ingesting the extracts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vaultloom.functions.masking import Mask, mask
from vaultloom.model import Source
from vaultloom.plans.erasure import (
    get_source_columns,
    list_data_tables,
    recompute_hashes,
)
from vaultloom.plans.publish import purge_old_snapshots
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import map_concurrently
from vaultloom.sources.table import Table

# Metadata key for both the warehouse's ordered log of mask changes and each table's list of applied changes.
MASK_CHANGES = "mask_changes"


def tighten_masks(
    warehouse: Warehouse, name: str, salts: Mapping[Source, Mapping[str, str]]
) -> list[str]:
    """Replace the values in the given string columns of each source with salted hashes, in every layer.

    Distinct values stay distinct, so no versions are added or lost. The change is recorded under `name` and also
    applied to later deliveries. The operation is idempotent: rerunning it resumes an interrupted change without
    masking anything twice. Returns the folders from earlier runs that still contain the old values.
    """
    for source, columns in salts.items():
        string_columns = {
            field.name for field in source.fields if field.type == "string"
        }
        key_columns = {
            column for other in warehouse.model.of_kind(Source) for column in other.key
        }
        if invalid_columns := set(columns) - (string_columns - key_columns):
            raise ValueError(
                f"only text columns that are no keys can be masked again, not {sorted(invalid_columns)}"
            )
    changes = warehouse.note(MASK_CHANGES)
    requested_salts = {source.name: dict(columns) for source, columns in salts.items()}
    if (
        changes.setdefault(name, {"salts": requested_salts, "is_done": False})["salts"]
        != requested_salts
    ):
        raise ValueError(f"another change of masks is already named {name}")

    def remask_table(table: Table) -> None:
        applied = table.contents.marks.get(MASK_CHANGES, [])
        definition = warehouse.model.tables.get(table.name)
        policy = _build_hash_policy(
            {
                c: salts[source][c]
                for source in salts
                for c in get_source_columns(table, source, salts[source])
            }
        )
        if policy and name not in applied:
            table.rewrite(
                lambda rows: recompute_hashes(mask(rows, policy), definition),
                marks={MASK_CHANGES: [*applied, name]},
            )

    if not changes[name]["is_done"]:
        warehouse.save_note(MASK_CHANGES, changes)
        map_concurrently(warehouse.spark, remask_table, list_data_tables(warehouse))
        warehouse.save_note(
            MASK_CHANGES, changes | {name: {"salts": requested_salts, "is_done": True}}
        )
    return purge_old_snapshots(warehouse)


def apply_mask_changes(
    warehouse: Warehouse, staged: Mapping[Source, DataFrame]
) -> dict[Source, DataFrame]:
    """Apply all recorded mask changes, in order, to staged rows already masked by their source's policy."""
    masked = dict(staged)
    for name, change in warehouse.note(MASK_CHANGES).items():
        if not change["is_done"]:
            raise RuntimeError(
                f"the change of masks {name} was cut short; run it again before loading"
            )
        masked = {
            source: mask(rows, _build_hash_policy(change["salts"].get(source.name, {})))
            for source, rows in masked.items()
        }
    return masked


def _build_hash_policy(salts: Mapping[str, str]) -> dict[str, Mask]:
    return {column: Mask("hash", salt) for column, salt in salts.items()}
