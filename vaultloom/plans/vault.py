"""Vault load: update hubs, links and satellites from the raw tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import all_not_null
from vaultloom.functions.instants import timestamp_literal, is_in_timestamps
from vaultloom.model import (
    Entity,
    MultiActiveSatellite,
    Satellite,
    Source,
    VaultTable,
    VersionLog,
)
from vaultloom.operators.joins import (
    skew_aware_join,
    naming_any,
    naming_none,
    prefilter_by_batch_keys,
    union_all,
)
from vaultloom.operators.merge import CHANGE_TYPE_COLUMN, INSERT
from vaultloom.operators.staging import stage
from vaultloom.operators.vault import (
    corrections,
    build_hash_keys,
    repartition_by_sort_key,
    compute_incremental_changes,
    compute_shared_hub_changes,
    drop_expired_rows,
    build_vault_rows,
)
from vaultloom.plans.ingest import apply_privacy_rules
from vaultloom.plans.time_travel import log_versions
from vaultloom.plans.warehouse import (
    TableChanges,
    InputChanges,
    Warehouse,
    Watcher,
    complete_from,
    get_earliest_changed_load,
    load_part,
)
from vaultloom.session import map_concurrently
from vaultloom.sources.scratch import materialize, stashed_and_counted


class LoadStoppedError(Exception):
    """Raised when a load is stopped on request. Finished tables are complete, and the next load processes the rest."""


def load_vault(
    warehouse: Warehouse,
    stop_before: Callable[[VaultTable], bool] = lambda table: False,
    watch: Watcher | None = None,
) -> None:
    """Incrementally load the vault with raw table changes since the last load.

    In-order loads are merged insert-only. After late-arriving rows or a replaced or withdrawn load, the history of the
    affected keys is corrected from that load onward, and `watch` is called with the correction. `stop_before` is checked
    before each table and can end the load early, for example when a maintenance window closes.
    """

    def load_table(table: VaultTable) -> None:
        if stop_before(table):
            raise LoadStoppedError(f"stopped before {table.name}")
        warehouse.catch_up(table, partial(_update_table, warehouse, table, watch))
        for log in _get_version_logs(warehouse, table):
            warehouse.catch_up(log, partial(_update_version_log, warehouse, log))

    map_concurrently(warehouse.spark, load_table, warehouse.model.of_kind(VaultTable))


def merge_into_vault(
    warehouse: Warehouse,
    deliveries: Mapping[Source, DataFrame],
    watch: Watcher | None = None,
) -> None:
    """Mask extracts and merge them insert-only, without persisting raw tables. `watch` receives each merge's inserts.

    Use this for sources whose loads arrive complete and in order; loads are idempotent. A late-arriving row
    that conflicts with a satellite is an error: applying it requires the raw history, so use `load_vault`.
    """
    staged_dfs = _stage_deliveries(warehouse, deliveries)

    def load_table(table: VaultTable) -> None:
        _load_new_rows(warehouse, table, staged_dfs[table.source], watch)
        for log in _get_version_logs(warehouse, table):
            log_versions(warehouse, log, staged_dfs[table.source])

    tables = [
        table
        for table in warehouse.model.of_kind(VaultTable)
        if table.source in deliveries
    ]
    map_concurrently(warehouse.spark, load_table, tables)


def merge_shared_hub(
    warehouse: Warehouse,
    hub_name: str,
    entity: Entity,
    deliveries: Mapping[Source, DataFrame],
) -> None:
    """Merge an entity's keys from multiple sources into one hub. Ties go to the source listed first in the model."""
    target = warehouse.table(hub_name)
    precedence = [source.record_source for source in warehouse.model.of_kind(Source)]
    changes = compute_shared_hub_changes(
        _stage_deliveries(warehouse, deliveries),
        target.read_if_exists(),
        entity,
        precedence,
    )
    target.merge(changes, entity.key)


def with_hub_load_ts(
    link_df: DataFrame, hub_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Add the hub's `hub_load_ts` to stored link rows, which must have a `link_load_ts` column.

    The first join uses only keys and load timestamps. Full link rows, including their hashes, are shuffled only for
    keys whose hub load timestamp differs.
    """
    link_df = link_df.filter(all_not_null(join_key))
    load_ranges_df = link_df.groupBy(*join_key).agg(
        F.min("link_load_ts").alias("_first"), F.max("link_load_ts").alias("_last")
    )
    joined_df = load_ranges_df.join(hub_df, list(join_key), "left")
    mismatched_df = materialize(
        joined_df.filter(
            "NOT (_first <=> hub_load_ts AND _last <=> hub_load_ts)"
        ).select(*hub_df.columns)
    )
    same_load_df = naming_none(link_df, mismatched_df.select(*join_key)).withColumn(
        "hub_load_ts", F.col("link_load_ts")
    )
    hub_lookup_df = mismatched_df.filter("hub_load_ts IS NOT NULL")
    return same_load_df.unionByName(
        skew_aware_join(
            prefilter_by_batch_keys(link_df, mismatched_df, join_key),
            hub_lookup_df,
            join_key,
            profile=link_df,
        )
    )


def _stage_deliveries(
    warehouse: Warehouse, deliveries: Mapping[Source, DataFrame]
) -> dict[Source, DataFrame]:
    return apply_privacy_rules(
        warehouse, {source: stage(df, source) for source, df in deliveries.items()}
    )


def _update_table(
    warehouse: Warehouse,
    table: VaultTable,
    watch: Watcher | None,
    changes: InputChanges,
) -> None:
    target = warehouse.table(table)
    change = changes.get(table.source)
    if change is None:
        _load_new_rows(warehouse, table, warehouse.read(table.source), watch)
    elif (
        change.in_order
        and not change.withdrawn
        and change.since > target.contents.last_load
    ):
        target.append(
            compute_incremental_changes(change.rows, target.read(), table).drop(
                CHANGE_TYPE_COLUMN
            )
        )
    elif _needs_correction(warehouse, table, change):
        _recompute_affected_keys(warehouse, table, change, watch)
    else:
        _load_new_rows(warehouse, table, change.rows, watch)


def _needs_correction(
    warehouse: Warehouse, table: VaultTable, change: TableChanges
) -> bool:
    """Return whether the change requires recomputing history from the raw table.

    Late-arriving rows can only backdate hub or link keys, but they can add or remove satellite versions.
    A raw table that retains no history is never used for corrections, or the vault would lose its history too.
    """
    is_affected = bool(change.withdrawn) or isinstance(
        table, Satellite | MultiActiveSatellite
    )
    return is_affected and complete_from(warehouse.table(table.source)) < datetime.max


def _recompute_affected_keys(
    warehouse: Warehouse, table: VaultTable, change: TableChanges, watch: Watcher | None
) -> None:
    """Recompute only the keys that have a new row or a stored row from a withdrawn load."""
    stored_df = warehouse.read(table)
    key_columns = table.entity.key
    since = max(change.since, complete_from(warehouse.table(table.source)))
    withdrawn_dfs = (
        [stored_df.filter(is_in_timestamps("load_ts", change.withdrawn))]
        if change.withdrawn
        else []
    )
    affected_keys = [
        union_all(df.select(*key_columns) for df in (change.rows, *withdrawn_dfs))
    ]
    raw_df = naming_any(_read_raw_since(warehouse, table.source, since), affected_keys)
    stored_df = naming_any(stored_df, affected_keys)
    if since < (cutoff := complete_from(warehouse.table(table))):
        raw_df = drop_expired_rows(raw_df, stored_df, key_columns, cutoff)
    _apply_changes(
        warehouse, table, corrections(raw_df, stored_df, table, since), watch, since
    )


def _load_new_rows(
    warehouse: Warehouse, table: VaultTable, source_df: DataFrame, watch: Watcher | None
) -> None:
    target = warehouse.table(table)
    if target.exists:
        _apply_changes(
            warehouse,
            table,
            compute_incremental_changes(
                source_df, target.read(), table, target.contents.last_load
            ),
            watch,
        )
    else:
        initial_df = build_vault_rows(repartition_by_sort_key(source_df, table), table)
        target.switch(
            target.write(initial_df, derived=build_hash_keys(initial_df, table))
        )


def _apply_changes(
    warehouse: Warehouse,
    table: VaultTable,
    changes: DataFrame,
    watch: Watcher | None,
    since: datetime = datetime.max,
) -> None:
    """Append an insert-only change set. Otherwise, log the changed keys for downstream tables and then merge."""
    target = warehouse.table(table)
    if CHANGE_TYPE_COLUMN not in changes.columns:
        if not watch:
            return target.append(changes)
        changes = changes.withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERT))
    with stashed_and_counted(changes, F.col(CHANGE_TYPE_COLUMN) != INSERT) as (
        changes,
        n_modified,
    ):
        if watch:
            watch(table, changes)
        if not n_modified:
            return target.append(changes.drop(CHANGE_TYPE_COLUMN))
        # When a key's first occurrence moves to a later load, the original load is affected too.
        earliest_load_ts = F.least("load_ts", timestamp_literal(since)).alias("load_ts")
        change_no = F.lit(target.contents.number + 1).alias("change_no")
        warehouse.corrections(table).append(
            changes.select(*table.entity.key, earliest_load_ts, change_no)
        )
        target.revise(changes, table.row_key, is_new=False)


def _read_raw_since(warehouse: Warehouse, source: Source, since: datetime) -> DataFrame:
    raw_table = warehouse.table(source)
    return raw_table.read(
        raw_table.contents.folders_of(lambda partition: partition >= load_part(since))
    )


def _update_version_log(
    warehouse: Warehouse, log: VersionLog, changes: InputChanges
) -> None:
    since = get_earliest_changed_load(changes)
    log_versions(
        warehouse, log, _read_raw_since(warehouse, log.satellite.source, since), since
    )


def _get_version_logs(warehouse: Warehouse, table: VaultTable) -> list[VersionLog]:
    return [
        log for log in warehouse.model.of_kind(VersionLog) if log.satellite is table
    ]
