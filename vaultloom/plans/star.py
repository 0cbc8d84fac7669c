"""Star schema load: update dimensions, facts and point-in-time tables from the vault.

Incremental updates recompute only the rows that reference a changed key. SCD2 tables store expired rows in separate
folders, which are append-only as long as loads arrive in order.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import Dimension, Fact, KeyedFact, PointInTime, Satellite
from vaultloom.operators import star
from vaultloom.operators.audits import assert_no_violations
from vaultloom.operators.joins import (
    estimate_size_bytes_or_zero,
    naming_any,
    prefilter_by_batch_keys,
    union_all,
)
from vaultloom.operators.merge import (
    CHANGE_TYPE_COLUMN,
    INSERT,
    UPDATE,
    compute_change_set,
)
from vaultloom.operators.point_in_time import build_point_in_time
from vaultloom.operators.vault import VaultRows
from vaultloom.plans.publish import refresh_views
from vaultloom.plans.warehouse import (
    InputChanges,
    Warehouse,
    Watcher,
    complete_from,
    get_earliest_changed_load,
)
from vaultloom.resources import bounded
from vaultloom.session import run_concurrently, map_concurrently
from vaultloom.sources.scratch import stashed, stashed_and_counted
from vaultloom.sources.table import PartitionLayout, Table

# SCD2 tables are hash-partitioned by key, with one partition per PART_BYTES of the upstream hub or link.
PART_BYTES = 1 << 30
MAX_PARTS = 256


@dataclass(frozen=True)
class UpdateScope:
    """The scope of an update: rows that match any of `keys` (all rows if empty), from `since` onward.

    Retention has purged satellite versions before `frozen_before`, so stored history before it is left unchanged.
    """

    keys: Sequence[DataFrame] = ()
    since: datetime = datetime.min
    frozen_before: datetime = datetime.min


def load_star(warehouse: Warehouse, watch: Watcher | None = None) -> None:
    """Update every star table whose vault inputs changed, and refresh its views. The stored vault is the only source.

    `watch` is called with the change set of each SCD2 table that already existed.
    """

    def merge_table(table: Dimension | Fact, changes: InputChanges) -> None:
        scope = _get_update_scope(warehouse, table, changes)
        merge_star_table(
            warehouse.table(table), table, warehouse.read_inputs(table), scope, watch
        )
        refresh_views(warehouse, warehouse.table(table))

    def load_table(table: Dimension | Fact | PointInTime) -> None:
        if isinstance(table, PointInTime):
            _load_point_in_time(warehouse, table)
        else:
            warehouse.catch_up(table, partial(merge_table, table))

    tables = warehouse.model.of_kind(Dimension, Fact, PointInTime)
    keyed_facts = warehouse.model.of_kind(KeyedFact)
    map_concurrently(
        warehouse.spark,
        load_table,
        [table for table in tables if table not in keyed_facts],
    )
    map_concurrently(warehouse.spark, load_table, keyed_facts)


def merge_star_table(
    target: Table,
    table: Dimension | Fact,
    vault: VaultRows,
    scope: UpdateScope = UpdateScope(),
    watch: Watcher | None = None,
) -> None:
    """Create or update a table from its vault inputs. A fact with duplicates at its grain fails before any write."""
    if not target.exists:
        return _create_table(target, table, vault)
    with _select_affected_rows(table, vault, target.read(), scope.keys) as (
        affected_vault,
        stored,
    ):
        _check_grain(affected_vault, table)
        if table.history:
            _update_history(target, table, affected_vault, stored, scope, watch)
        else:
            target.merge(
                star.compute_fact_changes(
                    star.star_rows(affected_vault, table), stored, table
                ),
                star.row_key(table),
            )


def _get_update_scope(
    warehouse: Warehouse, table: Dimension | Fact | PointInTime, changes: InputChanges
) -> UpdateScope:
    keys_by_entity: dict[tuple[str, ...], list[DataFrame]] = {}
    for upstream, change in changes.items():
        keys_by_entity.setdefault(upstream.entity.key, []).append(
            change.rows.select(*upstream.entity.key)
        )
    cutoffs = [
        complete_from(warehouse.table(upstream))
        for upstream in table.inputs
        if isinstance(upstream, Satellite)
    ]
    return UpdateScope(
        list(map(union_all, keys_by_entity.values())),
        get_earliest_changed_load(changes),
        max(cutoffs, default=datetime.min),
    )


def _check_grain(vault: VaultRows, table: Dimension | Fact) -> None:
    """A satellite has one open version per key, so a fact has two current rows only if its link repeats the grain."""
    if isinstance(table, Fact):
        duplicates_df = star.repeated(vault[table.link], table.key)
        assert_no_violations(
            duplicates_df, f"{table.name} would have two current rows for one key"
        )


def _create_table(target: Table, table: Dimension | Fact, vault: VaultRows) -> None:
    df, _ = run_concurrently(
        target.spark,
        partial(star.star_rows, vault, table),
        partial(_check_grain, vault, table),
    )
    if not table.history:
        return target.append(df)
    n_partitions = min(
        MAX_PARTS, 1 + estimate_size_bytes_or_zero(vault[table.inputs[0]]) // PART_BYTES
    )
    partition_expr = (
        f"string(pmod(xxhash64({', '.join(table.inputs[0].entity.key)}), {n_partitions}))"
        if n_partitions > 1
        else None
    )
    target.layout = PartitionLayout(partition_expr, split_by=["current_ver"])
    if partition_expr:
        df = (
            df.withColumn("_lot", F.expr(partition_expr))
            .hint("rebalance", "_lot")
            .drop("_lot")
        )
    written = target.write(df)
    inserts_df = target.rows_of(written).withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERT))
    with _with_unique_keys(inserts_df, None, table) as resolved_df:
        target.switch(
            written
            if resolved_df is inserts_df
            else target.write(resolved_df.drop(CHANGE_TYPE_COLUMN))
        )


def _update_history(
    target: Table,
    table: Dimension | Fact,
    vault: VaultRows,
    stored: DataFrame,
    scope: UpdateScope,
    watch: Watcher | None,
) -> None:
    is_in_order = scope.since > target.contents.last_load
    with ExitStack() as stack:
        periods_df = star.build_periods(vault, table, scope.since)
        if not is_in_order:
            # A correction reads both sides several times, so materialize them to avoid repeating joins and broadcasts.
            stored, n_correctable = stack.enter_context(
                stashed_and_counted(star.filter_correctable_rows(stored, scope.since))
            )
            periods_df = (
                stack.enter_context(stashed(periods_df))
                if n_correctable
                else periods_df
            )
        if is_in_order:
            # A current row with no new version produces no change, so an approximate key filter on the target is enough.
            candidates_df = prefilter_by_batch_keys(
                target.read(), vault[table.inputs[0]], table.key
            )
            changes = star.compute_scd2_upserts(
                periods_df, candidates_df, table, scope.since
            )
        elif not n_correctable:
            changes = star.compute_scd2_inserts(periods_df, table, scope.since)
        elif datetime.min < scope.frozen_before >= scope.since:
            changes = star.compute_scd2_corrections_after_cutoff(
                periods_df, stored, table, scope.since, scope.frozen_before
            )
        else:
            changes = star.compute_scd2_corrections(
                periods_df, stored, table, scope.since
            )
        changes, n_modified = stack.enter_context(
            stashed_and_counted(changes, F.col(CHANGE_TYPE_COLUMN) != INSERT)
        )
        changes = stack.enter_context(_with_unique_keys(changes, target.read(), table))
        if watch:
            watch(table, changes)
        if n_modified:
            current_folders = [
                folder
                for folder in target.contents.folders
                if folder.endswith("current_ver=1")
            ]
            target.revise(
                changes,
                star.row_key(table),
                among=current_folders if is_in_order else None,
            )
        else:
            target.append(changes.drop(CHANGE_TYPE_COLUMN))


@contextmanager
def _with_unique_keys(
    changes: DataFrame, stored: DataFrame | None, table: Dimension | Fact
) -> Iterator[DataFrame]:
    """Yield the change set as is or, after a rare hash collision, with new surrogate keys for the colliding inserts."""
    with ExitStack() as stack:
        while _count_rows(
            collisions_df := star.find_key_collisions(
                changes.filter(F.col(CHANGE_TYPE_COLUMN) == INSERT), stored
            )
        ):
            changes = stack.enter_context(
                stashed(star.resolve_key_collisions(changes, table, collisions_df))
            )
        yield changes


def _count_rows(df: DataFrame) -> int:
    with bounded(df):
        return df.count()


@contextmanager
def _select_affected_rows(
    table: Dimension | Fact | PointInTime,
    vault: VaultRows,
    stored: DataFrame,
    keys: Sequence[DataFrame],
) -> Iterator[tuple[VaultRows, DataFrame]]:
    """Yield the vault and target rows that match a changed key, with the full history of every key they reference."""
    if not keys:
        yield vault, stored
    elif isinstance(table, Fact):
        with stashed(
            naming_any(vault[table.link].select(*table.key, "load_ts"), keys)
        ) as link_df:
            satellite_dfs = {
                satellite: prefilter_by_batch_keys(
                    vault[satellite], link_df, satellite.key
                )
                for satellite in table.inputs[1:]
            }
            yield {table.link: link_df, **satellite_dfs}, naming_any(stored, keys)
    else:
        yield {
            upstream: naming_any(df, keys) for upstream, df in vault.items()
        }, naming_any(stored, keys)


def _load_point_in_time(warehouse: Warehouse, table: PointInTime) -> None:
    """Update a PIT table, rebuilding it if its snapshot times changed. Loads after the last one only append new keys."""
    target = warehouse.table(table)
    metadata = {"instants": ", ".join(map(str, sorted(table.instants)))}
    merge_key = [*table.hub.key, "ref_ts"]

    def update(changes: InputChanges) -> None:
        vault = warehouse.read_inputs(table)
        scope = _get_update_scope(warehouse, table, changes)
        if target.contents.marks.get("instants") != metadata["instants"]:
            return target.overwrite(build_point_in_time(vault, table), metadata)
        with _select_affected_rows(table, vault, target.read(), scope.keys) as (
            affected_vault,
            stored,
        ):
            is_updatable = F.col("ref_ts") >= timestamp_literal(
                max(scope.since, scope.frozen_before)
            )
            changes_df = compute_change_set(
                build_point_in_time(affected_vault, table), stored, merge_key
            )
            target.merge(
                changes_df.filter(is_updatable | (F.col(CHANGE_TYPE_COLUMN) != UPDATE)),
                merge_key,
            )

    warehouse.catch_up(table, update)
    if target.contents.marks["instants"] != metadata["instants"]:
        update({})
