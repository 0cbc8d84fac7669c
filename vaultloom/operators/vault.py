"""Build hub, link and satellite rows from raw rows and existing vault tables.

Rows are compared and shuffled on their business columns. Hashes are wider than the values they represent,
so they are computed last and only for the rows that are written.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import all_not_null, fingerprint, hash_key
from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import (
    Entity,
    Link,
    MultiActiveSatellite,
    Satellite,
    Source,
    VaultTable,
)
from vaultloom.operators import history
from vaultloom.operators.joins import (
    repartition_unless_skewed,
    find_hot_key_hashes,
    skew_aware_join,
    prefilter_by_batch_keys,
    key_join_condition,
    union_all,
    with_missing_columns,
)
from vaultloom.operators.merge import (
    CHANGE_TYPE_COLUMN,
    compute_change_set,
    compute_inserts,
    compute_upserts,
)

# DataFrames by vault table. For tables that are not materialized, the raw rows of their sources may be included too.
type VaultRows = Mapping[VaultTable | Source, DataFrame]

# After PII is erased from a satellite, this column lists the erased columns in which each version differed from the
# previous one. It preserves the change history without retaining any of the values.
ERASED_CHANGES = "erased_changes"


def build_vault_rows(raw: DataFrame, table: VaultTable) -> DataFrame:
    """Build all rows of a hub, link or satellite from raw rows."""
    if isinstance(table, MultiActiveSatellite):
        return with_hashes(
            history.build_multi_active_versions(raw, table.key, table.attributes), table
        )
    return with_hashes(_deduplicate(_select_source_rows(raw, table), table), table)


def repartition_by_sort_key(raw: DataFrame, table: VaultTable) -> DataFrame:
    """Range-partition a link's raw rows by its `sort_key`. This replaces the deduplication shuffle.

    If there is a hot key, repartitioning is skipped so that each task can partially aggregate its rows first.
    """
    if not isinstance(table, Link) or find_hot_key_hashes(
        _select_source_rows(raw, table), table.key
    ):
        return raw
    return raw.repartitionByRange(*table.sort_key)


def build_copartitioned_link(raw: DataFrame, link: Link) -> DataFrame:
    """Build a link partitioned by its source's key, so it joins to that source's satellites without another shuffle."""
    return build_vault_rows(
        repartition_unless_skewed(
            raw.filter(all_not_null(link.entity.key)), link.entity.key
        ),
        link,
    )


def compute_incremental_changes(
    raw: DataFrame,
    existing: DataFrame,
    table: VaultTable,
    last_load: datetime = datetime.min,
) -> DataFrame:
    """Compute the changes to an existing table whose latest load is `last_load`. Duplicate rows are ignored.

    Newer loads only produce inserts. A late-arriving row can backdate a hub or link key; if it conflicts with
    a satellite's history, the job fails, since only `corrections` can apply it.
    """
    if isinstance(table, Satellite):
        return with_hashes(
            _compute_satellite_changes(raw, existing, table, last_load), table
        )
    if isinstance(table, MultiActiveSatellite):
        return _compute_multi_active_changes(raw, existing, table, last_load)
    incoming = build_vault_rows(raw, table).select(*table.key, "load_ts")
    nullable = table.nullable_key
    changes = compute_upserts(
        incoming,
        existing,
        table.key,
        ["load_ts"],
        earliest_wins=True,
        nullable=nullable,
        batch=raw,
    )
    return with_hashes(changes, table)


def corrections(
    raw: DataFrame, existing: DataFrame, table: VaultTable, since: datetime
) -> DataFrame:
    """Compute the change set that reconciles existing rows with raw rows from `since` onward.

    Earlier existing rows are assumed correct, so earlier raw rows are not read. Later raw rows must be
    complete: a resent row that was dropped as unchanged becomes a version if a late-arriving row precedes it.
    A version whose PII was erased is retained as long as its load is, even if it equals an adjacent version.
    """
    is_recent = F.col("load_ts") >= timestamp_literal(since)
    key = list(table.row_key)
    desired = compute_incremental_changes(
        raw.filter(is_recent), existing.filter(~is_recent), table
    ).drop(CHANGE_TYPE_COLUMN)
    if ERASED_CHANGES in existing.columns:
        erased = existing.filter(is_recent & F.col(ERASED_CHANGES).isNotNull()).select(
            *key, ERASED_CHANGES
        )
        retained_versions = with_hashes(
            _select_source_rows(raw.filter(is_recent), table).join(erased, key), table
        )
        desired = union_all([desired.join(erased, key, "left_anti"), retained_versions])
    return compute_change_set(desired, existing.filter(is_recent), key)


def drop_expired_rows(
    raw: DataFrame, existing: DataFrame, key: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Drop raw rows that predate their key's oldest version remaining after retention at `cutoff`."""
    oldest = (
        existing.filter(F.col("load_ts") < timestamp_literal(cutoff))
        .groupBy(*key)
        .agg(F.min("load_ts").alias("_oldest"))
    )
    return skew_aware_join(
        raw, oldest, key, "left_anti", where=F.expr("load_ts < _oldest")
    )


def find_changed_columns(
    versions: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each version's key and load timestamp, with `ERASED_CHANGES` listing which of `columns` it changed."""
    changed_columns = F.array_compact(
        F.array(*[F.when(history.is_change(key, [name]), name) for name in columns])
    )
    return versions.select(*key, "load_ts", changed_columns.alias(ERASED_CHANGES))


def with_hashes(rows: DataFrame, table: VaultTable) -> DataFrame:
    """Add or recompute the hash columns and the record source.

    An existing hash column that is part of the row key is not recomputed.
    """
    existing_key_columns = set(table.row_key) & set(rows.columns)
    hashes = {
        name: value
        for name, value in build_hash_columns(rows, table).items()
        if name not in existing_key_columns
    }
    return rows.withColumns(
        {**hashes, "record_source": F.lit(table.source.record_source)}
    )


def build_hash_columns(rows: DataFrame, table: VaultTable) -> dict[str, Column]:
    """Build expressions for each entity's hash key, plus a link's own hash key or a satellite's hash diff."""
    columns = build_hash_keys(rows, table)
    if isinstance(table, Satellite | MultiActiveSatellite):
        columns["hash_diff"] = fingerprint(rows, table.attributes)
    return columns


def build_hash_keys(rows: DataFrame, table: VaultTable) -> dict[str, Column]:
    """Build the hash key expressions. They depend only on business keys, so they are stable when recomputed."""
    entities = table.entities if isinstance(table, Link) else (table.entity,)
    columns = {entity.hash_key: hash_key(rows, entity.key) for entity in entities}
    if isinstance(table, Link):
        columns["link_hk"] = fingerprint(rows, table.key)
    return columns


def get_skew_profile_rows(vault: VaultRows, table: VaultTable) -> DataFrame:
    """Return the rows to profile for hot keys, preferring raw rows when available to avoid recomputing the table."""
    return vault.get(table.source, vault[table])


def compute_load_counts(raw: DataFrame, *tables: VaultTable) -> DataFrame:
    """Count incoming keys (`n_offered`) and inserted rows (`n_new`) per load and `table_name`.

    The tables must share a key, such as a hub and its satellites, and are counted in one pass.
    """
    key = tables[0].key
    has_key = all_not_null(tables[0].entity.key)
    satellites = [table for table in tables if isinstance(table, Satellite)]
    if attributes := list(
        dict.fromkeys(name for satellite in satellites for name in satellite.attributes)
    ):
        incoming = history.get_latest_per_load(raw, key, attributes)
    else:
        incoming = repartition_unless_skewed(
            raw.filter(has_key).select(*key, "load_ts"), key
        ).distinct()
    is_new = {table.name: history.is_first(key) for table in tables}
    is_new |= {
        satellite.name: history.is_change(key, satellite.attributes)
        for satellite in satellites
    }
    # A load whose rows all have null keys is still reported, with zero counts.
    by_load = union_all(
        [incoming.withColumns(is_new), raw.filter(~has_key).select("load_ts")]
    ).groupBy("load_ts")
    counts = by_load.agg(
        F.count(tables[0].name).alias("n_offered"),
        *[F.count_if(name).alias(name) for name in is_new],
    )
    return counts.unpivot(["load_ts", "n_offered"], list(is_new), "table_name", "n_new")


def compute_shared_hub_changes(
    deliveries: Mapping[Source, DataFrame],
    existing: DataFrame | None,
    entity: Entity,
    precedence: list[str],
) -> DataFrame:
    """Compute the change set for a hub loaded from every source that references the entity.

    Each key takes the record source of its earliest row, with ties broken by the order of `precedence`.
    `described_ts` is when the entity's own source first delivered the key.
    """

    def select_hub_rows(source: Source, rows: DataFrame) -> DataFrame:
        return rows.filter(all_not_null([*source.key, *entity.key])).select(
            *entity.key,
            "load_ts",
            F.lit(source.record_source).alias("record_source"),
            F.when(F.lit(source.entity == entity), F.col("load_ts")).alias(
                "described_ts"
            ),
        )

    candidates = union_all(
        select_hub_rows(source, rows) for source, rows in deliveries.items()
    )
    if existing is not None:
        existing = existing.join(
            candidates.select(*entity.key).distinct(), list(entity.key), "left_semi"
        )
        candidates = candidates.unionByName(existing.select(*candidates.columns))
    first_loads = [
        F.min(F.when(F.col("record_source") == name, F.col("load_ts")))
        for name in precedence
    ]
    record_source = F.coalesce(
        *[
            F.when(ts == F.min("load_ts"), name)
            for name, ts in zip(precedence, first_loads)
        ]
    )
    desired = candidates.groupBy(*entity.key).agg(
        record_source.alias("record_source"),
        F.min("load_ts").alias("load_ts"),
        F.min("described_ts").alias("described_ts"),
    )
    return compute_change_set(
        desired.withColumn(entity.hash_key, hash_key(desired, entity.key)),
        existing,
        entity.key,
    )


def _select_source_rows(raw: DataFrame, table: VaultTable) -> DataFrame:
    """Select the table's keys and load timestamps, plus the latest attributes per key and load for a satellite."""
    if isinstance(table, Satellite):
        return history.get_latest_per_load(raw, table.key, table.attributes)
    return raw.filter(all_not_null(table.entity.key)).select(*table.key, "load_ts")


def _deduplicate(rows: DataFrame, table: VaultTable) -> DataFrame:
    """Keep only changed rows for a satellite, or the earliest row per key for a hub or link."""
    if isinstance(table, Satellite):
        return history.drop_unchanged_rows(rows, table.key, table.attributes)
    return rows.groupBy(*table.key).agg(F.min("load_ts").alias("load_ts"))


def _compute_satellite_changes(
    raw: DataFrame, existing: DataFrame, satellite: Satellite, last_load: datetime
) -> DataFrame:
    """Detect changes with an as-of join to existing versions. Rows that predate all versions match the key's first."""
    key = satellite.key
    values = F.struct(*satellite.attributes)
    incoming = _select_source_rows(raw, satellite)
    versions = with_missing_columns(
        prefilter_by_batch_keys(existing, raw, key), dict(incoming.dtypes)
    ).select(
        *key,
        values.alias("_held"),
        F.col("load_ts").alias("_since"),
        history.next_timestamp(key).alias("_until"),
        history.is_first(key).alias("_is_first"),
    )
    as_of_condition = F.expr(
        "(_is_first OR _since <= load_ts) AND (_until IS NULL OR load_ts < _until)"
    )
    joined = incoming.alias("new").join(
        versions.alias("old"), key_join_condition(key) & as_of_condition, "left"
    )

    load_ts = F.col("load_ts")
    valid_from = F.col("_since")
    is_newer = valid_from.isNull() | (
        (load_ts > valid_from) & (load_ts >= timestamp_literal(last_load))
    )
    is_duplicate = (load_ts >= valid_from) & values.eqNullSafe(F.col("_held"))
    late_row_error = F.raise_error(
        F.format_string(
            f"a late row of %s contradicts {satellite.name}", load_ts.cast("string")
        )
    )
    newer_rows = joined.filter(
        F.when(is_newer | is_duplicate, is_newer).otherwise(late_row_error)
    ).select("new.*", "_held")
    previous_values = F.coalesce(
        F.lag(values).over(history.history_window(key)), "_held"
    )
    return (
        newer_rows.withColumn("_changed", ~values.eqNullSafe(previous_values))
        .filter("_changed")
        .select(*incoming.columns)
    )


def _compute_multi_active_changes(
    raw: DataFrame,
    existing: DataFrame,
    satellite: MultiActiveSatellite,
    last_load: datetime,
) -> DataFrame:
    """Compute multi-active satellite inserts, using the incoming keys' existing sets in place of earlier raw rows."""
    columns = [*satellite.key, "load_ts", *satellite.attributes]
    versions = prefilter_by_batch_keys(existing, raw, satellite.key)
    inserts = compute_inserts(
        build_vault_rows(
            raw.select(*columns).union(versions.select(*columns)), satellite
        ),
        versions,
        satellite.row_key,
    )
    late_row_error = F.raise_error(F.lit(f"a late row contradicts {satellite.name}"))
    # As a filter, this check would be pushed down below the join and evaluated on existing rows too.
    is_newer = F.col("load_ts") > timestamp_literal(last_load)
    return inserts.withColumn(
        "n_active", F.when(is_newer, F.col("n_active")).otherwise(late_row_error)
    )
