"""Ingestion: mask incoming rows and land them in raw and quarantine tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.feeds import FEED_COLUMN
from vaultloom.functions.instants import is_in_timestamps
from vaultloom.functions.masking import Policy
from vaultloom.model import Source
from vaultloom.operators import history
from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.operators.layout import cluster_evenly
from vaultloom.operators.merge import compute_inserts, compute_upserts
from vaultloom.operators.staging import get_valid_rows, get_rejected_rows, stage
from vaultloom.plans.erasure import apply_erasures, propagate_deletions
from vaultloom.plans.remasking import apply_mask_changes
from vaultloom.plans.warehouse import COMPLETE_FROM, WITHDRAWN, Warehouse, load_part
from vaultloom.session import run_concurrently, map_concurrently
from vaultloom.sources.csv_columns import bare_source, inferred_source, widened_source
from vaultloom.sources.csv_files import CsvDelivery, parse_lines, read_export
from vaultloom.sources.table import Table

# A write mode. It takes the target table, the rows to write, a DataFrame that identifies every load in the delivery,
# and the key columns.
type Mode = Callable[[Table, DataFrame, DataFrame, Sequence[str]], None]

INGESTED_FILES = "ingested_files"
# Raw table metadata entry that maps each column not declared by the source to its header in the files.
ADDED_HEADERS = "added_headers"
_NO_HISTORY_METADATA = {COMPLETE_FROM: str(datetime.max)}


def replace_loads(
    table: Table, rows: DataFrame, delivery: DataFrame, key: Sequence[str] = ()
) -> None:
    """Write complete loads. Re-ingesting a load replaces its existing rows without affecting other feeds.

    Only the partitions of these loads are scanned, so new loads require no read.
    """
    if not table.exists:
        return table.append(rows)
    snapshot = table.contents
    load_key = [name for name in ("load_ts", FEED_COLUMN) if name in rows.columns]
    loads = delivery.select(*load_key).distinct()
    timestamps = [load["load_ts"] for load in loads.dropna().collect()]
    partitions = set(map(load_part, timestamps))

    def filter_to_loads(existing: DataFrame) -> DataFrame:
        return skew_aware_join(
            existing.filter(is_in_timestamps("load_ts", timestamps)),
            loads,
            load_key,
            "left_semi",
            profile=rows,
        )

    candidates = (
        snapshot.folders_of(partitions.__contains__)
        if timestamps and min(timestamps) <= snapshot.last_load
        else []
    )
    if not (folders := candidates and table.folders_with(filter_to_loads, candidates)):
        return table.append(rows)
    unaffected_rows = skew_aware_join(table.read(folders), loads, load_key, "left_anti")
    replaced_loads = {
        str(load): snapshot.number + 1
        for load in timestamps
        if load <= snapshot.last_load
    }
    metadata = {WITHDRAWN: snapshot.marks.get(WITHDRAWN, {}) | replaced_loads}
    table.switch(table.write(union_all([unaffected_rows, rows])), folders, metadata)


def append(
    table: Table, rows: DataFrame, delivery: DataFrame, key: Sequence[str]
) -> None:
    """Append late-arriving rows to existing loads."""
    table.append(rows)


def append_idempotent(
    table: Table, rows: DataFrame, delivery: DataFrame, key: Sequence[str]
) -> None:
    """Append idempotently, skipping rows whose position within their load is already stored."""
    dedup_key = [
        *(name for name in ("load_ts", FEED_COLUMN) if name in rows.columns),
        *history.position(rows),
    ]
    if not history.position(rows):
        raise ValueError(
            "rows without a position in their load cannot be told from stored ones"
        )
    table.append(compute_inserts(rows, table.read_if_exists(), dedup_key))


def overwrite(
    table: Table, rows: DataFrame, delivery: DataFrame, key: Sequence[str]
) -> None:
    """Overwrite the table. Use for full extracts when only the latest is needed."""
    table.overwrite(rows, _NO_HISTORY_METADATA)


def upsert(
    table: Table, rows: DataFrame, delivery: DataFrame, key: Sequence[str]
) -> None:
    """Upsert the latest row per key into a raw table. Rows from older loads never replace newer ones."""
    order_by = ["load_ts", *history.position(rows)]
    existing = table.read_if_exists()
    if existing is None:
        return table.append(history.latest(rows, key), _NO_HISTORY_METADATA)
    table.mark(_NO_HISTORY_METADATA)
    table.merge(
        compute_upserts(history.latest(rows, key), existing, key, order_by), key
    )


def ingest(
    warehouse: Warehouse,
    deliveries: Mapping[Source, DataFrame],
    mode: Mode = replace_loads,
) -> None:
    """Ingest typed extracts. The `overwrite` and `upsert` modes discard the history needed to repair the vault."""
    land(
        warehouse,
        {source: stage(rows, source) for source, rows in deliveries.items()},
        mode,
    )


def ingest_export(
    warehouse: Warehouse, source: Source, folder: str, mode: Mode = replace_loads
) -> None:
    """Ingest a folder of typed CSV extracts, parsing them only once."""
    _cache_and_land(
        warehouse,
        {source: stage(read_export(warehouse.spark, folder, source), source)},
        mode,
    )


def ingest_files(
    warehouse: Warehouse, files: str | DataFrame, feed: str | None = None
) -> None:
    """Ingest CSV files from a folder or table. Every load in the input must include all of its files.

    Ingested files are tracked in the `ingested_files` table. Only loads with an untracked file are read, so old files
    can stay in the folder without being reprocessed. In a model with feeds, `feed` identifies the files' feed.
    """
    _ingest_new_loads(
        warehouse,
        CsvDelivery(warehouse.spark, files),
        warehouse.model.of_kind(Source),
        feed,
    )


def ingest_inferred(
    warehouse: Warehouse,
    files: str | DataFrame,
    keys: Mapping[str, str],
    masks: Mapping[str, Policy] | None = None,
) -> list[Source]:
    """Ingest sources given only their names and key headers, and return them with their inferred schemas.

    `keys` and `masks` are keyed by source name, and each masking policy by header. Types are inferred from all values.
    """
    delivery = CsvDelivery(warehouse.spark, files)
    source_stubs = [bare_source(name, key) for name, key in keys.items()]
    headers = delivery.headers(source_stubs)

    def infer_source(source: Source) -> Source:
        policy = (masks or {}).get(source.record_source, {})
        return inferred_source(source, headers[source], delivery.lines(source), policy)

    sources = map_concurrently(warehouse.spark, infer_source, source_stubs)
    _ingest_new_loads(warehouse, delivery, sources)
    return sources


def ingest_delivery(
    warehouse: Warehouse,
    delivery: CsvDelivery,
    sources: Sequence[Source],
    mode: Mode,
    feed: str | None = None,
) -> None:
    """Ingest a delivery, parsing each line once. Undeclared columns are added to the source's tables (schema evolution)."""
    headers = delivery.headers(sources)
    listing = _with_feed_column(delivery.listing(sources), feed)
    evolved = {source: widened_source(source, headers[source]) for source in sources}

    def parse_and_stage(source: Source) -> DataFrame:
        return stage(
            _with_feed_column(
                parse_lines(delivery.lines(source), evolved[source].fields), feed
            ),
            evolved[source],
        )

    staged = dict(
        zip(sources, map_concurrently(warehouse.spark, parse_and_stage, sources))
    )
    # Take loads from the file listing, since a corrected file with no rows must still replace its load.
    loads = {
        source: listing.filter(F.col("source_name") == source.record_source)
        for source in sources
    }
    _cache_and_land(warehouse, staged, mode, loads)
    for source in sources:
        if added_headers := {
            field.name: field.header
            for field in evolved[source].fields[len(source.fields) :]
        }:
            raw_table = warehouse.table(source)
            raw_table.mark(
                {
                    ADDED_HEADERS: raw_table.contents.marks.get(ADDED_HEADERS, {})
                    | added_headers
                }
            )


def apply_privacy_rules(
    warehouse: Warehouse, staged: Mapping[Source, DataFrame]
) -> dict[Source, DataFrame]:
    """Apply the warehouse's recorded erasures and mask changes to staged rows before they are stored."""
    propagate_deletions(warehouse, staged)
    masked = apply_mask_changes(warehouse, staged)
    return {
        source: apply_erasures(warehouse, source, rows)
        for source, rows in masked.items()
    }


def land(
    warehouse: Warehouse,
    staged: Mapping[Source, DataFrame],
    mode: Mode,
    loads: Mapping[Source, DataFrame] | None = None,
    cluster: bool = False,
) -> None:
    """Write each source's masked rows to its raw table if valid, or to its quarantine table if rejected.

    Raw files are sorted by key. With `cluster`, the files within a load also have non-overlapping key ranges.
    """
    writes = []
    for source, rows in apply_privacy_rules(warehouse, staged).items():
        valid_rows = get_valid_rows(rows, source)
        rejected_rows = get_rejected_rows(rows, source).hint("rebalance")
        delivery = (loads or staged)[source]
        valid_rows = (
            cluster_evenly(valid_rows, ["load_ts", *source.key])
            if cluster
            else valid_rows
        )
        writes.append(
            partial(mode, warehouse.table(source), valid_rows, delivery, source.key)
        )
        writes.append(
            partial(
                mode,
                warehouse.quarantine(source),
                rejected_rows,
                delivery,
                history.position(rows),
            )
        )
    run_concurrently(warehouse.spark, *writes)


def _cache_and_land(
    warehouse: Warehouse,
    staged: Mapping[Source, DataFrame],
    mode: Mode,
    loads: Mapping[Source, DataFrame] | None = None,
) -> None:
    cached = {source: rows.persist() for source, rows in staged.items()}
    try:
        land(warehouse, cached, mode, loads, cluster=True)
    finally:
        for rows in cached.values():
            rows.unpersist()


def _ingest_new_loads(
    warehouse: Warehouse,
    delivery: CsvDelivery,
    sources: Sequence[Source],
    feed: str | None = None,
) -> None:
    registry = warehouse.table(INGESTED_FILES)
    listing = _with_feed_column(delivery.listing(sources), feed)
    new_files = compute_inserts(listing, registry.read_if_exists(), listing.columns)
    if registry.exists:
        loads = {
            source.record_source: []
            for source in sources
            if warehouse.table(source).exists
        }
        for name, load_ts in (
            new_files.select("source_name", "load_ts").distinct().collect()
        ):
            loads.get(name, []).append(load_ts)
        delivery = replace(delivery, loads=loads)
        sources = [
            source for source in sources if loads.get(source.record_source) != []
        ]
    if sources:
        ingest_delivery(warehouse, delivery, sources, replace_loads, feed)
        registry.append(new_files)


def _with_feed_column(rows: DataFrame, feed: str | None) -> DataFrame:
    return rows if feed is None else rows.withColumn(FEED_COLUMN, F.lit(feed))
