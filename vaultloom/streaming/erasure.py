"""Maintain a current-state table of data subjects, applying erasure requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaultloom.model import Source
from vaultloom.operators.history import latest
from vaultloom.operators.joins import naming_any, union_all
from vaultloom.operators.merge import compute_change_set
from vaultloom.operators.privacy import get_requesting_subjects
from vaultloom.operators.staging import stage
from vaultloom.plans.erasure import (
    DELETED,
    NULLIFIED,
    apply_erasures,
    register_erased_keys,
)
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import map_concurrently
from vaultloom.sources.table import Table
from vaultloom.streaming.micro_batches import MicroBatch, start

REGISTRIES_BY_REQUEST_KIND = {"delete": DELETED, "nullify": NULLIFIED}


def start_erasure_stream(
    warehouse: Warehouse,
    source: Source,
    extracts_df: DataFrame,
    requests_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each data subject's latest masked record, nullifying or deleting it on request.

    Requests are persisted, so they also apply to rows that arrive later. Erasures become visible to readers
    when their micro-batch commits; use `Table.purge` to then remove the old values from the data files.
    """
    current_table = get_current_table(warehouse, source)
    key_columns = source.key

    def process_batch(batch: MicroBatch) -> None:
        def register_requests(request_kind: str) -> None:
            subjects_df = get_requesting_subjects(
                batch.rows["requests"], request_kind, source.entity
            )
            register_erased_keys(
                warehouse,
                REGISTRIES_BY_REQUEST_KIND[request_kind],
                source.entity,
                subjects_df,
            )

        map_concurrently(warehouse.spark, register_requests, REGISTRIES_BY_REQUEST_KIND)
        records_df = batch.rows["extracts"]
        existing_df = current_table.read_if_exists()
        if existing_df is not None:
            existing_df = naming_any(
                existing_df,
                [union_all(df.select(*key_columns) for df in batch.rows.values())],
            )
            records_df = union_all([records_df, existing_df])
        current_table.merge(
            compute_change_set(
                apply_erasures(warehouse, source, latest(records_df, key_columns)),
                existing_df,
                key_columns,
            ),
            key_columns,
        )

    return start(
        warehouse,
        current_table.name,
        {"extracts": stage(extracts_df, source), "requests": requests_df},
        process_batch,
        interval,
    )


def get_current_table(warehouse: Warehouse, source: Source) -> Table:
    """Return the table maintained by `start_erasure_stream`."""
    return warehouse.table(f"current_{source.entity.name}")
