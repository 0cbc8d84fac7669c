"""Streaming daily order metrics that stay correct when orders are redelivered or updated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultloom.operators.history import latest
from vaultloom.operators.joins import union_all
from vaultloom.operators.merge import compute_upserts
from vaultloom.plans.warehouse import Warehouse
from vaultloom.shop import ORDER
from vaultloom.sources.scratch import stashed_and_counted
from vaultloom.sources.table import Table
from vaultloom.streaming.micro_batches import MicroBatch, start

REPORT_TABLE = "daily_orders"
COUNTED_ORDERS_TABLE = "daily_orders_counted"
METRIC_COLUMNS = ("n_orders", "units", "n_cancelled")


def start_daily_orders_stream(
    warehouse: Warehouse, orders_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains `daily_orders`, counting each order once using its latest record.

    A state table tracks the record currently counted for each order. A newer record is added to its day's totals
    and the superseded one is subtracted from its own day's, so the report never needs a full recompute.
    """
    report_table = warehouse.table(REPORT_TABLE)
    state_table = warehouse.table(COUNTED_ORDERS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        state_df = state_table.read_if_exists()
        upserts_df = compute_upserts(
            latest(batch.rows["orders"], ORDER.key),
            state_df,
            ORDER.key,
            ["load_ts", "row_id"],
        )
        # Write the report first: until the state merge commits, a retried batch computes the same upserts.
        with stashed_and_counted(upserts_df) as (upserts_df, n_upserts):
            if (n_upserts or state_df is None) and not batch.was_applied_to(
                report_table
            ):
                _update_report(report_table, upserts_df, state_df, batch)
            state_table.merge(upserts_df, ORDER.key)

    projected_df = orders_df.select(
        "order_id", "load_ts", "row_id", "order_date", "quantity"
    )
    return start(
        warehouse, REPORT_TABLE, {"orders": projected_df}, process_batch, interval
    )


def _update_report(
    report_table: Table,
    upserts_df: DataFrame,
    state_df: DataFrame | None,
    batch: MicroBatch,
) -> None:
    metric_dfs = [_compute_metric_deltas(upserts_df, sign=1)]
    if state_df is not None:
        metric_dfs += [
            _compute_metric_deltas(
                state_df.join(upserts_df, "order_id", "left_semi"), sign=-1
            ),
            report_table.read(),
        ]
    totals_df = (
        union_all(metric_dfs)
        .groupBy("order_date")
        .agg(*[F.sum(name).alias(name) for name in METRIC_COLUMNS])
    )
    report_table.overwrite(totals_df.filter("n_orders > 0"), batch.marks)


def _compute_metric_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    return orders_df.selectExpr(
        "order_date",
        f"{sign}L AS n_orders",
        f"{sign}L * coalesce(quantity, 0) AS units",
        f"IF(quantity = 0, {sign}L, 0) AS n_cancelled",
    )
