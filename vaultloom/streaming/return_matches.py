"""Join a stream of returns to the stream of their originating orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultloom.operators.joins import (
    skew_aware_join,
    prefilter_by_batch_keys,
    union_all,
)
from vaultloom.operators.merge import compute_inserts
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import map_concurrently
from vaultloom.sources.table import Table
from vaultloom.streaming.micro_batches import MicroBatch, start

MATCHES_TABLE = "return_matches"
RETURN_WINDOW_DAYS = 30


def start_return_matches_stream(
    warehouse: Warehouse,
    orders_df: DataFrame,
    returns_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each return within its order's return window to `return_matches`.

    Dates from both sides of the join are persisted, so matching does not depend on arrival order or lateness.
    """

    def process_batch(batch: MicroBatch) -> None:
        def update_and_read_state(side: str) -> DataFrame:
            state_table = warehouse.table(f"{MATCHES_TABLE}_{side}")
            _append_new_rows(state_table, batch.rows[side].distinct())
            return prefilter_by_batch_keys(
                state_table.read(), union_all(batch.rows.values()), ["order_id"]
            )

        _append_new_rows(
            warehouse.table(MATCHES_TABLE),
            matches(
                *map_concurrently(
                    warehouse.spark, update_and_read_state, ("orders", "returns")
                )
            ),
        )

    streams = {
        "orders": orders_df.select("order_id", "order_date").dropna(),
        "returns": returns_df.select("return_id", "order_id", "return_date").dropna(),
    }
    return start(warehouse, MATCHES_TABLE, streams, process_batch, interval)


def matches(orders_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Join each return to every date of its order that is 0 to `RETURN_WINDOW_DAYS` days before the return.

    The range join uses date bins as wide as the return window, so each return is compared with at most two
    bins, no matter how often its order date changed.
    """

    def get_date_bin(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / RETURN_WINDOW_DAYS)

    days_to_return = F.datediff("return_date", "order_date")
    binned_returns_df = returns_df.withColumn(
        "period",
        F.explode(
            F.array(get_date_bin("return_date") - 1, get_date_bin("return_date"))
        ),
    )
    binned_orders_df = orders_df.withColumn("period", get_date_bin("order_date"))
    matched_df = skew_aware_join(
        binned_returns_df,
        binned_orders_df,
        ["order_id", "period"],
        where=days_to_return.between(0, RETURN_WINDOW_DAYS),
    )
    return matched_df.select(
        "return_id",
        "order_id",
        "return_date",
        "order_date",
        days_to_return.alias("days_to_return"),
    )


def _append_new_rows(table: Table, df: DataFrame) -> None:
    table.append(compute_inserts(df, table.read_if_exists(), df.columns))
