"""Accumulating snapshot of orders: one row per order with its milestone timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.history import next_timestamp
from vaultloom.operators.joins import union_all

# SQL predicate matching the versions at each milestone, ordered from most to least advanced.
MILESTONES = {
    "refunded": "refund_amount > 0 AND NOT isnan(refund_amount)",
    "returned": "NOT is_order",
    "cancelled": "quantity = 0",
}


def order_lifecycle(
    order_versions_df: DataFrame, return_versions_df: DataFrame
) -> DataFrame:
    """Return the load timestamps at which each order was placed, was last amended and first reached each milestone.

    `stage` is the most advanced milestone matched by the latest versions of the order and its returns. A reinstated
    order is therefore no longer cancelled, and an order whose return was reassigned is no longer returned.
    The two satellites are unioned and aggregated once to avoid join fan-out.
    """

    def build_events(versions_df: DataFrame, key: str, measure: str) -> DataFrame:
        flags = {
            "is_order": F.lit(key == "order_id"),
            "is_latest": next_timestamp([key]).isNull(),
        }
        return versions_df.withColumns(flags).select(
            "order_id", "load_ts", measure, *flags
        )

    events_df = union_all(
        [
            build_events(order_versions_df, "order_id", "quantity"),
            build_events(return_versions_df, "return_id", "refund_amount"),
        ]
    )
    order_load_ts = F.when(F.col("is_order"), F.col("load_ts"))
    n_amendments = F.count_if("is_order") - 1
    active_milestones = [
        F.when(F.bool_or(F.expr(f"is_latest AND {predicate}")), name)
        for name, predicate in MILESTONES.items()
    ]
    orders_df = events_df.groupBy("order_id").agg(
        F.min(order_load_ts).alias("placed_at"),
        n_amendments.alias("n_amendments"),
        F.when(n_amendments > 0, F.max(order_load_ts)).alias("amended_at"),
        *[
            F.min(F.when(F.expr(predicate), F.col("load_ts"))).alias(f"{name}_at")
            for name, predicate in MILESTONES.items()
        ],
        F.coalesce(*active_milestones, F.lit("placed")).alias("stage"),
    )
    return orders_df.filter("placed_at IS NOT NULL")
