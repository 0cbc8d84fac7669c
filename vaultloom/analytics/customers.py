"""Customer reports.

Orders are aggregated before joining to customers, so the guest account does not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.analytics.state import ShopState
from vaultloom.functions.measures import month_of
from vaultloom.shop import CUSTOMERS, ORDERS, RETURNS


def lifetime_value(state: ShopState) -> DataFrame:
    """Return one row per customer with order, revenue, return and refund metrics."""
    order_stats_df = (
        state.sales("customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("product_id").alias("n_products"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.sum("amount").alias("revenue"),
        )
    )
    return_stats_df = (
        state.current(RETURNS)
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_returns"), F.sum("refund_amount").alias("refunds"))
    )
    customers_df = state.current(CUSTOMERS).select("customer_id", "join_date")
    zero_filled = {
        name: F.zeroifnull(name)
        for name in ("n_orders", "n_products", "revenue", "n_returns", "refunds")
    }
    return (
        customers_df.join(order_stats_df, "customer_id", "left")
        .join(return_stats_df, "customer_id", "left")
        .withColumns(zero_filled)
    )


def cohort_retention(state: ShopState) -> DataFrame:
    """Return the share of each monthly sign-up cohort that ordered in the sign-up month and in each later month."""
    customer_cohorts_df = (
        state.current(CUSTOMERS)
        .filter("join_date IS NOT NULL")
        .select("customer_id", month_of("join_date").alias("cohort_month"))
    )
    cohort_sizes_df = customer_cohorts_df.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months_df = (
        state.current(ORDERS)
        .select("customer_id", _month_number("order_date").alias("month"))
        .distinct()
    )
    active_counts_df = (
        active_months_df.join(customer_cohorts_df, "customer_id")
        .withColumn("months_since", F.col("month") - _month_number("cohort_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("n_active"))
    )
    return active_counts_df.join(cohort_sizes_df, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
    )


def _month_number(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)
