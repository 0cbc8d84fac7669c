"""Reports on returns and refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.analytics.state import ShopState
from vaultloom.functions.measures import total
from vaultloom.functions.text import normalize_text
from vaultloom.operators.joins import skew_aware_join
from vaultloom.shop import ORDERS, PRODUCTS, RETURNS

# Refunds may exceed an order's value by this much to allow for rounding to cents.
REFUND_TOLERANCE = 0.005


def return_rates(state: ShopState) -> DataFrame:
    """Compute order, returned-order and return counts, the return rate and total refunds per product."""
    orders = state.current(ORDERS).join(_returns_by_order(state), "order_id", "left")
    product_metrics = orders.groupBy("product_id").agg(
        F.count("*").alias("n_orders"),
        F.count("n_returns").alias("n_returned"),
        F.sum("n_returns").alias("n_returns"),
        (F.count("n_returns") / F.count("*")).alias("return_rate"),
        F.sum("refunds").alias("refunds"),
    )
    products = (
        state.current(PRODUCTS)
        .select("product_id", "category")
        .join(product_metrics, "product_id", "left")
    )
    zero_filled_cols = {
        name: F.zeroifnull(name)
        for name in ("n_orders", "n_returned", "n_returns", "refunds")
    }
    return products.withColumns(zero_filled_cols)


def summarize_return_reasons(state: ShopState) -> DataFrame:
    """Aggregate return counts, refunds and median days to return by normalized reason.

    The exact median is cheap here: Spark keeps a count per distinct value, and the day counts have low cardinality.
    """
    orders = state.current(ORDERS).select("order_id", "order_date")
    returns = skew_aware_join(
        state.current(RETURNS),
        orders,
        ORDERS.key,
        "left",
        profile=state.history(RETURNS),
    )
    return returns.groupBy(normalize_text("reason").alias("reason_key")).agg(
        F.count("*").alias("n_returns"),
        F.count_if(F.col("refund_amount").isNull()).alias("n_pending"),
        total("refund_amount").alias("refunds"),
        F.median(F.datediff("return_date", "order_date")).alias("median_days"),
    )


def find_inconsistent_returns(state: ShopState) -> DataFrame:
    """Validate returns against their orders, emitting one row per failed check. Nulls do not count as mismatches."""
    orders = state.current(ORDERS).selectExpr(
        "order_id",
        "customer_id AS buyer",
        "product_id AS bought",
        "order_date",
        "quantity",
        "true AS is_known",
    )
    max_prices = (
        state.history(PRODUCTS)
        .groupBy(F.col("product_id").alias("bought"))
        .agg(F.max("price").alias("top_price"))
    )
    returned_orders = skew_aware_join(
        orders.join(_returns_by_order(state), "order_id"),
        max_prices,
        ["bought"],
        "left",
        profile=state.history(ORDERS).selectExpr("product_id AS bought"),
    )
    checks = {
        "unknown_order": "is_known IS NULL",
        "other_customer": "customer_id != buyer",
        "other_product": "product_id != bought",
        "before_order": "return_date < order_date",
        "over_refunded": f"refunds > quantity * top_price + {REFUND_TOLERANCE}D",
    }
    failed_checks = F.array_compact(
        F.array(
            *[F.when(F.expr(condition), name) for name, condition in checks.items()]
        )
    )
    returns = skew_aware_join(
        state.current(RETURNS),
        returned_orders,
        ORDERS.key,
        "left",
        profile=state.history(RETURNS),
    )
    return returns.select(
        "return_id", F.explode(failed_checks).alias("problem"), "order_id"
    )


def _returns_by_order(state: ShopState) -> DataFrame:
    returns = state.current(RETURNS).filter("order_id IS NOT NULL")
    return returns.groupBy("order_id").agg(
        F.count("*").alias("n_returns"), F.sum("refund_amount").alias("refunds")
    )
