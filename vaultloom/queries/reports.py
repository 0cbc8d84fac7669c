"""Queries for exact and approximate business reports."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.analytics import customers, returns, revenue, sketches
from vaultloom.analytics.state import ShopState
from vaultloom.queries.deliveries import YEAR, store
from vaultloom.shop import AUDIT_DATE, ORDERS
from vaultloom.sources.extracts import read_extracts
from vaultloom.sources.scratch import materialize


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by category and month, including all subtotals."""
    return materialize(revenue.rollup(ShopState.of_extracts(spark, folder)))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly revenue as of the audit date with revenue restated for late orders, amendments and repricing."""
    return revenue.restatement(ShopState.of_extracts(spark, folder), AUDIT_DATE)


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled daily revenue per category with trailing 28-day and year-to-date totals."""
    return revenue.rolling(ShopState.of_extracts(spark, folder), YEAR)


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    return revenue.top_products(ShopState.of_extracts(spark, folder), n_places=5)


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order return rate and refunded amount for each product."""
    return returns.return_rates(ShopState.of_extracts(spark, folder))


def refund_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize returns, refunds and time to return by return reason."""
    return returns.summarize_return_reasons(ShopState.of_extracts(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, revenue, returns and refunds into one row per customer."""
    return customers.lifetime_value(ShopState.of_extracts(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that orders in each subsequent month."""
    return customers.cohort_retention(ShopState.of_extracts(spark, folder))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and overall, from stored monthly sketches."""
    monthly_sketches_df = store(
        sketches.buyer_sketches(ShopState.of_extracts(spark, folder)), "buyer_sketches"
    )
    return sketches.estimate_distinct_buyers(monthly_sketches_df)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per category."""
    return sketches.order_value_quantiles(
        ShopState.of_extracts(spark, folder), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and product keys that appear in at least 1% of order rows and therefore skew links and facts."""
    return sketches.frequent_values(
        read_extracts(spark, folder, ORDERS),
        ["customer_id", "product_id"],
        min_percent=1,
    )
