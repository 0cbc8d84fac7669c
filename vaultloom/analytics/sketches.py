"""Approximate metrics from sketches whose size is independent of the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.analytics.state import ShopState
from vaultloom.functions.hashing import all_not_null
from vaultloom.functions.measures import is_finite, month_of

# 2 ** 14 HyperLogLog registers have a standard error of 0.8%; quantile ranks are off by at most 1 in 10,000.
LOG2_REGISTERS = 14
QUANTILE_ACCURACY = 10_000


def buyer_sketches(state: ShopState) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per category and month."""
    sales = state.sales("customer_id", "order_date", known_products_only=True)
    # Hash the ID first: the sketch skips empty strings, which are valid IDs.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), LOG2_REGISTERS)
    return (
        sales.filter(all_not_null(["customer_id", "order_date"]))
        .groupBy("category", month_of("order_date").alias("order_month"))
        .agg(F.count("*").alias("n_orders"), buyer_sketch.alias("buyers"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, and per category across all months (null `order_month`)."""
    grouped = sketches.groupingSets(
        [["category", "order_month"], ["category"]], "category", "order_month"
    )
    return grouped.agg(
        F.sum("n_orders").alias("n_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )


def order_value_quantiles(
    state: ShopState, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count and approximate quantiles of finite order amounts per category, one column per quantile."""
    percentiles = F.percentile_approx(
        "amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        state.sales(known_products_only=True)
        .filter(is_finite("amount"))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_orders"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: float
) -> DataFrame:
    """Find each column's heavy hitters: non-null values that occur in at least `min_percent` percent of rows.

    Map-side partial aggregation reduces a frequent value to one row per task. This costs little
    more than a sketch and gives exact counts.
    """
    strings_df = df.select(*[F.col(name).cast("string") for name in columns])
    return (
        strings_df.unpivot([], None, "column_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", df.select(F.count("*")).scalar())
        .filter(F.col("approx_rows") * 100 >= F.col("total_rows") * min_percent)
    )
