"""Predict the probability that an order is returned.

Product and customer IDs have too high a cardinality for one-hot encoding, so they are target-encoded using lookup
tables of actual returns and the returns expected from category rates. A logistic regression combines these
encodings with the category return rate, price and quantity.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.analytics.state import ShopState
from vaultloom.functions.measures import damped
from vaultloom.operators.joins import flag_existing_keys, skew_aware_join
from vaultloom.session import map_concurrently
from vaultloom.shop import ORDERS, RETURNS
from vaultloom.sources.scratch import stashed

ENTITY_KEYS = ("product_id", "customer_id")
# Smoothing pseudo-counts. PRIOR_ORDERS shrinks a category's return rate towards the overall rate.
# PRIOR_RETURNS shrinks a product's or customer's actual-to-expected return ratio towards 1.
PRIOR_ORDERS = 20
PRIOR_RETURNS = 4


@dataclass(frozen=True)
class RiskModel:
    """Return-risk model stored in `folder`: `categories`, `product_id` and `customer_id` tables plus `regression`."""

    spark: SparkSession
    folder: str

    def train(self, state: ShopState, cutoff_date: date) -> None:
        """Train on orders dated before `cutoff_date` and save the model."""
        orders_df = state.current(ORDERS).filter(F.col("order_date") < cutoff_date)
        # Label orders while they are still partitioned by order ID, which can be dropped afterwards.
        flagged_df = flag_existing_keys(
            orders_df,
            state.current(RETURNS),
            ORDERS.key,
            "label",
            profile=state.history(ORDERS),
        )
        labelled_df = _with_category_key(state.priced(flagged_df)).drop(*ORDERS.key)
        with stashed(
            labelled_df.withColumn("label", F.col("label").cast("double"))
        ) as training_df:
            _category_rates(training_df).write.parquet(f"{self.folder}/categories")
            with_rate_df = self._with_rate(training_df)

            def save_entity_stats(entity_key: str) -> None:
                stats_df = with_rate_df.groupBy(entity_key).agg(
                    F.sum("label").alias(f"{entity_key}_returned"),
                    F.sum("rate").alias(f"{entity_key}_expected"),
                )
                stats_df.write.parquet(f"{self.folder}/{entity_key}")

            map_concurrently(self.spark, save_entity_stats, ENTITY_KEYS)
            # Add one all-zero example per class so the fit is well defined on empty or single-class training data.
            zero_vector = array_to_vector(
                F.lit([0.0] * len(_build_features(leave_own_out=False)))
            )
            prior_df = self.spark.range(2, numPartitions=1).select(
                zero_vector, F.col("id").cast("double")
            )
            # Materialize the features: the estimator makes multiple passes and would otherwise recompute the joins.
            with stashed(
                self._with_features(training_df, leave_own_out=True).select(
                    "features", "label"
                )
            ) as features_df:
                regression = LogisticRegression(regParam=1e-4, tol=1e-5).fit(
                    features_df.union(prior_df)
                )
                regression.save(f"{self.folder}/regression")

    def score(self, orders_df: DataFrame) -> DataFrame:
        """Score rows from `build_risk_dataset` with the saved model, adding the return probability as `risk`."""
        regression = LogisticRegressionModel.load(f"{self.folder}/regression")
        scored_df = regression.transform(
            self._with_features(orders_df, leave_own_out=False)
        )
        return scored_df.select(
            *orders_df.columns, vector_to_array(F.col("probability"))[1].alias("risk")
        )

    def _with_rate(self, orders_df: DataFrame) -> DataFrame:
        rates_df = self.spark.read.parquet(f"{self.folder}/categories")
        overall_rate = rates_df.select(F.max("overall_rate")).scalar()
        with_rate_df = skew_aware_join(
            orders_df, rates_df.select("category_key", "rate"), ["category_key"], "left"
        )
        return with_rate_df.withColumn(
            "rate", F.coalesce("rate", overall_rate, F.lit(0.5))
        )

    def _with_features(self, orders_df: DataFrame, leave_own_out: bool) -> DataFrame:
        df = self._with_rate(orders_df)
        for entity_key in ENTITY_KEYS:
            df = skew_aware_join(
                df,
                self.spark.read.parquet(f"{self.folder}/{entity_key}"),
                [entity_key],
                "left",
                profile=orders_df,
            )
        return df.withColumn(
            "features", array_to_vector(F.array(*_build_features(leave_own_out)))
        )


def build_risk_dataset(state: ShopState) -> DataFrame:
    """Return all orders with the model's input columns. `category_key` treats null as a separate category."""
    return _with_category_key(state.sales("customer_id", "order_date"))


def _with_category_key(sales_df: DataFrame) -> DataFrame:
    return sales_df.withColumn("category_key", F.to_json(F.struct("category"))).drop(
        "category", "amount"
    )


def _category_rates(training_df: DataFrame) -> DataFrame:
    overall_rate = training_df.select(
        (F.sum("label") + 1) / (F.count("*") + 2)
    ).scalar()
    counts_df = training_df.groupBy("category_key").agg(
        F.sum("label").alias("returned"), F.count("*").alias("n_orders")
    )
    smoothed_rate = (F.col("returned") + PRIOR_ORDERS * F.col("overall_rate")) / (
        F.col("n_orders") + PRIOR_ORDERS
    )
    return counts_df.withColumn("overall_rate", overall_rate).select(
        "category_key", "overall_rate", smoothed_rate.alias("rate")
    )


def _build_features(leave_own_out: bool) -> list[Column]:
    """Build the feature columns. Training uses leave-one-out product and customer encodings to avoid target leakage."""
    rate = F.col("rate")

    def compute_log_return_ratio(entity_key: str) -> Column:
        returned = F.col(f"{entity_key}_returned")
        expected = F.col(f"{entity_key}_expected")
        if leave_own_out:
            returned = returned - F.col("label")
            expected = expected - rate
        return F.zeroifnull(
            F.log((returned + PRIOR_RETURNS) / (expected + PRIOR_RETURNS))
        )

    return [
        F.log(rate / (1 - rate)),
        *map(compute_log_return_ratio, ENTITY_KEYS),
        damped("price"),
        damped("quantity"),
    ]
