"""Tests for the ML models, with helpers for comparing them to simple baselines on held-out orders."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tests.support import settings
from vaultloom.analytics.segments import assign_segments


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == cluster] - points[labels == cluster].mean(0)) ** 2).sum()
        for cluster in set(labels)
    )


def products_by_customer(df: pd.DataFrame) -> dict[str, set[str]]:
    return df.groupby("customer_id").product_id.agg(set).to_dict()


@pytest.mark.parametrize("n_kinds", [1, 3, 5])
def test_assigns_one_segment_per_distinct_customer_profile_up_to_k(spark, n_kinds):
    features_df = spark.range(3000).selectExpr(
        "7 AS recency_days", f"least(id + 1, {n_kinds}) AS n_orders", "10D AS revenue"
    )
    assert (
        assign_segments(features_df, 5).select("segment").distinct().count() == n_kinds
    )
