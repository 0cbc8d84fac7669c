"""Compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_named_sql
from vaultloom.queries.reports import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)


@pytest.fixture(params=["medium_folder", "odd_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_within_tolerance_for_months_and_rollup(spark, folder):
    exact = {
        (row["category"], row["order_month"]): row
        for row in run_named_sql(folder, "exact_distinct_buyers").to_pylist()
    }
    estimated = {
        (row["category"], row["order_month"]): row
        for row in approx_distinct_buyers(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, expected in exact.items():
        assert estimated[group_key]["n_orders"] == expected["n_orders"]
        assert estimated[group_key]["approx_buyers"] == pytest.approx(
            expected["n_buyers"], rel=0.03, abs=1
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    amounts = {
        row["category"]: row["amounts"]
        for row in run_named_sql(folder, "sorted_order_values").to_pylist()
    }
    estimated = {
        row["category"]: row
        for row in approx_order_value_quantiles(spark, folder).collect()
    }
    assert estimated.keys() == amounts.keys()
    for category, values in amounts.items():
        n = len(values)
        tolerance = 0.002 * len(values) + 1
        assert estimated[category]["n_orders"] == n
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            value = estimated[category][name]
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
