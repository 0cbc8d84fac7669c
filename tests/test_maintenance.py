"""Tests for table layout, retention, rollback and reconciliation."""

import pandas as pd
import pytest

from tests.support import collect_sorted_tuples
from vaultloom.operators.audits import AuditError
from vaultloom.operators.layout import with_z_value
from vaultloom.shop import (
    DIM_PRODUCT,
    LINK_ORDER,
    ORDERS,
    PRODUCTS,
    SAT_ORDER,
    SAT_PRODUCT,
)


def mean_scan_fraction(df: pd.DataFrame, column: str) -> float:
    """Return the fraction of rows a point lookup scans with min/max file skipping, averaged over distinct values."""
    distinct_values = df[column].dropna().drop_duplicates()
    n_scanned = 0
    for _, file_df in df.groupby("data_file"):
        file_values = file_df[column].dropna()
        n_scanned += (
            len(file_df)
            * distinct_values.between(file_values.min(), file_values.max()).sum()
            if len(file_values)
            else 0
        )
    return n_scanned / len(distinct_values) / len(df)


def test_z_value_interleaves_rank_bits(spark):
    grid_df = spark.range(16).selectExpr("id DIV 4 AS x", "chr(65 + id % 4) AS y")
    z_values = {
        (x, y): z
        for x, y, z in with_z_value(grid_df, ["x", "y"], n_rows=16, bits=2).collect()
    }
    assert [[z_values[x, y] for y in "ABCD"] for x in range(4)] == [
        [0, 1, 4, 5],
        [2, 3, 6, 7],
        [8, 9, 12, 13],
        [10, 11, 14, 15],
    ]
