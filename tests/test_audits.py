"""Tests for audits, using deliberately corrupted data because valid loads never trigger them."""

import pytest
from pyspark.sql import functions as F

from tests.support import extracts, collect_sorted_tuples
from vaultloom.operators import audits
from vaultloom.operators.joins import union_all
from vaultloom.operators.vault import build_vault_rows
from vaultloom.shop import HUB_ORDER, LINK_ORDER, ORDERS, SAT_ORDER


def test_counts_satellite_violations_per_rule(spark):
    raw_df = extracts(
        spark,
        ORDERS,
        *[
            (1, order_id)
            for order_id in ("sound", "doubled", "edited", "resent", "orphan")
        ]
    )
    valid_df = build_vault_rows(raw_df, SAT_ORDER)
    corrupted_df = union_all(
        [
            valid_df.withColumn("quantity", F.when(F.col("order_id") == "edited", 9)),
            valid_df.filter("order_id = 'doubled'"),
            valid_df.filter("order_id = 'resent'").withColumn(
                "load_ts", F.expr("load_ts + INTERVAL 7 DAYS")
            ),
        ]
    )
    vault = {
        SAT_ORDER: corrupted_df,
        HUB_ORDER: build_vault_rows(raw_df.filter("order_id != 'orphan'"), HUB_ORDER),
    }
    assert collect_sorted_tuples(
        audits.count_rule_violations(vault, SAT_ORDER, [HUB_ORDER])
    ) == [
        ("hashes_match", 7, 1),
        ("in_hub_order", 7, 1),
        ("real_change", 7, 2),
        ("unique_key", 7, 1),
    ]


def test_detects_duplicate_hub_key_across_loads(spark):
    hub_df = union_all(
        build_vault_rows(extracts(spark, ORDERS, (week, "O1")), HUB_ORDER)
        for week in (1, 2)
    )
    report_df = audits.count_rule_violations(
        {HUB_ORDER: hub_df}, HUB_ORDER, [HUB_ORDER]
    )
    assert collect_sorted_tuples(report_df) == [
        ("hashes_match", 2, 0),
        ("unique_key", 2, 1),
    ]


def test_strict_grain_check_allows_exact_duplicates_and_raises_on_conflicts(spark):
    two_units, three_units = (
        (1, "O1", None, "P1", None, quantity) for quantity in (2, 3)
    )
    duplicates_df = audits.find_duplicate_grains(
        extracts(spark, ORDERS, two_units, two_units), LINK_ORDER, strict=True
    )
    assert collect_sorted_tuples(duplicates_df, "n_rows", "conflicting") == [(2, False)]
    with pytest.raises(audits.AuditError, match="contradicts itself"):
        audits.find_duplicate_grains(
            extracts(spark, ORDERS, two_units, three_units), LINK_ORDER, strict=True
        )
