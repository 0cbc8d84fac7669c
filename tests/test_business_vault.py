"""Tests for business vault tables, using hand-written cases."""

from tests.support import extracts, collect_sorted_tuples, weekly_load_ts
from vaultloom.analytics.lifecycle import order_lifecycle
from vaultloom.operators.business_vault import (
    build_bitemporal_history,
    find_spelling_variants,
)
from vaultloom.operators.vault import build_vault_rows
from vaultloom.shop import HUB_ORDER, ORDERS, RETURNS, SAT_ORDER, SAT_RETURN


def test_order_stage_reflects_latest_satellite_versions(spark):
    quantities_by_order = {
        "cancelled": [1, 0],
        "reinstated": [1, 0, 2],
        "refunded": [1],
        "unpaid": [1],
        "mistaken": [1],
        "meant": [1],
    }
    orders = [
        (week, order_id, None, None, None, quantity)
        for order_id, quantities in quantities_by_order.items()
        for week, quantity in enumerate(quantities, 1)
    ]
    refunds = [
        (2, "R1", "refunded", 5.0),
        (2, "R2", "unpaid", 0.0),
        (2, "R3", "mistaken", 5.0),
        (3, "R3", "meant", None),
    ]
    returns = [(*row[:3], None, None, None, row[3]) for row in refunds]
    lifecycle_df = order_lifecycle(
        build_vault_rows(extracts(spark, ORDERS, *orders), SAT_ORDER),
        build_vault_rows(extracts(spark, RETURNS, *returns), SAT_RETURN),
    )
    assert collect_sorted_tuples(
        lifecycle_df, "order_id", "stage", "cancelled_at", "refunded_at"
    ) == [
        ("cancelled", "cancelled", weekly_load_ts(2), None),
        ("meant", "returned", None, None),
        ("mistaken", "placed", None, weekly_load_ts(2)),
        ("refunded", "refunded", None, weekly_load_ts(2)),
        ("reinstated", "placed", weekly_load_ts(2), None),
        ("unpaid", "returned", None, None),
    ]


def test_blank_keys_are_grouped_as_spelling_variants(spark):
    raw_df = extracts(
        spark, ORDERS, (1, " "), (2, ""), (1, "O1"), (2, "o1 "), (1, "O2")
    )
    variants_df = find_spelling_variants(
        {HUB_ORDER: build_vault_rows(raw_df, HUB_ORDER)}, HUB_ORDER
    )
    assert collect_sorted_tuples(variants_df, "business_key", "master_key") == [
        ("", " "),
        (" ", " "),
        ("O1", "O1"),
        ("o1 ", "O1"),
    ]


def test_late_arriving_row_closes_known_period_and_turns_resent_row_into_new_version(
    spark,
):
    arrivals = [(1, 1, "Mug"), (3, 3, "Mug"), (2, 5, "Cup"), (2, 6, "Cup")]
    rows = [
        (row_id, "P1", weekly_load_ts(load_week), weekly_load_ts(arrival_week), name)
        for row_id, (load_week, arrival_week, name) in enumerate(arrivals)
    ]
    raw_df = spark.createDataFrame(
        rows,
        "row_id long, id string, load_ts timestamp_ntz, arrived_at timestamp_ntz, name string",
    )
    history_df = build_bitemporal_history(raw_df, ["id"], ["name"])
    assert collect_sorted_tuples(
        history_df, "valid_from", "known_from", "valid_to", "known_to", "name"
    ) == [
        (weekly_load_ts(1), weekly_load_ts(1), None, weekly_load_ts(5), "Mug"),
        (weekly_load_ts(1), weekly_load_ts(5), weekly_load_ts(2), None, "Mug"),
        (weekly_load_ts(2), weekly_load_ts(5), weekly_load_ts(3), None, "Cup"),
        (weekly_load_ts(3), weekly_load_ts(5), None, None, "Mug"),
    ]
