"""Tests for incremental loads of dimension, fact and point-in-time tables."""

from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_data_files,
    extracts,
    run_named_sql,
    collect_sorted_tuples,
    weekly_load_ts,
)
from vaultloom import Fact, Model, PointInTime, Satellite, Warehouse, shop
from vaultloom.operators import star
from vaultloom.operators.audits import AuditError
from vaultloom.plans.ingest import append
from vaultloom.plans.star import load_star, merge_star_table
from vaultloom.plans.time_travel import read_as_of
from vaultloom.plans.vault import merge_into_vault
from vaultloom.queries.star import fact_record_hashes
from vaultloom.shop import CUSTOMERS, DIM_PRODUCT, FACT_ORDERS, ORDERS, PRODUCTS
from vaultloom.sources.table import Table

HISTORY_COLUMNS = ("active_since", "product_name", "current_ver", "expiry_date")


@pytest.fixture
def load(spark):
    """Return a helper that loads source rows directly into the vault and star schema, bypassing raw ingestion."""

    def load_rows(warehouse, rows_by_source):
        merge_into_vault(
            warehouse,
            {
                source: extracts(spark, source, *rows)
                for source, rows in rows_by_source.items()
            },
        )
        load_star(warehouse)

    return load_rows


def test_scd2_expires_old_row_and_inserts_new_row_in_one_run(
    new_warehouse, load, at_any_size
):
    warehouse = new_warehouse(DIM_PRODUCT)
    load(warehouse, {PRODUCTS: [(1, "P1", "Mug")]})
    initial_rows = collect_sorted_tuples(warehouse.read(DIM_PRODUCT))
    load(warehouse, {PRODUCTS: [(2, "P1", "Cup"), (3, "P1", "Mug")]})
    assert collect_sorted_tuples(warehouse.read(DIM_PRODUCT), *HISTORY_COLUMNS) == [
        (weekly_load_ts(1), "Mug", 0, weekly_load_ts(2).date()),
        (weekly_load_ts(2), "Cup", 0, weekly_load_ts(3).date()),
        (weekly_load_ts(3), "Mug", 1, star.OPEN_END_DATE),
    ]
    assert (
        collect_sorted_tuples(read_as_of(warehouse, DIM_PRODUCT, weekly_load_ts(1)))
        == initial_rows
    )


def test_fact_is_deferred_until_customer_arrives_and_ignores_untracked_columns(
    new_warehouse, load
):
    warehouse = new_warehouse(replace(FACT_ORDERS, record_hash=FACT_ORDERS.attributes))
    load(
        warehouse,
        {
            CUSTOMERS: [],
            ORDERS: [(1, "O1", "C1", "P1")],
            PRODUCTS: [(1, "P1", "Mug", "Tea", 1.0)],
        },
    )
    assert warehouse.read(FACT_ORDERS).isEmpty()
    load(warehouse, {CUSTOMERS: [(2, "C1")]})
    load(
        warehouse,
        {
            PRODUCTS: [
                (3, "P1", "Renamed", "Tea", 1.0),
                (4, "P1", "Renamed", "Tea", 2.0),
            ]
        },
    )
    fact_df = warehouse.read(FACT_ORDERS)
    assert collect_sorted_tuples(fact_df, "active_since", "active_until", "price") == [
        (weekly_load_ts(2), weekly_load_ts(4), 1.0),
        (weekly_load_ts(4), None, 2.0),
    ]
    assert fact_df.select("record_hk").distinct().count() == 2


def test_rejects_link_row_with_null_key_even_if_unused_by_satellites(
    new_warehouse, load
):
    hash_columns = (*shop.LINK_ORDER.key, "quantity")
    fact = Fact(
        "fact_quantities",
        shop.LINK_ORDER,
        {shop.SAT_ORDER: ("quantity",)},
        record_hash=hash_columns,
    )
    warehouse = new_warehouse(fact)
    load(
        warehouse,
        {ORDERS: [(1, "O1", "C1", "P1", None, 2), (1, "O2", "C1", None, None, 2)]},
    )
    assert collect_sorted_tuples(warehouse.read(fact), "order_id", "record_hk") == [
        ("O1", sha256(b"C1||O1||P1||2").hexdigest())
    ]
    assert collect_sorted_tuples(
        star.rejected_links(warehouse.read_inputs(fact), fact), "order_id"
    ) == [("O2",)]


def test_merge_star_table_is_idempotent(new_warehouse, load):
    warehouse = new_warehouse(DIM_PRODUCT, FACT_ORDERS, shop.CURRENT_ORDER_FACTS)
    product_rows = [(1, "P1", "Mug", None, float("nan")), (2, "P1", "Mug", None, 2.0)]
    load(
        warehouse,
        {
            CUSTOMERS: [(1, "C1")],
            ORDERS: [(1, "O1", "C1", "P1")],
            PRODUCTS: product_rows,
        },
    )
    files = list_data_files(warehouse.root)
    for table in (DIM_PRODUCT, FACT_ORDERS, shop.CURRENT_ORDER_FACTS):
        merge_star_table(warehouse.table(table), table, warehouse.read_inputs(table))
    assert list_data_files(warehouse.root) == files


@pytest.mark.parametrize(
    "fact", [FACT_ORDERS, shop.CURRENT_ORDER_FACTS], ids=lambda fact: fact.name
)
def test_fact_grain_violation_fails_before_write(
    spark, new_warehouse, fact, monkeypatch
):
    warehouse = new_warehouse(fact)
    rows = {CUSTOMERS: (1, "C1"), PRODUCTS: (1, "P1"), ORDERS: (1, "O1", "C1", "P1")}
    merge_into_vault(
        warehouse,
        {source: extracts(spark, source, row) for source, row in rows.items()},
    )
    vault = warehouse.read_inputs(fact)
    vault[fact.link] = vault[fact.link].union(vault[fact.link])
    for _ in ("create", "update"):
        with monkeypatch.context() as patch, pytest.raises(
            AuditError, match="two current rows"
        ):
            patch.setattr(
                Table, "write", lambda *args: pytest.fail("a write was started")
            )
            merge_star_table(warehouse.table(fact), fact, vault)
        load_star(warehouse)


def test_keyed_fact_references_unknown_member_until_customer_arrives(
    new_warehouse, load, at_any_size
):
    fact = shop.KEYED_ORDER_FACTS
    warehouse = new_warehouse(fact)

    def collect_customer_versions() -> list[tuple]:
        dimension_df = warehouse.read(fact.dimensions[0]).selectExpr(
            "surrogate_key AS customer_key", "active_since"
        )
        return collect_sorted_tuples(
            warehouse.read(fact).join(dimension_df, "customer_key"),
            "order_id",
            "active_since",
        )

    load(
        warehouse,
        {CUSTOMERS: [], PRODUCTS: [], ORDERS: [(1, "O1", "C1"), (1, "O2", None)]},
    )
    assert collect_customer_versions() == [("O1", None), ("O2", None)]
    assert set(
        collect_sorted_tuples(warehouse.read(fact), "customer_key", "product_key")
    ) == {(-1, -1)}
    load(
        warehouse,
        {CUSTOMERS: [(2, "C1"), (3, "C1", None, "")], ORDERS: [(4, "O3", "C1")]},
    )
    assert collect_customer_versions() == [
        ("O1", weekly_load_ts(2)),
        ("O2", None),
        ("O3", weekly_load_ts(3)),
    ]


@pytest.mark.parametrize("folder_name", ["small_folder", "empty_folder"])
def test_record_hashes_match_plaintext_sha256_and_are_unique(
    spark, request, folder_name
):
    folder = request.getfixturevalue(folder_name)
    actual = fact_record_hashes(spark, folder).toArrow()
    expected = run_named_sql(folder, "fact_records")
    assert_same_rows(actual, expected.drop_columns("plain_record"))
    actual_hashes = set(actual["record_hk"].to_pylist())
    expected_hashes = {
        sha256(text.encode()).hexdigest()
        for text in expected["plain_record"].drop_null().to_pylist()
    }
    assert (
        len(actual_hashes) == len(actual)
        and expected_hashes <= actual_hashes
        and len(expected_hashes) >= len(actual) / 2
    )


def test_surrogate_keys_stay_unique_and_stable_when_hashes_collide(
    new_warehouse, load, monkeypatch
):
    monkeypatch.setattr(
        star, "surrogate_key", lambda *columns: F.pmod(F.xxhash64(*columns), 400)
    )
    warehouse = new_warehouse(DIM_PRODUCT)
    keys_per_load = []
    for load_number in (1, 2):
        load(
            warehouse,
            {
                PRODUCTS: [
                    (load_number, f"P{n}", f"name {load_number}") for n in range(40)
                ]
            },
        )
        keys_per_load.append(
            set(
                collect_sorted_tuples(
                    warehouse.read(DIM_PRODUCT),
                    "surrogate_key",
                    "product_id",
                    "active_since",
                )
            )
        )
    initial_hashes_df = warehouse.read(DIM_PRODUCT).select(
        star.surrogate_key("product_id", "active_since")
    )
    assert initial_hashes_df.distinct().count() < 80
    assert len({row[0] for row in keys_per_load[1]}) == len(keys_per_load[1]) == 80
    assert keys_per_load[0] < keys_per_load[1]


def test_pit_table_joins_multiple_satellites(new_warehouse, load):
    satellites = (
        Satellite("sat_name", PRODUCTS, ("product_name",)),
        Satellite("sat_price", PRODUCTS, ("price",)),
    )
    table = PointInTime(
        "pit_product",
        shop.HUB_PRODUCT,
        satellites,
        (weekly_load_ts(1), weekly_load_ts(2), weekly_load_ts(2), weekly_load_ts(9)),
    )
    warehouse = new_warehouse(table)
    load(
        warehouse,
        {PRODUCTS: [(2, "P1", "Mug", None, 1.0), (3, "P1", "Mug", None, 2.0)]},
    )
    assert collect_sorted_tuples(
        warehouse.read(table), "ref_ts", "sat_name_ts", "sat_price_ts", "price"
    ) == [
        (weekly_load_ts(1), None, None, None),
        (weekly_load_ts(2), weekly_load_ts(2), weekly_load_ts(2), 1.0),
        (weekly_load_ts(9), weekly_load_ts(2), weekly_load_ts(3), 2.0),
    ]


def test_pit_table_is_rebuilt_only_when_snapshot_timestamps_change(
    spark, new_warehouse, load
):
    table = PointInTime(
        "pit_product", shop.HUB_PRODUCT, (shop.SAT_PRODUCT,), (weekly_load_ts(1),)
    )
    warehouse = new_warehouse(table)
    load(warehouse, {PRODUCTS: [(1, "P1", "Mug"), (2, "P1", "Cup")]})
    load_star(warehouse)
    assert warehouse.table(table).contents.number == 0
    load_star(
        Warehouse(
            spark, warehouse.root, Model(replace(table, instants=(weekly_load_ts(2),)))
        )
    )
    assert collect_sorted_tuples(warehouse.read(table), "ref_ts", "product_name") == [
        (weekly_load_ts(2), "Cup")
    ]
