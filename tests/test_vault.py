"""Tests for incremental loads of hubs, links and satellites."""

from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_tables,
    list_data_files,
    extracts,
    collect_sorted_tuples,
    weekly_load_ts,
)
from vaultloom import Entity, Field, Hub, Model, Satellite, Source, Warehouse, shop
from vaultloom.plans.ingest import append, ingest, overwrite
from vaultloom.plans.time_travel import read_version, read_version_history
from vaultloom.plans.vault import (
    LoadStoppedError,
    load_vault,
    merge_into_vault,
    merge_shared_hub,
)
from vaultloom.shop import (
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER,
    ORDERS,
    PRODUCTS,
    SAT_ORDER,
    SAT_PRODUCT,
)


@pytest.fixture
def products(spark):
    return lambda *rows, first_row_id=0: {
        PRODUCTS: extracts(spark, PRODUCTS, *rows, first_row_id=first_row_id)
    }


def names(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_tuples(warehouse.read(SAT_PRODUCT), "load_ts", "product_name")


def test_satellite_versions_reverted_values_and_skips_unchanged_rows(
    new_warehouse, products, at_any_size
):
    warehouse = new_warehouse(SAT_PRODUCT)
    merge_into_vault(warehouse, products((1, "P1", "Mug")))
    merge_into_vault(
        warehouse,
        products((2, "P1", "Mug"), (3, "P1", "Typo"), (3, "P1", None), (4, "P1", None)),
    )
    merge_into_vault(warehouse, products((5, "P1", None), (6, "P1", "Mug")))
    assert names(warehouse) == [
        (weekly_load_ts(1), "Mug"),
        (weekly_load_ts(3), None),
        (weekly_load_ts(6), "Mug"),
    ]


def test_merge_into_vault_is_idempotent(spark, new_warehouse, at_any_size):
    warehouse = new_warehouse(HUB_ORDER, LINK_ORDER, SAT_ORDER)
    rows = [
        (1, "O1", "C1", None),
        (2, "O1", None, "C1"),
        (3, "O1", "C1", None),
        (4, "O1", "C1", None),
        (4, None),
    ]
    merge_into_vault(warehouse, {ORDERS: extracts(spark, ORDERS, *rows)})
    files = list_data_files(warehouse.root)
    merge_into_vault(warehouse, {ORDERS: extracts(spark, ORDERS, *rows)})
    assert list_data_files(warehouse.root) == files
    assert [
        warehouse.read(table).count() for table in (HUB_ORDER, LINK_ORDER, SAT_ORDER)
    ] == [1, 2, 3]


@pytest.mark.parametrize(
    "late_row", [(1, "P1", "Mug"), (2, "P1", "Cup"), (3, "P1", "Cup")]
)
def test_conflicting_late_row_raises_without_raw_history(
    new_warehouse, products, late_row
):
    warehouse = new_warehouse(SAT_PRODUCT)
    merge_into_vault(
        warehouse, products((2, "P1", "Mug"), (4, "P1", "Mug"), (4, "P2", "Pot"))
    )
    with pytest.raises(PySparkException, match="contradicts sat_product"):
        merge_into_vault(warehouse, products(late_row, first_row_id=10))
    assert names(warehouse) == [(weekly_load_ts(2), "Mug"), (weekly_load_ts(4), "Pot")]


def test_late_row_restores_deduplicated_row_as_version(
    new_warehouse, products, at_any_size
):
    warehouse = new_warehouse(HUB_PRODUCT, SAT_PRODUCT)
    for batch in (
        products((2, "P1", "Mug"), (4, "P1", "Mug")),
        products((1, "P1", "Mug"), (3, "P1", "Cup")),
    ):
        ingest(warehouse, batch, append)
        load_vault(warehouse)
    assert names(warehouse) == [
        (weekly_load_ts(1), "Mug"),
        (weekly_load_ts(3), "Cup"),
        (weekly_load_ts(4), "Mug"),
    ]
    assert collect_sorted_tuples(warehouse.read(HUB_PRODUCT), "load_ts") == [
        (weekly_load_ts(1),)
    ]


def test_vault_retains_history_after_raw_table_overwrite(new_warehouse, products):
    warehouse = new_warehouse(HUB_PRODUCT, SAT_PRODUCT)
    for row in [(1, "P1", "Mug"), (2, "P2", "Cup"), (1, "P1", "Mug")]:
        ingest(warehouse, products(row), overwrite)
        load_vault(warehouse)
    assert names(warehouse) == [(weekly_load_ts(1), "Mug"), (weekly_load_ts(2), "Cup")]
    assert warehouse.read(HUB_PRODUCT).count() == 2


def test_resumed_load_matches_uninterrupted_load(spark, new_warehouse, monkeypatch):
    def fail_checkpoint_write(*args) -> None:
        raise OSError("the job ended before it noted its progress")

    rows = [
        (1, "O1", "C1", "P1"),
        (2, "O1", "C2", "P1"),
        (2, "O2"),
        (3, "O2", "C1"),
        (3, "O3"),
    ]
    baseline, interrupted = (
        new_warehouse(HUB_ORDER, LINK_ORDER, SAT_ORDER) for _ in range(2)
    )
    ingest(baseline, {ORDERS: extracts(spark, ORDERS, *rows)})
    load_vault(baseline)

    ingest(interrupted, {ORDERS: extracts(spark, ORDERS, *rows[:3])})
    with pytest.raises(LoadStoppedError):
        load_vault(interrupted, stop_before=lambda table: table is LINK_ORDER)
    ingest(interrupted, {ORDERS: extracts(spark, ORDERS, *rows[3:], first_row_id=3)})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "save_note", fail_checkpoint_write)
        load_vault(interrupted)

    restarted = Warehouse(spark, interrupted.root, interrupted.model)
    load_vault(restarted)
    assert_same_tables(restarted, baseline)


def test_new_model_table_is_backfilled_from_raw_history(spark, new_warehouse, products):
    warehouse = new_warehouse(HUB_PRODUCT)
    ingest(warehouse, products((1, "P1", "Mug"), (2, "P1", "Cup")))
    load_vault(warehouse)
    extended_warehouse = Warehouse(
        spark, warehouse.root, Model(HUB_PRODUCT, SAT_PRODUCT)
    )
    load_vault(extended_warehouse)
    assert names(extended_warehouse) == [
        (weekly_load_ts(1), "Mug"),
        (weekly_load_ts(2), "Cup"),
    ]


def test_adding_attribute_does_not_rewrite_existing_files(
    spark, new_warehouse, products
):
    warehouse = new_warehouse(Satellite(SAT_PRODUCT.name, PRODUCTS, ("product_name",)))
    merge_into_vault(warehouse, products((1, "P1", "Mug", "Tea"), (1, "P2", "Cup")))
    files = list_data_files(warehouse.root)
    extended_warehouse = Warehouse(spark, warehouse.root, Model(SAT_PRODUCT))
    merge_into_vault(
        extended_warehouse, products((2, "P1", "Mug", "Tea"), (2, "P2", "Cup"))
    )
    assert collect_sorted_tuples(
        extended_warehouse.read(SAT_PRODUCT), "product_id", "category"
    ) == [("P1", None), ("P1", "Tea"), ("P2", None)]
    assert files < list_data_files(extended_warehouse.root)


def test_multi_active_satellite_deduplicates_sets_and_merges_late_rows(
    new_warehouse, products
):
    satellite = shop.SAT_PRODUCT_OFFERS
    warehouse = new_warehouse(satellite)
    second_batch = products((3, "P1", "Cup"), (3, "P1", "Mug"), (4, "P1", "Mug"))
    for batch in (products((1, "P1", "Mug"), (1, "P1", "Cup")), second_batch):
        ingest(warehouse, batch)
        load_vault(warehouse)
    files = list_data_files(warehouse.root)
    merge_into_vault(warehouse, second_batch)
    assert list_data_files(warehouse.root) == files
    assert collect_sorted_tuples(warehouse.read(satellite), "load_ts", "n_active") == [
        (weekly_load_ts(1), 2),
        (weekly_load_ts(1), 2),
        (weekly_load_ts(4), 1),
    ]
    assert (
        warehouse.read(satellite)
        .select("product_hk", "hash_diff", "product_name")
        .distinct()
        .count()
        == 2
    )

    with pytest.raises(PySparkException, match="contradicts sat_product_offers"):
        merge_into_vault(warehouse, products((2, "P1", "Pot")))
    ingest(warehouse, products((2, "P1", "Pot")))
    load_vault(warehouse)
    assert collect_sorted_tuples(warehouse.read(satellite), "load_ts") == [
        (weekly_load_ts(n),) for n in (1, 1, 2, 3, 3, 4)
    ]


def test_supports_composite_business_keys(spark, new_warehouse, at_any_size):
    fields = (Field("country"), Field("number", "int"), Field("city"))
    stores = Source("stores", Entity("store", ("country", "number")), fields)
    hub = Hub("hub_store", stores)
    satellite = Satellite("sat_store", stores)
    warehouse = new_warehouse(hub, satellite)
    for rows in (
        [(1, "DE", 1, "Ulm"), (1, "DE", None, "Kiel")],
        [(2, "DE", 1, "Bonn"), (2, "FR", 1, "Metz")],
    ):
        merge_into_vault(warehouse, {stores: extracts(spark, stores, *rows)})
    assert collect_sorted_tuples(warehouse.read(hub), "country", "number") == [
        ("DE", 1),
        ("FR", 1),
    ]
    assert collect_sorted_tuples(warehouse.read(satellite), "city") == [
        ("Bonn",),
        ("Metz",),
        ("Ulm",),
    ]


@pytest.mark.parametrize(
    "order",
    list(permutations([shop.CUSTOMERS, ORDERS])),
    ids=["customers_first", "orders_first"],
)
def test_shared_hub_is_independent_of_source_load_order(spark, new_warehouse, order):
    extracts_by_source = {
        shop.CUSTOMERS: extracts(spark, shop.CUSTOMERS, (1, "tie"), (3, "early")),
        ORDERS: extracts(
            spark,
            ORDERS,
            (1, "O1", "tie"),
            (2, "O2", "early"),
            (2, "O3", "guest"),
            (1, None, "nobody"),
        ),
    }
    warehouse = new_warehouse(*extracts_by_source)
    for source in (*order, order[0]):
        merge_shared_hub(
            warehouse, "hub_buyer", shop.CUSTOMER, {source: extracts_by_source[source]}
        )
    assert collect_sorted_tuples(
        warehouse.read("hub_buyer"),
        "customer_id",
        "load_ts",
        "record_source",
        "described_ts",
    ) == [
        ("early", weekly_load_ts(2), "salesOrder", weekly_load_ts(3)),
        ("guest", weekly_load_ts(2), "salesOrder", None),
        ("tie", weekly_load_ts(1), "customer", weekly_load_ts(1)),
    ]


def test_version_log_records_only_loads_with_changes(new_warehouse, products):
    version_log = shop.PRODUCT_VERSIONS
    warehouse = new_warehouse(version_log)
    merge_into_vault(
        warehouse,
        products(
            (1, "P1", "Mug"), (2, "P1", "Mug"), (3, "P1", "Mug"), (3, "P2", "Cup")
        ),
    )
    merge_into_vault(warehouse, products((4, "P1", "Pot")))
    assert collect_sorted_tuples(read_version_history(warehouse, version_log)) == [
        (0, weekly_load_ts(1), "WRITE", 1, 1, 1),
        (1, weekly_load_ts(3), "MERGE", 2, 1, 2),
        (2, weekly_load_ts(4), "MERGE", 1, 1, 3),
    ]
    assert (
        read_version(
            warehouse, version_log, version=0, timestamp=weekly_load_ts(3)
        ).count()
        == 1
    )
    assert (
        read_version(warehouse, version_log, timestamp=weekly_load_ts(3)).count() == 2
    )
    assert (
        read_version(warehouse, version_log).count()
        == read_version(warehouse, version_log, version=99).count()
        == 3
    )
