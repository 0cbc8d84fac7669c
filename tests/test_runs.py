"""End-to-end pipeline tests, from ingestion to the catalog. Names and email addresses are synthetic test data."""

import logging

import pytest

from tests.support import (
    extracts,
    collect_sorted_tuples,
    write_shop_exports,
)
from vaultloom import Warehouse, shop
from vaultloom.__main__ import main
from vaultloom.plans.ingest import append
from vaultloom.shop import DIM_PRODUCT, PRODUCTS


def make_product_delivery(spark, week: int, *changed_rows: tuple) -> dict:
    unchanged_rows = [(week, f"steady{n}") for n in range(8)]
    return {
        PRODUCTS: extracts(
            spark, PRODUCTS, *unchanged_rows, *[(week, *row) for row in changed_rows]
        )
    }


def test_incremental_run_adds_new_rows_and_skips_unchanged_tables(
    spark, tmp_path, caplog
):
    warehouse = Warehouse(spark, str(tmp_path / "_warehouse"), shop.SHOP)
    write_shop_exports(
        tmp_path / "2025-07-21", n_customers=20, n_products=10, n_orders=21
    )
    for step in ("ingest", "vault", "star"):
        main([str(tmp_path), "--step", step, "--database", "two_exports"])
    assert [
        spark.table(f"two_exports.{table.name}").count() for table in shop.STAR
    ] == [20, 10, 21, 5]

    write_shop_exports(
        tmp_path / "2025-07-28", n_customers=21, n_products=11, n_orders=22
    )
    with caplog.at_level(logging.INFO, "vaultloom"):
        main([str(tmp_path), "--database", "two_exports", "--publish", "tables"])
    assert [
        spark.table(f"two_exports.{table.name}").count() for table in shop.STAR
    ] == [21, 11, 22, 5]
    assert [warehouse.read(table).count() for table in shop.VAULT] == [
        21,
        11,
        22,
        22,
        5,
        21,
        11,
        22,
        5,
    ]
    assert (
        warehouse.read(shop.PIT_CUSTOMER).filter("customer_name = 'REDACTED'").count()
        == 21
    )
    for unchanged_table in (shop.LINK_RETURN, shop.SAT_RETURN, shop.FACT_RETURNS):
        assert warehouse.table(unchanged_table).contents.number == 0
        assert f"{unchanged_table.name}: nothing new" in caplog.text
