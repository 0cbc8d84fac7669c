"""Historical queries: time travel, point-in-time tables and audit trails."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vaultloom import shop
from vaultloom.operators import business_vault
from vaultloom.operators.history import get_latest_per_load
from vaultloom.operators.point_in_time import (
    build_daily_snapshots,
    collect_distinct_timestamps,
    build_point_in_time,
    build_version_pointers,
)
from vaultloom.operators.star import diff_snapshots
from vaultloom.plans.time_travel import read_as_of, read_version, read_version_history
from vaultloom.queries.deliveries import (
    DECEMBER,
    YEAR,
    build_mart_warehouse,
    derive_vault_tables,
    build_vault_warehouse,
    store,
)
from vaultloom.sources.extracts import read_extracts, read_reference_dates
from vaultloom.sources.scratch import materialize

PRODUCT_VERSION = 3


def time_travel_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product satellite as of table version 3, with the version that inserted each row."""
    warehouse = build_vault_warehouse(spark, folder, shop.PRODUCT_VERSIONS)
    snapshot_df = read_version(
        warehouse, shop.PRODUCT_VERSIONS, version=PRODUCT_VERSION
    )
    return snapshot_df.select(
        "product_id", "load_ts", *shop.PRODUCTS.attributes, "table_version"
    )


def time_travel_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored customer dimension as of the audit date, showing rows that expired later as current."""
    dimension = shop.DIM_CUSTOMER
    snapshot_df = read_as_of(
        build_mart_warehouse(spark, folder, dimension), dimension, shop.AUDIT_DATE
    )
    return snapshot_df.select(
        "customer_id",
        "active_since",
        *dimension.attributes,
        "current_ver",
        "expiry_date"
    )


def time_travel_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products added or changed in the stored dimension between the audit date and 1 December."""
    dimension_df = build_mart_warehouse(spark, folder, shop.DIM_PRODUCT).read(
        shop.DIM_PRODUCT
    )
    return diff_snapshots(dimension_df, shop.DIM_PRODUCT, shop.AUDIT_DATE, DECEMBER)


def commit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer satellite's versions with their operation and row counts."""
    return read_version_history(
        build_vault_warehouse(spark, folder, shop.CUSTOMER_VERSIONS),
        shop.CUSTOMER_VERSIONS,
    )


def order_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order attribute change with its timestamp, old and new values, and whether it is a revert."""
    key_columns = shop.ORDERS.key
    attributes = shop.ORDERS.attributes
    orders_df = get_latest_per_load(
        read_extracts(spark, folder, shop.ORDERS), key_columns, attributes
    )
    return business_vault.build_change_log(orders_df, key_columns, attributes)


def order_bitemporal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order version with its valid-time (source) and system-time (warehouse) intervals."""
    orders_df = read_extracts(spark, folder, shop.ORDERS)
    return store(
        business_vault.build_bitemporal_history(
            orders_df, shop.ORDERS.key, shop.ORDERS.attributes
        ),
        "order_history",
    )


def pit_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's masked attributes as of each reference date; null before their first load."""
    table = replace(
        shop.PIT_CUSTOMER,
        instants=collect_distinct_timestamps(read_reference_dates(spark, folder)),
    )
    pit_df = build_point_in_time(
        derive_vault_tables(spark, folder, table.inputs), table
    )
    attributes = shop.CUSTOMERS.attributes
    return pit_df.selectExpr(
        "customer_id",
        "ref_ts",
        "customer_hk",
        *attributes,
        "sat_customer_ts AS load_ts"
    )


def pit_orders_multi_sat(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions of each order, its customer and its product in effect at each reference date."""
    related_satellites = (shop.SAT_CUSTOMER, shop.SAT_PRODUCT)
    vault = derive_vault_tables(spark, folder, (shop.SAT_ORDER, *related_satellites))
    ref_timestamps = collect_distinct_timestamps(read_reference_dates(spark, folder))
    pit_df = store(
        build_version_pointers(
            vault, shop.SAT_ORDER, related_satellites, ref_timestamps
        ),
        "pit_orders",
    )
    pointer_columns = (
        "order_version_ts",
        "customer_id",
        "customer_version_ts",
        "product_id",
        "product_version_ts",
    )
    return pit_df.select("order_id", "ref_ts", *pointer_columns)


def pit_product_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's category and price at the start of every day of the reporting year."""
    key_columns = shop.PRODUCTS.key
    attributes = ("category", "price")
    products_df = get_latest_per_load(
        read_extracts(spark, folder, shop.PRODUCTS), key_columns, attributes
    )
    return build_daily_snapshots(
        products_df, key_columns, attributes, date(YEAR, 1, 1), date(YEAR, 12, 31)
    )


def link_order_effectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective periods of each order's relationship to a customer and product."""
    effectivity_df = business_vault.build_link_effectivity(
        read_extracts(spark, folder, shop.ORDERS), shop.LINK_ORDER
    )
    stored_df = store(effectivity_df, "sat_link_order_effectivity")
    return stored_df.select(
        "order_id",
        "effective_from",
        "customer_id",
        "product_id",
        "effective_to",
        "is_current",
    )


def product_listing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each product was listed, delisted and relisted in the catalogue."""
    products_df = read_extracts(spark, folder, shop.PRODUCTS)
    return business_vault.find_presence_intervals(
        products_df,
        shop.PRODUCTS.key,
        materialize(business_vault.build_load_calendar(products_df)),
    )


def bridge_order_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bridge table linking customers, orders, products and returns as of the audit date."""
    # The order hub is omitted: it is loaded from the same rows as the link, so it contains every linked order.
    hubs = (shop.HUB_CUSTOMER, shop.HUB_PRODUCT)
    vault = derive_vault_tables(spark, folder, (*hubs, *shop.LINKS))
    bridge_df = business_vault.build_bridge(
        vault, hubs, shop.LINK_ORDER, shop.LINK_RETURN, shop.AUDIT_DATE
    )
    return store(bridge_df, "bridge_order_returns").select(
        "customer_id",
        "order_id",
        "product_id",
        "return_id",
        "customer_hk",
        "order_hk",
        "product_hk",
        "return_hk",
    )
