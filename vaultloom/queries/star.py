"""Queries that build dimension and fact tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom import shop
from vaultloom.analytics.lifecycle import order_lifecycle
from vaultloom.model import Dimension, Fact
from vaultloom.operators.history import latest
from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.operators.merge import CHANGE_TYPE_COLUMN, INSERT
from vaultloom.operators.point_in_time import as_of_join
from vaultloom.operators.star import rejected_links, with_current_and_previous
from vaultloom.plans.star import load_star
from vaultloom.plans.vault import merge_into_vault
from vaultloom.plans.warehouse import Warehouse
from vaultloom.queries.deliveries import (
    DECEMBER,
    build_mart_warehouse,
    capture_change_set,
    read_deliveries,
    derive_vault_tables,
    with_label_columns,
    split_deliveries_at,
    store,
)
from vaultloom.resources import estimate_shuffle_partitions
from vaultloom.session import map_concurrently
from vaultloom.sources.extracts import read_extracts

VALIDITY_COLUMNS = ("current_ver", "expiry_date")
ORDER_GRAIN = ("order_id", "customer_id", "product_id")
RETURN_GRAIN = ("return_id", *ORDER_GRAIN)


def dim_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension."""
    return _build_dimension(spark, folder, shop.DIM_CUSTOMER)


def dim_product_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 product dimension, tracking name, category and price changes."""
    return _build_dimension(spark, folder, shop.DIM_PRODUCT)


def dim_product_scd6(spark: SparkSession, folder: str) -> DataFrame:
    """Add the current and previous category to each product version (SCD Type 6) to report history by either."""
    versions_df = with_current_and_previous(
        _stored(spark, folder, shop.DIM_PRODUCT), shop.DIM_PRODUCT, "category"
    )
    return versions_df.select(
        "product_id",
        "active_since",
        "category",
        "current_category",
        "previous_category",
        *VALIDITY_COLUMNS
    )


def dim_customer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension rows closed or inserted by merging the December loads."""
    warehouse = Warehouse.in_scratch(spark, shop.DIM_CUSTOMER)
    initial_batch, incremental_batch = split_deliveries_at(
        read_deliveries(warehouse, folder), DECEMBER
    )
    merge_into_vault(warehouse, initial_batch)
    load_star(warehouse)
    merge_into_vault(warehouse, incremental_batch)
    changes_df = capture_change_set(warehouse, shop.DIM_CUSTOMER, load_star)
    change_kind = (
        F.when(F.col(CHANGE_TYPE_COLUMN) == INSERT, "inserted")
        .otherwise("closed")
        .alias("change_kind")
    )
    return changes_df.select(
        "customer_id",
        "active_since",
        change_kind,
        "email",
        "join_date",
        *VALIDITY_COLUMNS
    )


def fact_orders_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build current order facts from the order link and the latest order, customer and product attributes."""
    facts_df = _stored(spark, folder, shop.CURRENT_ORDER_FACTS)
    return facts_df.select(*ORDER_GRAIN, *shop.FACT_ORDERS.attributes, "link_load_ts")


def fact_returns_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build current return facts from the return link and the latest return, order, customer and product attributes."""
    facts_df = _stored(spark, folder, shop.CURRENT_RETURN_FACTS)
    return facts_df.select(*RETURN_GRAIN, *shop.FACT_RETURNS.attributes, "link_load_ts")


def fact_orders_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 order facts, adding a version when a tracked order, customer or product attribute changes."""
    return _build_fact_history(spark, folder, shop.FACT_ORDERS, ORDER_GRAIN)


def fact_returns_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 return facts from the return, order, customer and product satellites."""
    return _build_fact_history(spark, folder, shop.FACT_RETURNS, RETURN_GRAIN)


def fact_record_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored record hash of each current order and return fact for downstream change detection."""
    grain_by_fact = {shop.FACT_ORDERS: ORDER_GRAIN, shop.FACT_RETURNS: RETURN_GRAIN}

    def build_hashed_fact(fact: Fact) -> DataFrame:
        current_fact = replace(
            fact,
            history=False,
            record_hash=(*grain_by_fact[fact], *fact.attributes, "link_load_ts"),
        )
        return with_label_columns(
            _stored(spark, folder, current_fact), fact_name=fact.name
        )

    return union_all(map_concurrently(spark, build_hashed_fact, grain_by_fact)).select(
        "fact_name", *RETURN_GRAIN, "link_load_ts", "record_hk"
    )


def fact_orders_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Build order facts with customer and product surrogate keys, joined to the dimension versions they reference."""
    fact = shop.KEYED_ORDER_FACTS
    warehouse = Warehouse.in_scratch(spark, fact)
    for batch in split_deliveries_at(read_deliveries(warehouse, folder), DECEMBER):
        merge_into_vault(warehouse, batch)
        load_star(warehouse)
    facts_df, (customers_df, products_df) = warehouse.read(fact), map(
        warehouse.read, fact.dimensions
    )
    customers_df = customers_df.selectExpr(
        "surrogate_key AS customer_key", "active_since AS customer_since"
    )
    products_df = products_df.selectExpr(
        "surrogate_key AS product_key", "active_since AS product_since", "price"
    )
    enriched_df = facts_df.drop("link_hk")
    for join_key, dimension_df in {
        "product_key": products_df,
        "customer_key": customers_df,
    }.items():
        enriched_df = skew_aware_join(
            enriched_df,
            dimension_df,
            [join_key],
            profile=facts_df,
            n_partitions=estimate_shuffle_partitions(facts_df),
        )
    dimension_columns = (
        "customer_key",
        "product_key",
        "customer_since",
        "product_since",
    )
    return enriched_df.select(
        *ORDER_GRAIN, "link_load_ts", *fact.attributes, *dimension_columns, "price"
    )


def fact_order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Build an accumulating snapshot of when each order was placed, amended, cancelled, returned and refunded."""
    vault = derive_vault_tables(spark, folder, (shop.SAT_ORDER, shop.SAT_RETURN))
    return store(
        order_lifecycle(vault[shop.SAT_ORDER], vault[shop.SAT_RETURN]),
        "fact_order_lifecycle",
    )


def fact_rejected_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link rows excluded from the fact tables, flagging which keys are unmatched."""
    # A satellite contains exactly the keys delivered by its source, so the extracts can replace it for key lookups.
    extracts_by_satellite = {
        satellite: read_extracts(spark, folder, satellite.source)
        for satellite in shop.SATELLITES
    }
    vault = derive_vault_tables(spark, folder, shop.LINKS) | extracts_by_satellite
    facts = (shop.FACT_ORDERS, shop.FACT_RETURNS)
    rejected_df = union_all(
        with_label_columns(rejected_links(vault, fact), link_name=fact.link.name)
        for fact in facts
    )
    flag_columns = ("missing_order", "missing_customer", "missing_product")
    return store(
        rejected_df.select("link_name", *RETURN_GRAIN, *flag_columns, "load_ts"),
        "rejected_links",
    )


def fact_dimension_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to its customer and product versions as of the start of the order date and compute its amount."""
    vault = derive_vault_tables(spark, folder, (shop.SAT_CUSTOMER, shop.SAT_PRODUCT))
    customers_df = vault[shop.SAT_CUSTOMER].select("customer_id", "load_ts")
    products_df = vault[shop.SAT_PRODUCT].select(
        "product_id", "load_ts", "category", "price"
    )
    extracts_df = read_extracts(spark, folder, shop.ORDERS)
    order_day_start = F.col("order_date").cast("timestamp_ntz")
    orders_df = latest(extracts_df, shop.ORDER.key).select(*shop.ORDERS.columns)
    orders_df = as_of_join(
        orders_df,
        customers_df,
        shop.CUSTOMER.key,
        order_day_start,
        "customer_since",
        profile=extracts_df,
    )
    orders_df = as_of_join(
        orders_df,
        products_df,
        shop.PRODUCT.key,
        order_day_start,
        "product_since",
        profile=extracts_df,
    )
    return orders_df.selectExpr(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "customer_since",
        "product_since",
        "category",
        "price",
        "quantity * price AS amount",
    )


def _stored(spark: SparkSession, folder: str, table: Dimension | Fact) -> DataFrame:
    return build_mart_warehouse(spark, folder, table).read(table)


def _build_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    hub_key = dimension.hub.entity.hash_key
    columns = (
        *dimension.key,
        "active_since",
        hub_key,
        *dimension.attributes,
        "record_hk",
        "surrogate_key",
        *VALIDITY_COLUMNS,
    )
    return _stored(spark, folder, dimension).select(*columns)


def _build_fact_history(
    spark: SparkSession, folder: str, fact: Fact, grain: tuple[str, ...]
) -> DataFrame:
    history_df = _stored(spark, folder, fact).select(
        *grain, "active_since", *fact.attributes, "surrogate_key", *VALIDITY_COLUMNS
    )
    return history_df.drop("customer_name")
