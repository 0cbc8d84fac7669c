"""Queries that load Data Vault hubs, links and satellites."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom import shop, wholesale
from vaultloom.functions.hashing import all_not_null
from vaultloom.functions.instants import timestamp_literal, utc_now
from vaultloom.model import Hub, Link, Model, Satellite, Source
from vaultloom.operators.business_vault import find_spelling_variants
from vaultloom.operators.joins import flag_existing_keys, union_all, find_missing_keys
from vaultloom.operators.merge import CHANGE_TYPE_COLUMN, DELETE, INSERT
from vaultloom.operators.vault import compute_load_counts
from vaultloom.plans.ingest import append, ingest
from vaultloom.plans.vault import (
    LoadStoppedError,
    load_vault,
    merge_into_vault,
    merge_shared_hub,
)
from vaultloom.plans.warehouse import Warehouse
from vaultloom.queries.deliveries import (
    DECEMBER,
    capture_change_set,
    read_deliveries,
    derive_vault_tables,
    with_label_columns,
    build_vault_warehouse,
    split_deliveries_at,
    store,
)
from vaultloom.sources.extracts import read_extracts
from vaultloom.sources.scratch import create_scratch_folder, materialize

REPAIR_DAY = datetime(2025, 6, 5)


def vault_step(spark: SparkSession, folder: str) -> DataFrame:
    """Load all nine vault tables and report each table's row count, business key count and latest load timestamp."""
    warehouse = build_vault_warehouse(spark, folder, *shop.VAULT)
    report_df = union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            (
                F.count("*")
                if isinstance(table, Hub)
                else F.count_distinct(*table.entity.key)
            ).alias("n_keys"),
            F.max("load_ts").alias("last_load_ts"),
        )
        for table in shop.VAULT
    )
    return materialize(report_df)


def hubs_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three hubs and return one row per business key with its hash key and first load timestamp."""
    warehouse = build_vault_warehouse(spark, folder, *shop.HUBS)
    return union_all(
        warehouse.read(hub)
        .select(F.lit(hub.name), *hub.key, hub.entity.hash_key, "load_ts")
        .toDF("hub_name", "business_key", "hash_key", "load_ts")
        for hub in shop.HUBS
    )


def hub_order_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys inserted into the order hub by merging the December extracts."""
    warehouse = Warehouse.in_scratch(spark, shop.HUB_ORDER)
    initial_batch, incremental_batch = split_deliveries_at(
        read_deliveries(warehouse, folder), DECEMBER
    )
    merge_into_vault(warehouse, initial_batch)
    return capture_change_set(
        warehouse, shop.HUB_ORDER, merge_into_vault, incremental_batch
    ).select("order_id", "order_hk", "load_ts")


def hub_customer_multi_source(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer hub from customers, orders and returns so that late-arriving or unknown customers get a key."""
    warehouse = Warehouse.in_scratch(spark, shop.CUSTOMERS, shop.ORDERS, shop.RETURNS)
    merge_shared_hub(
        warehouse, "hub_customer", shop.CUSTOMER, read_deliveries(warehouse, folder)
    )
    hub_df = warehouse.read("hub_customer")
    return hub_df.select(
        "customer_id", "customer_hk", "load_ts", "record_source", "described_ts"
    )


def link_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link between customer, order and product."""
    return _load_link(spark, folder, shop.LINK_ORDER)


def link_return_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link between return, customer, order and product."""
    return _load_link(spark, folder, shop.LINK_RETURN)


def key_spelling_link(spark: SparkSession, folder: str) -> DataFrame:
    """Build a same-as link for hub keys that differ only in case or spaces, so that marts can deduplicate them."""
    vault = derive_vault_tables(spark, folder, shop.HUBS)
    variants_df = union_all(
        with_label_columns(find_spelling_variants(vault, hub), hub_name=hub.name)
        for hub in shop.HUBS
    )
    return store(variants_df, "link_key_same_as")


def sat_customer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer satellite, adding a version only when the masked attributes change."""
    return _load_satellite(spark, folder, shop.SAT_CUSTOMER)


def sat_product_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product satellite, keeping only the changes from the weekly full snapshots."""
    return _load_satellite(spark, folder, shop.SAT_PRODUCT)


def sat_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order satellite, adding a version per amendment and dropping redelivered duplicates."""
    return _load_satellite(spark, folder, shop.SAT_ORDER)


def sat_return_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the return satellite, tracking each return's refund settlement and corrections."""
    return _load_satellite(spark, folder, shop.SAT_RETURN)


def sat_product_multi_active(spark: SparkSession, folder: str) -> DataFrame:
    """Load a multi-active satellite that keeps every offer for products listed more than once in a catalogue."""
    warehouse = Warehouse.in_scratch(spark, shop.SAT_PRODUCT_OFFERS)
    for batch in split_deliveries_at(read_deliveries(warehouse, folder), DECEMBER):
        merge_into_vault(warehouse, batch)
    return warehouse.read(shop.SAT_PRODUCT_OFFERS)


def sat_add_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Add `price` to the product satellite's schema in July without rewriting history or creating spurious versions."""
    initial_satellite = Satellite(
        shop.SAT_PRODUCT.name, shop.PRODUCTS, ("product_name", "category")
    )
    initial_warehouse = Warehouse.in_scratch(spark, initial_satellite)
    initial_batch, incremental_batch = split_deliveries_at(
        read_deliveries(initial_warehouse, folder), shop.AUDIT_DATE
    )
    merge_into_vault(initial_warehouse, initial_batch)
    evolved_warehouse = Warehouse(
        spark, initial_warehouse.root, Model(shop.SAT_PRODUCT)
    )
    merge_into_vault(evolved_warehouse, incremental_batch)
    return evolved_warehouse.read(shop.SAT_PRODUCT).select(
        *shop.SAT_PRODUCT.row_key, *shop.SAT_PRODUCT.attributes
    )


def sat_late_rows_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order versions added, replaced or removed by late-arriving rows from earlier loads."""
    warehouse = Warehouse.in_scratch(spark, shop.SAT_ORDER)
    initial_batch, pending_batch = split_deliveries_at(
        read_deliveries(warehouse, folder), REPAIR_DAY, by="arrived_at"
    )
    late_batch, _ = split_deliveries_at(pending_batch, REPAIR_DAY)
    ingest(warehouse, initial_batch)
    load_vault(warehouse)
    ingest(warehouse, late_batch, append)
    changes_df = capture_change_set(warehouse, shop.SAT_ORDER, load_vault)
    change_kind = (
        F.when(F.col(CHANGE_TYPE_COLUMN) == INSERT, "added")
        .when(F.col(CHANGE_TYPE_COLUMN) == DELETE, "removed")
        .otherwise("replaced")
    )
    return changes_df.select(
        "order_id", "load_ts", change_kind.alias("change_kind"), *shop.ORDERS.attributes
    )


def vault_change_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming and new rows per vault table for each product and order load, and flag skippable tables."""
    products_df, orders_df = (
        read_extracts(spark, folder, source) for source in (shop.PRODUCTS, shop.ORDERS)
    )
    count_dfs = [
        compute_load_counts(products_df, shop.HUB_PRODUCT, shop.SAT_PRODUCT),
        compute_load_counts(orders_df, shop.HUB_ORDER, shop.SAT_ORDER),
        compute_load_counts(orders_df, shop.LINK_ORDER),
    ]
    return materialize(union_all(count_dfs)).selectExpr(
        "table_name", "load_ts", "n_offered", "n_new", "n_new = 0 AS skipped"
    )


def warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt and restart a vault load, then summarize each order's hub, link and satellite rows."""
    interrupted_warehouse = Warehouse.in_scratch(spark, *shop.VAULT)
    initial_batch, incremental_batch = split_deliveries_at(
        read_deliveries(interrupted_warehouse, folder), shop.AUDIT_DATE
    )
    ingest(interrupted_warehouse, initial_batch)
    load_vault(interrupted_warehouse)
    ingest(interrupted_warehouse, incremental_batch)
    with suppress(LoadStoppedError):
        load_vault(
            interrupted_warehouse, stop_before=lambda table: table is shop.SAT_ORDER
        )

    restarted_warehouse = Warehouse(
        spark, interrupted_warehouse.root, interrupted_warehouse.model
    )
    load_vault(restarted_warehouse)
    hub_df = restarted_warehouse.read(shop.HUB_ORDER).selectExpr(
        "order_id", "load_ts AS first_load_ts"
    )
    link_counts_df = (
        restarted_warehouse.read(shop.LINK_ORDER)
        .groupBy("order_id")
        .agg(F.count("*").alias("n_links"))
    )
    version_stats_df = (
        restarted_warehouse.read(shop.SAT_ORDER)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_versions"), F.max("load_ts").alias("last_version_ts")
        )
    )
    return materialize(
        hub_df.join(link_counts_df, "order_id").join(version_stats_df, "order_id")
    )


def declared_model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the declarative wholesale model with the same loader as the shop model and return its three-way link."""
    source_dfs = {
        name: spark.read.parquet(f"{folder}/{name}.parquet")
        for name in wholesale.TABLES
    }
    model = wholesale.declare({name: df.schema for name, df in source_dfs.items()})
    warehouse = Warehouse(spark, create_scratch_folder(spark), model)
    load_ts = timestamp_literal(utc_now())
    deliveries = {
        source: source_dfs[source.record_source].withColumn("load_ts", load_ts)
        for source in model.of_kind(Source)
    }
    merge_into_vault(warehouse, deliveries)

    hubs, [link] = model.of_kind(Hub), model.of_kind(Link)
    flagged_df = link_df = warehouse.read(link)
    for hub in hubs:
        # Join only the key columns to the hub. The wide rows with long hashes join to the small set of orphan keys.
        join_key = link.key_of(hub.entity)
        orphan_keys_df = materialize(
            find_missing_keys(
                link_df, warehouse.read(hub).select(*hub.key).toDF(*join_key)
            )
        )
        flagged_df = flag_existing_keys(
            flagged_df, orphan_keys_df, join_key, "_is_orphan", profile=link_df
        )
        flagged_df = flagged_df.withColumn(
            f"in_{hub.name}", all_not_null(join_key) & ~F.col("_is_orphan")
        ).drop("_is_orphan")
    in_all_hubs = F.expr(" AND ".join(f"in_{hub.name}" for hub in hubs)).alias(
        "in_all_hubs"
    )
    hash_keys = [entity.hash_key for entity in link.entities]
    return flagged_df.select(
        *link.key, *hash_keys, "link_hk", in_all_hubs, "record_source"
    )


def _load_link(spark: SparkSession, folder: str, link: Link) -> DataFrame:
    link_df = build_vault_warehouse(spark, folder, link).read(link)
    return link_df.select(
        *link.key,
        "link_hk",
        "customer_hk",
        "order_hk",
        "product_hk",
        "load_ts",
        "record_source",
    )


def _load_satellite(
    spark: SparkSession, folder: str, satellite: Satellite
) -> DataFrame:
    satellite_df = build_vault_warehouse(spark, folder, satellite).read(satellite)
    return satellite_df.select(
        *satellite.row_key,
        *satellite.attributes,
        satellite.entity.hash_key,
        "hash_diff",
    )
