"""Tests that jobs avoid sorting or shuffling unnecessary rows and hash columns that can be derived later."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    extracts,
    get_executed_plan,
    settings,
    collect_task_metrics,
    collect_sorted_tuples,
    weekly_load_ts,
)
from vaultloom import resources, shop
from vaultloom.operators import audits, business_vault, joins, privacy, star
from vaultloom.operators.merge import CHANGE_TYPE_COLUMN, INSERT, UPDATE
from vaultloom.operators.vault import compute_incremental_changes, build_vault_rows
from vaultloom.plans.erasure import delete_subjects
from vaultloom.plans.star import load_star
from vaultloom.plans.vault import merge_into_vault, with_hub_load_ts
from vaultloom.queries.deliveries import build_mart_warehouse, derive_vault_tables
from vaultloom.sources.extracts import get_extract_table_name
from vaultloom.sources.scratch import materialize
from vaultloom.sources.table import PartitionLayout, Table

N_ORDERS = 20_000
# Minimum size of a SHA-256 hash, regardless of compression.
HASH_BYTES = 32


@pytest.fixture
def tasks_of(spark, tmp_path_factory, without_broadcasts):
    """Provide a function that runs a job with automatic broadcast joins disabled and returns its task metrics."""
    return lambda job: collect_task_metrics(
        spark, tmp_path_factory.mktemp("events"), job
    )


def sum_shuffle_writes(task_metrics: list[dict], unit: str) -> int:
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics
    )


def make_order_extracts(
    spark, order_numbers: range = range(N_ORDERS), load: int = 5, quantity: int = 1
):
    rows = [
        (load, f"O{n}", f"C{n % 500}", f"P{n % 7}", date(2025, 1 + n % 12, 1), quantity)
        for n in order_numbers
    ]
    return materialize(
        extracts(spark, shop.ORDERS, *rows, first_row_id=load * N_ORDERS)
    )


def make_deliveries(spark, n_orders: int = N_ORDERS) -> dict:
    # Email addresses are synthetic test data.
    customers = [(1, f"C{n}", None, f"box{n}@madeup.example") for n in range(500)]
    return {
        shop.CUSTOMERS: extracts(spark, shop.CUSTOMERS, *customers),
        shop.PRODUCTS: extracts(
            spark, shop.PRODUCTS, *[(1, f"P{n}", "Mug", "Tea", 1.0) for n in range(7)]
        ),
        shop.ORDERS: make_order_extracts(spark, range(n_orders)),
    }


def write_deliveries(deliveries: dict, folder) -> str:
    for source, df in deliveries.items():
        df.coalesce(1).write.option("parquet.block.size", 8192).parquet(
            f"{folder}/{get_extract_table_name(source)}.parquet"
        )
    return str(folder)


def test_rewrite_partitioned_by_current_flag_avoids_sort_with_default_writer_config(
    spark, tmp_path, tasks_of
):
    table = Table(spark, str(tmp_path), PartitionLayout(split_by=["current_ver"]))
    table.append(spark.range(1000).selectExpr("id", "int(id % 2) AS current_ver"))
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with settings(spark, {max_writers_key: "0"}):
        spark.conf.unset(max_writers_key)
        task_metrics = tasks_of(
            lambda: table.rewrite(lambda df: df.withColumn("id", F.col("id") + 1))
        )
    assert max(task["Peak Execution Memory"] for task in task_metrics) == 0
    assert collect_sorted_tuples(table.read()) == [(n + 1, n % 2) for n in range(1000)]


def test_link_deletion_does_not_shuffle_hashes(spark, new_warehouse, tasks_of):
    warehouse = new_warehouse(shop.LINK_ORDER)
    orders_df = make_order_extracts(spark)
    merge_into_vault(warehouse, {shop.ORDERS: orders_df})
    task_metrics = tasks_of(
        lambda: delete_subjects(
            warehouse, shop.CUSTOMER, orders_df.filter("customer_id < 'C5'")
        )
    )
    assert sum_shuffle_writes(task_metrics, "Bytes") < 2 * HASH_BYTES * N_ORDERS
    assert_same_rows(
        warehouse.read(shop.LINK_ORDER),
        build_vault_rows(orders_df.filter("customer_id >= 'C5'"), shop.LINK_ORDER),
    )


def test_nullify_subject_columns_avoids_full_table_shuffle(spark, tasks_of):
    df = spark.range(N_ORDERS).selectExpr(
        "id", "nullif(id % 1000, 999) AS customer_id", "string(id) AS email"
    )
    subjects_df = materialize(
        spark.range(20).selectExpr("nullif(id DIV 2, 9) AS customer_id")
    )
    nullified_df = privacy.nullify_subject_columns(df, subjects_df, ["email", "phone"])
    assert sum_shuffle_writes(tasks_of(nullified_df.collect), "Records") < N_ORDERS / 10
    assert_same_rows(
        nullified_df, df.withColumn("email", F.expr("IF(customer_id < 9, NULL, email)"))
    )


def test_fact_history_joins_masked_columns_last(spark, tmp_path, without_broadcasts):
    fact = shop.FACT_ORDERS
    periods_df = star.build_periods(
        derive_vault_tables(
            spark, write_deliveries(make_deliveries(spark, 50), tmp_path), fact.inputs
        ),
        fact,
    )
    assert (
        get_executed_plan(periods_df).partition("Join [")[2].startswith("customer_id")
    )
    assert periods_df.columns == [
        *fact.key,
        "link_load_ts",
        "active_since",
        "active_until",
        *fact.attributes,
    ]
    assert periods_df.count() == 50


def test_keyed_facts_are_compared_on_nullable_business_keys(
    spark, new_warehouse, without_broadcasts
):
    fact = shop.KEYED_ORDER_FACTS
    deliveries = make_deliveries(spark, 1)
    warehouse = new_warehouse(fact)
    merge_into_vault(
        warehouse,
        deliveries
        | {shop.ORDERS: extracts(spark, shop.ORDERS, (5, "O1"), (5, "O2", "C1"))},
    )
    load_star(warehouse)
    target_df = warehouse.read(fact)
    changes_df = star.compute_fact_changes(
        target_df.withColumn("quantity", F.expr("IF(order_id = 'O1', 2, NULL)")),
        target_df,
        fact,
    )
    assert "link_hk" not in get_executed_plan(changes_df).partition("Exchange ")[2]
    assert_same_rows(
        changes_df,
        target_df.filter("order_id = 'O1'").select(
            "link_hk", F.lit(UPDATE).alias(CHANGE_TYPE_COLUMN)
        ),
    )


def test_audit_aggregates_links_by_key_before_hub_lookup(spark, tasks_of):
    deliveries = make_deliveries(spark)
    vault = {
        table: materialize(build_vault_rows(deliveries[table.source], table))
        for table in (*shop.HUBS, shop.LINK_ORDER)
    }
    vault[shop.HUB_CUSTOMER] = vault[shop.HUB_CUSTOMER].filter("customer_id != 'C3'")
    report_df = audits.count_rule_violations(vault, shop.LINK_ORDER, shop.HUBS)
    assert sum_shuffle_writes(tasks_of(report_df.collect), "Records") < 3.5 * N_ORDERS
    assert collect_sorted_tuples(report_df.filter("n_broken > 0")) == [
        ("in_hub_customer", N_ORDERS, N_ORDERS // 500)
    ]


def test_link_to_hub_join_does_not_shuffle_hashes(spark, tasks_of):
    columns = (
        "nullif(id, 5) % 19900 AS key",
        "sha2(string(id), 256) AS hk",
        "id DIV 19950 AS link_load_ts",
    )
    links_df = materialize(spark.range(N_ORDERS).selectExpr(*columns))
    hub_df = materialize(
        spark.range(3, N_ORDERS).selectExpr(
            "id AS key", "-bigint(id = 70) AS hub_load_ts"
        )
    )
    assert (
        sum_shuffle_writes(
            tasks_of(lambda: with_hub_load_ts(links_df, hub_df, ["key"]).collect()),
            "Bytes",
        )
        < HASH_BYTES * N_ORDERS
    )
    assert_same_rows(
        with_hub_load_ts(links_df, hub_df, ["key"]), links_df.join(hub_df, "key")
    )


def test_links_are_sorted_before_hashes_are_derived(spark, new_warehouse, tasks_of):
    n_links = 300_000
    key_columns = [F.expr(f"string(id) AS {name}") for name in shop.LINK_ORDER.key]
    links_df = spark.range(n_links, numPartitions=1).select(
        *key_columns, F.expr("timestamp_ntz'2025-01-06' AS load_ts")
    )
    hash_columns = {f"hash_{n}": F.repeat("order_id", 20) for n in range(4)}
    table = new_warehouse(shop.LINK_ORDER).table(shop.LINK_ORDER)
    task_metrics = tasks_of(
        lambda: table.switch(
            table.write(links_df.withColumns(hash_columns), derived=hash_columns)
        )
    )
    assert max(task["Peak Execution Memory"] for task in task_metrics) < 400 * n_links
    assert table.read().filter("hash_3 = repeat(order_id, 20)").count() == n_links


def test_mart_does_not_reshuffle_links_to_join_their_satellite(
    spark, tmp_path, tasks_of
):
    fact = replace(shop.FACT_ORDERS, columns={shop.SAT_ORDER: ("quantity",)})
    folder = write_deliveries({shop.ORDERS: make_order_extracts(spark)}, tmp_path)
    # Expect one shuffle each for the link, the satellite, the grain check and the surrogate key check.
    assert (
        sum_shuffle_writes(
            tasks_of(lambda: build_mart_warehouse(spark, folder, fact)), "Records"
        )
        < 4.5 * N_ORDERS
    )


def test_current_facts_join_masked_columns_last(spark, tmp_path, without_broadcasts):
    fact = shop.CURRENT_ORDER_FACTS
    facts_df = star.current_facts(
        derive_vault_tables(
            spark, write_deliveries(make_deliveries(spark, 50), tmp_path), fact.inputs
        ),
        fact,
    )
    assert get_executed_plan(facts_df).partition("Join [")[2].startswith("customer_id")
    assert (
        facts_df.columns == [*fact.key, "link_load_ts", *fact.attributes]
        and facts_df.count() == 50
    )


def test_hot_key_share_threshold_decreases_with_input_size(
    spark, monkeypatch, without_broadcasts
):
    skewed_df = materialize(
        spark.range(400_000).selectExpr(
            "xxhash64(id) AS row_id", "IF(id % 20 = 0, 0, id) AS key"
        )
    )
    monkeypatch.setattr(resources, "TASK_BYTES", resources.input_bytes(skewed_df) // 32)
    joined_df = joins.skew_aware_join(
        skewed_df, spark.range(400_000).toDF("key"), ["key"], n_partitions=64
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 10_000


def test_bitemporal_history_skips_sorts_for_single_load_keys(spark, tasks_of):
    initial_df = make_order_extracts(spark, range(1000))

    def build_history(orders_df):
        return business_vault.build_bitemporal_history(
            orders_df, shop.ORDERS.key, shop.ORDERS.attributes
        )

    single_load_peak_memory, multi_load_peak_memory = (
        max(
            task["Peak Execution Memory"]
            for task in tasks_of(build_history(orders_df).collect)
        )
        for orders_df in (
            initial_df,
            initial_df.union(
                make_order_extracts(spark, range(1000), load=6, quantity=2)
            ),
        )
    )
    assert single_load_peak_memory < 0.7 * multi_load_peak_memory
    periods_df = (
        build_history(initial_df)
        .groupBy("valid_from", "known_from", "valid_to", "known_to")
        .count()
    )
    assert collect_sorted_tuples(periods_df) == [
        (weekly_load_ts(5), weekly_load_ts(5), None, None, 1000)
    ]


def test_links_are_merged_on_nullable_business_keys(spark, tasks_of):
    link = shop.LINK_ORDER
    null_keys_df = extracts(spark, shop.ORDERS, (5, "A"), (5, "B", "C1"), (5, "C", ""))
    target_df = materialize(
        build_vault_rows(make_order_extracts(spark).union(null_keys_df), link)
    )
    raw_df = materialize(
        make_order_extracts(spark, load=6).union(
            extracts(spark, shop.ORDERS, (6, "A"), (4, "B", "C1"), (6, "C"))
        )
    )
    changes_df = compute_incremental_changes(raw_df, target_df, link)
    assert (
        sum_shuffle_writes(tasks_of(changes_df.collect), "Bytes")
        < 2 * HASH_BYTES * N_ORDERS
    )
    assert collect_sorted_tuples(changes_df, "order_id", CHANGE_TYPE_COLUMN) == [
        ("B", UPDATE),
        ("C", INSERT),
    ]
    assert_same_rows(
        changes_df, build_vault_rows(raw_df.filter("order_id IN ('B', 'C')"), link)
    )
