"""Scalability tests: shuffle counts, column pruning, predicate pushdown and partition balance under key skew."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    count_shuffled_rows,
    settings,
)
from vaultloom import shop
from vaultloom.operators import history, joins
from vaultloom.operators.star import star_rows
from vaultloom.operators.vault import build_vault_rows
from vaultloom.plans.ingest import append
from vaultloom.queries import reports
from vaultloom.queries.catalogue import discover_jobs
from vaultloom.queries.deliveries import derive_vault_tables
from vaultloom.queries.history import pit_customer, pit_product_daily
from vaultloom.queries.ingest import csv_read_returns
from vaultloom.shop import CUSTOMERS, ORDERS
from vaultloom.sources.extracts import read_extracts

N_ROWS = 90_000
MANY_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame (a third of the keys are 0, a sixth null) with broadcast joins and AQE disabled."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    with settings(spark, MANY_PARTITIONS):
        yield spark.range(N_ROWS, numPartitions=8).selectExpr("id AS row_id", key_expr)


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, lopsided, how):
    right_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = joins.skew_aware_join(lopsided, right_df, ["key"], how)
    assert_same_rows(joined_df, lopsided.join(right_df, "key", how))
    assert max_partition_rows(joined_df) < joined_df.count() / 7


def test_hot_key_rows_are_deduplicated_before_shuffle(lopsided):
    df = lopsided.withColumns(
        {"load_ts": F.expr("timestamp_seconds(row_id % 7)"), "value": F.col("row_id")}
    )
    latest_df = history.get_latest_per_load(df, ["key"], ["value"])
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial", get_executed_plan(latest_df)
    )
    assert_same_rows(
        latest_df,
        df.dropna().groupBy("key", "load_ts").agg(F.max("value").alias("value")),
    )


def test_no_broadcast_above_threshold(spark, small_folder):
    with settings(spark, NO_BROADCAST):
        vault = derive_vault_tables(spark, small_folder, shop.VAULT)
        plans = [get_executed_plan(star_rows(vault, table)) for table in shop.STAR]
        plans += [
            get_executed_plan(job(spark, small_folder))
            for job in (pit_customer, pit_product_daily, *discover_jobs(reports))
        ]
    assert not [plan for plan in plans if re.search("Broadcast|Cartesian|Python", plan)]


@pytest.mark.parametrize("table", shop.VAULT, ids=lambda table: table.name)
def test_vault_table_shuffles_once_before_hashing(spark, large_folder, table):
    df = build_vault_rows(read_extracts(spark, large_folder, table.source), table)
    assert count_shuffles(df) == 1
    assert "sha2" not in get_executed_plan(df).partition("Exchange ")[2]


def test_hub_scan_prunes_columns_and_pushes_down_filter(spark, small_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            build_vault_rows(read_extracts(spark, small_folder, ORDERS), shop.HUB_ORDER)
        )
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert "ReadSchema: struct<load_ts:timestamp_ntz,order_id:string>" in plan


def test_each_csv_line_is_split_once(spark, small_folder):
    assert (
        get_executed_plan(
            csv_read_returns(spark, small_folder).filter("return_id > 'R'")
        ).count("regexp_extract_all")
        == 1
    )


@pytest.mark.parametrize("n_keys", [0, 3, 2000])
def test_key_filters_match_semi_and_anti_joins_without_broadcast(
    spark, lopsided, n_keys
):
    keys_df = spark.range(2 * n_keys).selectExpr("id DIV 2 * 3 AS key")
    assert_same_rows(
        joins.naming_any(lopsided, [keys_df]),
        lopsided.join(keys_df, "key", "left_semi"),
    )
    assert_same_rows(
        joins.naming_none(lopsided, keys_df), lopsided.join(keys_df, "key", "left_anti")
    )


def test_hot_key_detection_is_cached(spark, large_folder, tmp_path):
    def detect_hot_keys() -> list[int]:
        return joins.find_hot_key_hashes(
            read_extracts(spark, large_folder, ORDERS), ["customer_id"]
        )

    with settings(spark, MANY_PARTITIONS):
        assert (
            detect_hot_keys()
            and count_shuffled_rows(spark, tmp_path, detect_hot_keys) == 0
        )
