"""Tests that memory and disk usage stay bounded as tables grow."""

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import extracts, get_executed_plan, settings, collect_task_metrics
from vaultloom import resources, shop
from vaultloom.operators import joins, star
from vaultloom.queries.reports import revenue_rollup
from vaultloom.queries.vault import declared_model_load, vault_change_gate
from vaultloom.sources.extracts import get_extract_table_name
from vaultloom.sources.table import Table


def make_small_deliveries(spark, n_orders: int = 200) -> dict:
    orders = [(5, f"O{n}", f"C{n % 10}", f"P{n % 4}", None, 1) for n in range(n_orders)]
    return {
        shop.CUSTOMERS: extracts(
            spark, shop.CUSTOMERS, *[(1, f"C{n}") for n in range(10)]
        ),
        shop.PRODUCTS: extracts(
            spark, shop.PRODUCTS, *[(1, f"P{n}", "Mug", "Tea", 1.0) for n in range(4)]
        ),
        shop.ORDERS: extracts(spark, shop.ORDERS, *orders),
    }


def spy_on_scd2_target(monkeypatch, operator_name: str, describe) -> list:
    """Patch an SCD Type 2 operator and return a list that records describe(target_df) for each call."""
    descriptions = []
    original = getattr(star, operator_name)

    def spy(periods_df, target_df, *args):
        descriptions.append(describe(target_df))
        return original(periods_df, target_df, *args)

    monkeypatch.setattr(star, operator_name, spy)
    return descriptions


def make_price_update(spark, week: int, product_id: str = "P0") -> dict:
    row = (week, product_id, "Mug", "Tea", float(week))
    return {
        shop.PRODUCTS: extracts(spark, shop.PRODUCTS, row, first_row_id=1000 * week)
    }


def max_shuffle_rows_per_task(spark, folder: Path, monkeypatch, job) -> int:
    """Run a job on 4,000 orders with a tiny target task size and return the most shuffle records read by any task."""
    for source, df in make_small_deliveries(spark, 4000).items():
        df.coalesce(1).write.parquet(
            f"{folder}/{get_extract_table_name(source)}.parquet"
        )
    monkeypatch.setattr(resources, "TASK_BYTES", 4 << 10)
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    with settings(
        spark,
        {
            f"{coalesce_prefix}.minPartitionSize": "1",
            f"{coalesce_prefix}.parallelismFirst": "false",
        },
    ):
        task_metrics = collect_task_metrics(
            spark, folder, lambda: job(spark, str(folder)).collect()
        )
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def get_serialized_size(spark, value) -> int:
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    stream = spark._jvm.java.io.ObjectOutputStream(buffer)
    stream.writeObject(value)
    stream.close()
    return buffer.size()


def test_large_prefilter_bitmap_is_not_serialized_with_each_task(
    spark, without_broadcasts
):
    target_df = spark.range(990_000, 1_100_000)
    batch_df = spark.range(1_000_000)
    filtered_df = joins.prefilter_by_batch_keys(target_df, batch_df, ["id"])
    retained_ids = {row.id for row in filtered_df.collect()}
    assert retained_ids >= set(range(990_000, 1_000_000)) and len(retained_ids) < 12_000
    assert (
        get_serialized_size(
            spark, filtered_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 100_000
    )


def test_large_write_is_split_into_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resources, "TASK_BYTES", 256 << 10)
    spark.range(600_000).selectExpr("xxhash64(id) AS key").write.parquet(
        str(tmp_path / "input")
    )
    keys_df = spark.read.parquet(str(tmp_path / "input")).distinct()
    table = Table(spark, str(tmp_path / "keys"))
    task_metrics = collect_task_metrics(spark, tmp_path, lambda: table.append(keys_df))
    records_written = [
        task["Output Metrics"]["Records Written"] for task in task_metrics
    ]
    assert sum(records_written) == 600_000 and max(records_written) < 60_000


def test_session_config_is_restored_when_outermost_bounded_context_exits(spark):
    with settings(
        spark, {resources.SCAN_BYTES_KEY: "1m", resources.SHUFFLE_BYTES_KEY: "1g"}
    ):
        original_conf = spark.conf.getAll
        with pytest.raises(KeyError), resources.bounded(spark.range(1)):
            with resources.bounded(spark.range(1)):
                assert spark.conf.get(resources.SCAN_BYTES_KEY) == "1m"
            assert spark.conf.get(resources.SHUFFLE_BYTES_KEY) == str(
                resources.TASK_BYTES
            )
            raise KeyError
        assert spark.conf.getAll == original_conf


def test_link_validation_against_large_hubs_does_not_shuffle_hashes(spark, tmp_path):
    for table, key in {
        "orders": "o_orderkey",
        "part": "p_partkey",
        "supplier": "s_suppkey",
    }.items():
        spark.range(5000).toDF(key).withColumn("note", F.lit("")).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    line_items_df = spark.range(5000).selectExpr(
        "id AS l_orderkey", "id + 2 AS l_partkey", "nullif(id, 7) AS l_suppkey"
    )
    line_items_df.write.parquet(f"{tmp_path}/lineitem.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        links_df = declared_model_load(spark, str(tmp_path))
        assert "SortMergeJoin" not in get_executed_plan(links_df)
        assert {
            row.l_orderkey for row in links_df.collect() if not row.in_all_hubs
        } == {7, 4998, 4999}


def test_vault_change_gate_bounds_shuffle_rows_per_task(spark, tmp_path, monkeypatch):
    assert (
        max_shuffle_rows_per_task(spark, tmp_path, monkeypatch, vault_change_gate) < 900
    )
