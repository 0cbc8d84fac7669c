"""Shared job helpers for reading extracts, splitting them into two batches and persisting tables built from them."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import Declared, Dimension, Fact, Source, VaultTable, VersionLog
from vaultloom.operators.merge import CHANGE_TYPE_COLUMN, INSERT
from vaultloom.operators.staging import stage
from vaultloom.operators.vault import (
    VaultRows,
    build_copartitioned_link,
    build_vault_rows,
)
from vaultloom.plans.star import merge_star_table
from vaultloom.plans.vault import merge_into_vault
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import map_concurrently
from vaultloom.sources.extracts import read_extracts
from vaultloom.sources.scratch import materialize

type Deliveries = dict[Source, DataFrame]

# The reporting year. Incremental jobs process the loads before December first, then the rest as a second batch.
YEAR = 2025
DECEMBER = datetime(YEAR, 12, 1)


def read_deliveries(warehouse: Warehouse, folder: str) -> Deliveries:
    """Read all extracts for each source in the warehouse's model."""
    return {
        source: read_extracts(warehouse.spark, folder, source)
        for source in warehouse.model.of_kind(Source)
    }


def split_deliveries_at(
    deliveries: Deliveries, cutoff: datetime, by: str = "load_ts"
) -> tuple[Deliveries, Deliveries]:
    """Split each source into rows before `cutoff` and rows at or after it."""
    is_before_cutoff = F.col(by) < timestamp_literal(cutoff)
    return (
        {source: df.filter(is_before_cutoff) for source, df in deliveries.items()},
        {source: df.filter(~is_before_cutoff) for source, df in deliveries.items()},
    )


def build_vault_warehouse(
    spark: SparkSession, folder: str, *tables: VaultTable | VersionLog
) -> Warehouse:
    """Create a temporary warehouse and load the given vault tables from all extracts."""
    warehouse = Warehouse.in_scratch(spark, *tables)
    merge_into_vault(warehouse, read_deliveries(warehouse, folder))
    return warehouse


def derive_vault_tables(
    spark: SparkSession, folder: str, tables: Sequence[VaultTable]
) -> VaultRows:
    """Build vault tables as lazy DataFrames over the masked extracts, for one-time use without persisting them."""
    staged_dfs = {
        source: stage(read_extracts(spark, folder, source), source)
        for source in {table.source for table in tables}
    }
    return staged_dfs | dict(
        zip(
            tables,
            map_concurrently(
                spark,
                lambda table: build_vault_rows(staged_dfs[table.source], table),
                tables,
            ),
        )
    )


def build_mart_warehouse(
    spark: SparkSession, folder: str, table: Dimension | Fact
) -> Warehouse:
    """Create a temporary warehouse with one dimension or fact, built from its hub or link and its satellites."""
    warehouse = Warehouse.in_scratch(spark, table)
    vault = derive_vault_tables(spark, folder, table.inputs)
    if isinstance(table, Fact):
        vault = {
            **vault,
            table.link: build_copartitioned_link(vault[table.link.source], table.link),
        }
    merge_star_table(warehouse.table(table), table, vault)
    return warehouse


def capture_change_set(
    warehouse: Warehouse, table: Declared, step: Callable[..., None], *args
) -> DataFrame:
    """Run a pipeline step on the warehouse and return the (possibly empty) change set it applied to `table`."""
    change_sets = {
        table: warehouse.read(table)
        .withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERT))
        .limit(0)
    }
    step(
        warehouse,
        *args,
        watch=lambda changed_table, changes: change_sets.update(
            {changed_table: materialize(changes)}
        ),
    )
    return change_sets[table]


def store(df: DataFrame, table_name: str) -> DataFrame:
    """Write a DataFrame to a new temporary table and read it back."""
    table = Warehouse.in_scratch(df.sparkSession).table(table_name)
    table.overwrite(df)
    return table.read()


def with_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the DataFrame's rows in a union."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")
