"""Publish dimensions and facts to a catalog database for BI tools."""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from vaultloom.model import Dimension, Fact
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import map_concurrently
from vaultloom.sources.table import PART, WRITE, Table

COPY_PREFIX = "published_"
# Database for the external tables that back the published views.
STORAGE_DATABASE = "vaultloom"


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Publish the star schema as views. No rows are copied, and each later load repoints them to its committed result."""

    def publish_view(table: Dimension | Fact) -> None:
        target = warehouse.table(table)
        _drop_copy(warehouse.spark, f"`{database}`.`{table.name}`")
        _create_view(warehouse, database, target)
        target.mark({"views": sorted({database, *_get_view_databases(target)})})

    map_concurrently(
        warehouse.spark, publish_view, warehouse.model.of_kind(Dimension, Fact)
    )


def publish_tables(warehouse: Warehouse, database: str) -> None:
    """Publish the star schema as plain Parquet copies, which remain unchanged until republished."""
    names = [table.name for table in warehouse.model.of_kind(Dimension, Fact)]
    map_concurrently(
        warehouse.spark, partial(_publish_copy, warehouse, database), names
    )


def refresh_views(warehouse: Warehouse, table: Table) -> None:
    """Repoint a table's views, if any, to its current partitions."""
    for database in _get_view_databases(table):
        _create_view(warehouse, database, table)


def purge_old_snapshots(warehouse: Warehouse) -> list[str]:
    """Refresh all views and copies, purge every table's old snapshots, and return stale folders left by earlier runs."""

    def refresh(table: Table) -> None:
        refresh_views(warehouse, table)
        if table.name.startswith(COPY_PREFIX):
            _publish_copy(
                warehouse,
                table.contents.marks["database"],
                table.contents.marks["table"],
            )

    tables = warehouse.stored_tables()
    map_concurrently(warehouse.spark, refresh, tables)
    return sorted(
        folder
        for stale_folders in map_concurrently(warehouse.spark, Table.purge, tables)
        for folder in stale_folders
    )


def _get_view_databases(table: Table) -> list[str]:
    return table.contents.marks.get("views", [])


def _create_view(warehouse: Warehouse, database: str, table: Table) -> None:
    """Create or replace, in one statement, a view that selects the table's current partitions from an external table."""
    spark, snapshot = warehouse.spark, table.contents
    column_types = {**snapshot.columns, WRITE: "string", PART: "string"}
    schema_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
    external_table = f"{STORAGE_DATABASE}.`{table.name}_{hashlib.sha256(f'{table.path} {schema_ddl}'.encode()).hexdigest()[:16]}`"
    for name in (database, STORAGE_DATABASE):
        _create_database(warehouse, name)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}) USING parquet
        PARTITIONED BY ({", ".join(snapshot.layout.levels)}) LOCATION {_to_sql_literal(table.path)}
    """)
    catalog_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    if new_partitions := snapshot.folders.keys() - catalog_partitions:
        spark.sql(
            f"ALTER TABLE {external_table} ADD {' '.join(_format_partition_specs(new_partitions))}"
        )
    spark.sql(f"""
        CREATE OR REPLACE VIEW `{database}`.`{table.name}` AS
        SELECT {", ".join(f"`{name}`" for name in snapshot.columns)} FROM {external_table}
        WHERE {snapshot.layout.folder_of_row} IN ({", ".join(map(_to_sql_literal, snapshot.folders)) or "NULL"})
    """)
    if stale_partitions := catalog_partitions - snapshot.folders.keys():
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(_format_partition_specs(stale_partitions))}"
        )


def _publish_copy(warehouse: Warehouse, database: str, table: str) -> None:
    """Copy the table if it has changed, and point the catalog at the copy once it is complete."""
    spark = warehouse.spark
    original = warehouse.table(table)
    copy = warehouse.table(f"{COPY_PREFIX}{database}_{table}")
    metadata = {
        "database": database,
        "table": table,
        "change_no": original.contents.number,
    }
    if copy.contents.marks != metadata:
        copy.overwrite(original.read(), metadata)
    qualified_name = f"`{database}`.`{table}`"
    _create_database(warehouse, database)
    _drop_copy(spark, qualified_name)
    spark.sql(f"DROP VIEW IF EXISTS {qualified_name}")
    if database in _get_view_databases(original):
        original.mark(
            {"views": sorted(set(_get_view_databases(original)) - {database})}
        )
    folder = next(iter(copy.contents.folders), "empty")
    spark.catalog.createTable(
        qualified_name, f"{copy.path}/{folder}", "parquet", copy.read().schema
    )


def _create_database(warehouse: Warehouse, name: str) -> None:
    location = _to_sql_literal(f"{warehouse.root}/_catalog/{name}")
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {location}")


def _drop_copy(spark: SparkSession, name: str) -> None:
    """Drop a published copy from the catalog. Raise for a managed table, since dropping it would delete its files."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type == "MANAGED":
        raise FileExistsError(
            f"{name} is a managed table that this warehouse did not publish"
        )
    if table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")


def _format_partition_specs(folders: Iterable[str]) -> list[str]:
    specs = (
        [segment.split("=") for segment in folder.split("/")]
        for folder in sorted(folders)
    )
    return [
        f"PARTITION ({', '.join(f'{name} = {_to_sql_literal(value)}' for name, value in spec)})"
        for spec in specs
    ]


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
