"""Time travel: read tables as of an earlier version or timestamp.

Versions correspond to loads. Satellites and SCD2 tables store their history with load timestamps, so time
travel is a filter, regardless of how many runs processed the loads.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import Dimension, Fact, VersionLog
from vaultloom.operators.joins import skew_aware_join, union_all
from vaultloom.operators.merge import compute_change_set
from vaultloom.operators.star import snapshot_as_of
from vaultloom.plans.warehouse import Warehouse


def log_versions(
    warehouse: Warehouse,
    version_log: VersionLog,
    source_df: DataFrame,
    since: datetime = datetime.min,
) -> None:
    """Record a version number and row counts for each load that inserted rows into the satellite.

    Call this after merging `source_df`. Loads before `since` are not recounted. The window sees only one row per load.
    """
    target = warehouse.table(version_log)
    is_recent = F.col("load_ts") >= timestamp_literal(since)
    stored_df = target.read_if_exists()
    source_counts_df = (
        source_df.filter(is_recent)
        .groupBy("load_ts")
        .agg(F.count_distinct(*version_log.satellite.key).alias("n_source_rows"))
    )
    insert_counts_df = (
        warehouse.read(version_log.satellite)
        .filter(is_recent)
        .groupBy("load_ts")
        .agg(F.count("*").alias("n_inserted"))
    )
    if stored_df is not None:
        source_counts_df = union_all(
            [
                source_counts_df,
                stored_df.select(*source_counts_df.columns).join(
                    source_counts_df, "load_ts", "left_anti"
                ),
            ]
        )
        insert_counts_df = union_all(
            [
                insert_counts_df,
                stored_df.select(*insert_counts_df.columns).filter(~is_recent),
            ]
        )
    cumulative_window = Window.orderBy("load_ts")
    versions_df = (
        insert_counts_df.join(source_counts_df, "load_ts", "left")
        .withColumn("table_version", F.count("*").over(cumulative_window) - 1)
        .withColumn(
            "operation", F.when(F.col("table_version") == 0, "WRITE").otherwise("MERGE")
        )
        .withColumn("n_total", F.sum("n_inserted").over(cumulative_window))
    )
    target.merge(compute_change_set(versions_df, stored_df, ["load_ts"]), ["load_ts"])


def read_version_history(warehouse: Warehouse, version_log: VersionLog) -> DataFrame:
    """Return a satellite's versions with their operation and row counts."""
    return warehouse.read(version_log).selectExpr(
        "table_version",
        "load_ts AS committed_at",
        "operation",
        "n_source_rows",
        "n_inserted",
        "n_total",
    )


def read_version(
    warehouse: Warehouse,
    version_log: VersionLog,
    version: int | None = None,
    timestamp: datetime | None = None,
) -> DataFrame:
    """Read a satellite as of `version` if given, otherwise as of `timestamp`, or in full if neither is given.

    The `table_version` column holds the version that inserted each row.
    """
    versions_df = warehouse.read(version_log).select("load_ts", "table_version")
    if version is not None:
        versions_df = versions_df.filter(F.col("table_version") <= version)
    elif timestamp is not None:
        versions_df = versions_df.filter(
            F.col("load_ts") <= timestamp_literal(timestamp)
        )
    satellite_df = warehouse.read(version_log.satellite).filter(
        F.col("load_ts") <= versions_df.agg(F.max("load_ts")).scalar()
    )
    return skew_aware_join(satellite_df, versions_df, ["load_ts"])


def read_as_of(
    warehouse: Warehouse, table: Dimension | Fact, timestamp: datetime
) -> DataFrame:
    """Return a snapshot of an SCD2 dimension or fact as of `timestamp`."""
    return snapshot_as_of(warehouse.read(table), timestamp)
