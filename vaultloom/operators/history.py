"""Deduplication and change detection for building per-key history from source rows.

A key may occur any number of times. `get_latest_per_load` and `latest` reduce a hot key's rows map-side
before the shuffle, so downstream windows see at most one row per key and load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vaultloom.functions.hashing import all_not_null
from vaultloom.operators.joins import repartition_unless_skewed, skew_aware_join

# Columns giving a row's position within its load: `row_id` for typed extracts, `file_id` and `line_no` for CSV.
POSITION_COLUMNS = ("row_id", "file_id", "line_no")


def position(df: DataFrame) -> list[str]:
    """Return the columns of `df` that order its rows within a load."""
    return [name for name in POSITION_COLUMNS if name in df.columns]


def get_latest_per_load(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the last row per key and load. Without position columns, rows are ordered by attribute values."""
    by_key = repartition_unless_skewed(df.filter(all_not_null(key)), key)
    return _keep_max_per_group(
        by_key, [*key, "load_ts"], position(df) or attributes
    ).select(*key, "load_ts", *attributes)


def latest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the last row of each key's most recent load."""
    return _keep_max_per_group(
        df.filter(all_not_null(key)), key, ["load_ts", *position(df)]
    )


def build_versions(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row for each load in which a key was new or changed, including reversions to earlier values."""
    return drop_unchanged_rows(
        get_latest_per_load(df, key, attributes), key, attributes
    )


def build_multi_active_versions(
    raw: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Build a history in which all of a key's distinct rows in a load are active, not just the last one.

    The full row set is kept, with its size as `n_active`, for each load in which it differs from the previous set.
    Sets are compared by counting the members also in the key's previous load, so no set has to be collected.
    """
    members = raw.filter(all_not_null(key)).select(*key, "load_ts", *attributes)
    deduplicated = repartition_unless_skewed(members, key).distinct()
    with_last_seen = deduplicated.withColumn(
        "_seen", F.lag("load_ts").over(history_window([*key, *attributes]))
    )
    set_summaries = with_last_seen.groupBy(*key, "load_ts").agg(
        F.count("*").alias("n_active"),
        F.when(F.count("_seen") == F.count("*"), F.min("_seen")).alias("_all_seen"),
    )
    previous_set = F.lag(F.struct("load_ts", "n_active")).over(history_window(key))
    is_unchanged = F.struct(F.col("_all_seen").alias("load_ts"), "n_active").eqNullSafe(
        previous_set
    )
    changed = (
        set_summaries.withColumn("_same", is_unchanged)
        .filter("NOT _same")
        .drop("_same", "_all_seen")
    )
    return skew_aware_join(deduplicated, changed, [*key, "load_ts"], profile=members)


def drop_unchanged_rows(
    states: DataFrame,
    key: Sequence[str],
    attributes: Sequence[str],
    ts_column: str = "load_ts",
) -> DataFrame:
    """Drop rows whose attributes match the key's previous row. Expects one row per key and timestamp."""
    return (
        states.withColumn("_changed", is_change(key, attributes, ts_column))
        .filter("_changed")
        .drop("_changed")
    )


def is_change(
    key: Sequence[str], attributes: Sequence[str], ts_column: str = "load_ts"
) -> Column:
    """Flag each key's first row and rows that differ from the previous one. Nulls and NaN compare equal to themselves."""
    values = F.struct(*attributes)
    return ~values.eqNullSafe(F.lag(values).over(history_window(key, ts_column)))


def is_first(key: Sequence[str], ts_column: str = "load_ts") -> Column:
    """Flag each key's earliest row."""
    return F.row_number().over(history_window(key, ts_column)) == 1


def next_timestamp(key: Sequence[str], ts_column: str = "load_ts") -> Column:
    """Return the timestamp of the key's next row, or null for its last row."""
    return F.lead(ts_column).over(history_window(key, ts_column))


def history_window(key: Sequence[str], ts_column: str = "load_ts") -> WindowSpec:
    """Return a window partitioned by key and ordered by ascending timestamp."""
    return Window.partitionBy(*key).orderBy(ts_column)


def _keep_max_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Spark plans "row_number = 1" as a group limit on both sides of the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(*[F.desc(name) for name in order_by])
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
