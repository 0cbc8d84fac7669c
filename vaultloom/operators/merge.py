"""Compare source and target rows by key to produce a change set that can be merged into a table.

Key columns must be non-null unless they are listed in `nullable`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.operators.joins import (
    prefilter_by_batch_keys,
    key_join_condition,
    with_missing_columns,
)

CHANGE_TYPE_COLUMN = "_change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def compute_inserts(
    source_df: DataFrame, target_df: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key does not exist in the target."""
    if target_df is None:
        return source_df
    target_keys = prefilter_by_batch_keys(target_df.select(*key), source_df, key)
    return source_df.alias("new").join(
        target_keys.alias("old"), key_join_condition(key), "left_anti"
    )


def compute_upserts(
    source_df: DataFrame,
    target_df: DataFrame | None,
    key: Sequence[str],
    order_by: Sequence[str],
    earliest_wins: bool = False,
    nullable: Sequence[str] = (),
    batch: DataFrame | None = None,
) -> DataFrame:
    """Return the source rows that are new or sort after the target row by `order_by` (before it if `earliest_wins`).

    `source_df` must have one row per key. `batch` is a cheaper DataFrame to read that contains all the source keys.
    """
    if target_df is None:
        return source_df
    batch = source_df if batch is None else batch
    non_nullable_key = [name for name in key if name not in nullable]
    target_keys = prefilter_by_batch_keys(
        target_df.select(*key, F.struct(*order_by).alias("_order")),
        batch,
        non_nullable_key,
    )
    old_order = F.col("_order")
    new_order = F.struct(*[f"new.{name}" for name in order_by])
    change_type = F.when(old_order.isNull(), INSERT).when(
        new_order < old_order if earliest_wins else new_order > old_order, UPDATE
    )
    return _changed(
        source_df.alias("new").join(
            target_keys.alias("old"), key_join_condition(key, nullable), "left"
        ),
        ["new.*"],
        change_type,
    )


def compute_change_set(
    source_df: DataFrame,
    target_df: DataFrame | None,
    key: Sequence[str],
    keep: Sequence[str] = (),
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Return the inserts, updates and deletes that make `target_df` match `source_df`; both must have one row per key.

    Deletes carry the target values. Columns in `keep` are not compared and retain their target value.
    """
    if target_df is None:
        return source_df
    old_df = with_missing_columns(target_df, dict(source_df.dtypes)).withColumn(
        "_stored", F.lit(True)
    )
    new_df = source_df.withColumn("_wanted", F.lit(True))
    is_unchanged = F.expr(
        " AND ".join(
            f"old.`{name}` <=> new.`{name}`"
            for name in source_df.columns
            if name not in keep
        )
    )
    change_type = (
        F.when(F.col("_stored").isNull(), INSERT)
        .when(F.col("_wanted").isNull(), DELETE)
        .when(~is_unchanged, UPDATE)
    )
    output_columns = [
        F.expr(
            f"IF({'_stored' if name in keep else '_wanted IS NULL'}, old.`{name}`, new.`{name}`) AS `{name}`"
        )
        for name in source_df.columns
    ]
    return _changed(
        new_df.alias("new").join(
            old_df.alias("old"), key_join_condition(key, nullable), "full"
        ),
        output_columns,
        change_type,
    )


def _changed(
    joined_df: DataFrame, output_columns: Sequence[Column | str], change_type: Column
) -> DataFrame:
    return joined_df.select(
        *output_columns, change_type.alias(CHANGE_TYPE_COLUMN)
    ).filter(f"{CHANGE_TYPE_COLUMN} IS NOT NULL")
