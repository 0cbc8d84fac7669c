"""Cluster rows into files so that readers can use min/max statistics for data skipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each column is split into at most 2 ** MAX_BITS ranges, with bounds estimated from ROWS_PER_RANGE sampled rows each.
MAX_BITS = 12
ROWS_PER_RANGE = 50


def cluster_by_range(
    df: DataFrame,
    columns: Sequence[str],
    n_files: int,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Sort rows into non-overlapping range partitions, so that all rows with the same value share a file.

    `partition_columns` are the columns by which the writer splits each range into separate files.
    """
    return df.repartitionByRange(n_files, *columns).sortWithinPartitions(
        *partition_columns, *columns
    )


def cluster_evenly(
    df: DataFrame,
    columns: Sequence[str],
    n_files: int | None = None,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Sort rows into equally sized range partitions; a very frequent value spans several consecutive files."""
    range_exprs = [*columns, F.xxhash64(*df.columns)]
    partitioned_df = (
        df.repartitionByRange(n_files, *range_exprs)
        if n_files
        else df.repartitionByRange(*range_exprs)
    )
    return partitioned_df.sortWithinPartitions(*partition_columns, *columns)


def cluster_by_z_order(
    df: DataFrame,
    columns: Sequence[str],
    n_rows: int,
    n_files: int,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Z-order the rows so that every file covers a narrow range of each column."""
    bits = min(MAX_BITS, 62 // len(columns), n_files.bit_length() // len(columns) + 3)
    return cluster_evenly(
        with_z_value(df, columns, n_rows, bits), ["z_value"], n_files, partition_columns
    ).drop("z_value")


def with_z_value(
    df: DataFrame, columns: Sequence[str], n_rows: int, bits: int
) -> DataFrame:
    """Add `z_value` by interleaving the bits of each value's rank among 2 ** `bits` quantile ranges.

    Using ranks supports any orderable type as well as skewed distributions. Each rank is found by a binary
    search over the range bounds, which yields one bit per step. Nulls rank first.
    """
    bounds = _compute_range_bounds(df, columns, n_rows, 1 << bits)
    rank_columns = {name: f"_rank_{index}" for index, name in enumerate(bounds)}
    df = df.withColumns(
        {
            "z_value": F.lit(0).cast("bigint"),
            **dict.fromkeys(rank_columns.values(), F.lit(0)),
        }
    )
    for bit in reversed(range(bits)):
        z_value, rank_updates = F.col("z_value"), {}
        for name, rank_column in rank_columns.items():
            in_upper_half = F.coalesce(
                F.col(name) >= bounds[name][F.col(rank_column) + (1 << bit)],
                F.lit(False),
            ).cast("int")
            rank_updates[rank_column] = F.col(rank_column) + F.shiftleft(
                in_upper_half, bit
            )
            z_value = F.shiftleft(z_value, 1) + in_upper_half
        df = df.withColumns({**rank_updates, "z_value": z_value})
    return df.drop(*rank_columns.values())


def _compute_range_bounds(
    df: DataFrame, columns: Sequence[str], n_rows: int, n_ranges: int
) -> dict:
    """Map each column to an array of its range lower bounds, skipping columns with no non-null sampled values."""
    fraction = min(1.0, ROWS_PER_RANGE * n_ranges / max(n_rows, 1))
    sampled_rows = df.select(*columns).sample(fraction=fraction, seed=0).collect()
    bounds = {}
    for name in columns:
        if values := sorted(row[name] for row in sampled_rows if row[name] is not None):
            lower_bounds = [
                values[index * len(values) // n_ranges] for index in range(n_ranges)
            ]
            bounds[name] = F.lit(lower_bounds).cast(
                f"array<{df.schema[name].dataType.simpleString()}>"
            )
    return bounds
