"""As-of joins, point-in-time (PIT) tables and daily snapshots."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.instants import timestamp_array
from vaultloom.model import PointInTime, Satellite
from vaultloom.operators import history
from vaultloom.operators.joins import skew_aware_join, key_join_condition
from vaultloom.operators.vault import VaultRows, get_skew_profile_rows

# Snapshot timestamps are sent to the executors as literals in the query plan, so their number is capped.
MAX_SNAPSHOT_TIMESTAMPS = 10_000


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: Sequence[str],
    as_of: Column,
    start_column: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the version of its key that was valid at `as_of`. No row is dropped or duplicated.

    `versions_df` has the key, `load_ts` and the columns to add; its `load_ts` is renamed to `start_column`.
    """
    periods_df = _with_validity_periods(versions_df, key, start_column)
    return skew_aware_join(
        df,
        periods_df,
        key,
        "left",
        where=_is_valid_at(as_of, start_column),
        profile=profile,
    ).drop("_until")


def build_point_in_time(vault: VaultRows, table: PointInTime) -> DataFrame:
    """Build one row per hub key and snapshot time (`ref_ts`), with each satellite's attributes and `<satellite>_ts`."""
    key = table.hub.key
    hub_keys = vault[table.hub].select(*key, table.hub.entity.hash_key)
    # A hub has no hot keys. Repartition before exploding the timestamps so that only the hub keys are shuffled.
    pit_df = hub_keys.repartition(*key).withColumn(
        "ref_ts", F.explode(timestamp_array(table.instants))
    )
    for satellite in table.satellites:
        start_column = f"{satellite.name}_ts"
        periods_df = _with_validity_periods(vault[satellite], key, start_column).alias(
            "old"
        )
        joined_df = pit_df.alias("new").join(
            periods_df,
            key_join_condition(key) & _is_valid_at(F.col("ref_ts"), start_column),
            "left",
        )
        pit_df = joined_df.select(
            "new.*", start_column, *[f"old.`{name}`" for name in satellite.attributes]
        )
    return pit_df


def build_version_pointers(
    vault: VaultRows,
    driving_satellite: Satellite,
    related_satellites: Sequence[Satellite],
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Find the versions of `driving_satellite`, and of the keys it references, that were valid at each timestamp.

    Only keys and `<entity>_version_ts` are kept, which is enough to fetch any attribute with an equi-join.
    """
    foreign_keys = [
        column for satellite in related_satellites for column in satellite.key
    ]
    periods_df = vault[driving_satellite].select(
        *driving_satellite.key,
        *foreign_keys,
        "load_ts",
        history.next_timestamp(driving_satellite.key).alias("_until"),
    )
    pointers_df = (
        periods_df.withColumn("ref_ts", F.explode(timestamp_array(timestamps)))
        .filter("load_ts <= ref_ts AND (_until IS NULL OR ref_ts < _until)")
        .withColumnRenamed("load_ts", f"{driving_satellite.entity.name}_version_ts")
        .drop("_until")
    )
    for satellite in related_satellites:
        versions_df = vault[satellite].select(*satellite.key, "load_ts")
        start_column = f"{satellite.entity.name}_version_ts"
        pointers_df = as_of_join(
            pointers_df,
            versions_df,
            satellite.key,
            F.col("ref_ts"),
            start_column,
            get_skew_profile_rows(vault, driving_satellite),
        )
    return pointers_df


def build_daily_snapshots(
    versions_df: DataFrame,
    key: Sequence[str],
    attributes: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Build one row per key and `ref_date` with the version valid at 00:00; `is_known` is false before the first version.

    Each version is exploded into its own dates, which avoids joining or shuffling a calendar table.
    """
    first_snapshot_date = F.date_add(
        F.expr("load_ts - INTERVAL 1 MICROSECOND").cast("date"), 1
    )
    periods_df = versions_df.withColumn("_from", first_snapshot_date).withColumns(
        {
            "_until": F.lead("_from").over(history.history_window(key)),
            "_is_first": history.is_first(key),
        }
    )
    period_start = F.greatest(
        F.when(~F.col("_is_first"), F.col("_from")), F.lit(start_date)
    )
    period_end = F.least(F.date_sub("_until", 1), F.lit(end_date))
    daily_df = periods_df.filter(period_start <= period_end).withColumn(
        "ref_date", F.explode(F.sequence(period_start, period_end))
    )
    is_known = F.col("ref_date") >= F.col("_from")
    attribute_columns = [
        F.when(is_known, F.col(name)).alias(name) for name in attributes
    ]
    return daily_df.select(
        *key, "ref_date", is_known.alias("is_known"), *attribute_columns
    )


def collect_distinct_timestamps(
    dates_df: DataFrame, column: str = "ref_ts"
) -> tuple[datetime, ...]:
    """Collect the distinct timestamps from a table of reporting dates."""
    rows = dates_df.select(column).distinct().take(MAX_SNAPSHOT_TIMESTAMPS + 1)
    if len(rows) > MAX_SNAPSHOT_TIMESTAMPS:
        raise ValueError(
            f"more than {MAX_SNAPSHOT_TIMESTAMPS} instants: build several tables, or a daily calendar"
        )
    return tuple(row[column] for row in rows)


def _with_validity_periods(
    versions_df: DataFrame, key: Sequence[str], start_column: str
) -> DataFrame:
    return versions_df.withColumn(
        "_until", history.next_timestamp(key)
    ).withColumnRenamed("load_ts", start_column)


def _is_valid_at(as_of: Column, start_column: str) -> Column:
    return (F.col(start_column) <= as_of) & (
        F.col("_until").isNull() | (as_of < F.col("_until"))
    )
