"""Business vault tables derived from the raw vault, such as change logs, temporal histories and bridges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.hashing import all_not_null, hash_key
from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.text import normalize_text
from vaultloom.model import Hub, Link
from vaultloom.operators import history
from vaultloom.operators.joins import (
    repartition_unless_skewed,
    skew_aware_join,
    union_all,
)
from vaultloom.operators.vault import VaultRows, get_skew_profile_rows


def build_change_log(
    states: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute change, with the old and new values as strings.

    Expects one row per key and load. `is_reversal` flags a change back to an earlier value. Every window's
    partitioning includes the key, so only one shuffle is needed.
    """
    multi_load = states.withColumn(
        "_n", F.count("*").over(Window.partitionBy(*key))
    ).filter("_n > 1")
    attribute_map = F.map_from_arrays(
        F.lit(list(attributes)),
        F.array(*[F.col(name).cast("string") for name in attributes]),
    )
    unpivoted = multi_load.select(
        *key, "load_ts", F.explode(attribute_map).alias("attribute_name", "new_value")
    )
    attribute_window = history.history_window([*key, "attribute_name"])
    value_window = history.history_window([*key, "attribute_name", "new_value"])
    compared = unpivoted.withColumns(
        {
            "_is_first": F.row_number().over(attribute_window) == 1,
            "old_value": F.lag("new_value").over(attribute_window),
            "is_reversal": F.row_number().over(value_window) > 1,
        }
    )
    changed = compared.filter("NOT _is_first AND NOT old_value <=> new_value")
    return changed.select(
        *key, "load_ts", "attribute_name", "old_value", "new_value", "is_reversal"
    )


def build_link_effectivity(raw: DataFrame, link: Link) -> DataFrame:
    """Build end-exclusive effectivity intervals for a link, using its source's business key as the driving key."""
    driving_key = link.entity.key
    versions = history.build_versions(
        raw, driving_key, [column for column in link.key if column not in driving_key]
    )
    return (
        versions.withColumn("effective_to", history.next_timestamp(driving_key))
        .withColumn("is_current", F.col("effective_to").isNull())
        .withColumnRenamed("load_ts", "effective_from")
    )


def build_bitemporal_history(
    raw: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return each version with its valid time at the source (`valid_`) and arrival-based transaction time (`known_`).

    Only arrivals that change a key's values within a load are kept. Each is exploded across all loads of its key, which
    costs one history per such arrival and avoids a self-join. Keys with a single load skip these sorts, since each
    arrival simply supersedes the previous one.
    """
    arrival_window = history.history_window([*key, "load_ts"], "arrived_at")
    values = F.struct(*attributes)
    by_key = repartition_unless_skewed(
        raw.filter(all_not_null(key)).select(
            *key, "load_ts", "arrived_at", "row_id", *attributes
        ),
        key,
    )
    arrivals = by_key.select(
        *key,
        "load_ts",
        "arrived_at",
        F.max_by(values, "row_id").over(arrival_window).alias("_said")
    )
    changes = history.drop_unchanged_rows(
        arrivals, [*key, "load_ts"], ["_said"], "arrived_at"
    )
    with_loads = changes.withColumn(
        "_loads", F.collect_set("load_ts").over(Window.partitionBy(*key))
    )
    single_load = with_loads.filter("size(_loads) = 1")
    multi_load = with_loads.filter("size(_loads) > 1")
    exploded = multi_load.withColumnRenamed("load_ts", "_own").withColumn(
        "load_ts", F.explode("_loads")
    )
    grid = exploded.groupBy(*key, "load_ts", "arrived_at").agg(
        F.expr("max(IF(load_ts = _own, _said, NULL)) AS _said")
    )
    forward_filled = grid.withColumn(
        "_said", F.last("_said", ignorenulls=True).over(arrival_window)
    ).filter("_said IS NOT NULL")

    arrival_key = [*key, "arrived_at"]
    versions = forward_filled.withColumn(
        "_since", F.when(history.is_change(arrival_key, ["_said"]), F.col("load_ts"))
    )
    later_loads_window = (
        Window.partitionBy(*arrival_key)
        .orderBy(F.desc("load_ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_valid_to = versions.withColumn(
        "valid_to", F.min("_since").over(later_loads_window)
    )
    multi_load_intervals = history.drop_unchanged_rows(
        with_valid_to, [*key, "load_ts"], ["_since", "valid_to", "_said"], "arrived_at"
    )
    single_load_intervals = single_load.withColumns(
        {"_since": F.col("load_ts"), "valid_to": F.lit(None)}
    )
    return union_all(
        intervals.withColumn("known_to", F.lead("arrived_at").over(arrival_window))
        .filter("_since IS NOT NULL")
        .selectExpr(
            *key,
            "load_ts AS valid_from",
            "arrived_at AS known_from",
            "valid_to",
            "known_to",
            "_said.*"
        )
        for intervals in (multi_load_intervals, single_load_intervals)
    )


def find_spelling_variants(vault: VaultRows, hub: Hub) -> DataFrame:
    """Find hub keys that differ from another only in case or surrounding spaces.

    `master_key` is the earliest loaded variant, with ties broken by the smallest key.
    """
    [key_column] = hub.key
    normalized_key = F.coalesce(normalize_text(key_column), F.lit("")).alias("_folded")
    keys = vault[hub].select(
        F.col(key_column).alias("business_key"), "load_ts", normalized_key
    )
    groups = keys.groupBy("_folded").agg(
        F.min(F.struct("load_ts", "business_key"))["business_key"].alias("master_key"),
        F.count("*").alias("n_spellings"),
    )
    profile = get_skew_profile_rows(vault, hub).select(normalized_key)
    return skew_aware_join(
        keys, groups.filter("n_spellings > 1"), ["_folded"], profile=profile
    ).drop("_folded")


def build_load_calendar(df: DataFrame) -> DataFrame:
    """Number the loads and add the next load's timestamp. The unpartitioned window sees only one row per load."""
    load_window = Window.orderBy("load_ts")
    calendar_columns = {
        "load_no": F.row_number().over(load_window),
        "next_load_ts": F.lead("load_ts").over(load_window),
    }
    return df.select("load_ts").distinct().withColumns(calendar_columns)


def find_presence_intervals(
    df: DataFrame, key: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Find the runs of consecutive loads in which each key appears in a full-snapshot source (gaps and islands)."""
    key_loads = skew_aware_join(
        df.filter(all_not_null(key)).select(*key, "load_ts"), calendar, ["load_ts"]
    ).distinct()
    island_id = F.col("load_no") - F.row_number().over(history.history_window(key))
    intervals = (
        key_loads.withColumn("_run", island_id)
        .groupBy(*key, "_run")
        .agg(
            F.min("load_ts").alias("listed_from"),
            F.max("load_ts").alias("last_seen"),
            F.count("*").alias("n_loads"),
            F.max_by("next_load_ts", "load_no").alias("dropped_at"),
        )
    )
    return intervals.drop("_run")


def build_bridge(
    vault: VaultRows, hubs: Sequence[Hub], link: Link, next_link: Link, as_of: datetime
) -> DataFrame:
    """Build a bridge table as of a timestamp, connecting the hubs through `link` and, where it matches, `next_link`.

    `next_link` has all the keys of `link` plus additional ones, which are null for paths without a match.
    """
    is_loaded = F.col("load_ts") <= timestamp_literal(as_of)
    loaded_keys = {
        table: vault[table].filter(is_loaded).select(*table.key)
        for table in (*hubs, link, next_link)
    }
    matched = skew_aware_join(
        loaded_keys[next_link],
        loaded_keys[link],
        link.key,
        "left_semi",
        profile=get_skew_profile_rows(vault, next_link),
    )
    unmatched = loaded_keys[link].join(
        loaded_keys[next_link].select(*link.key).distinct(), list(link.key), "left_anti"
    )
    paths = union_all([matched, unmatched]).filter(all_not_null(link.key))
    for hub in hubs:
        paths = skew_aware_join(
            paths,
            loaded_keys[hub],
            hub.key,
            "left_semi",
            profile=get_skew_profile_rows(vault, link),
        )
    return paths.withColumns(
        {entity.hash_key: hash_key(paths, entity.key) for entity in next_link.entities}
    )
