"""Data quality checks on source rows, before and after loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import DELIMITER, all_not_null, to_canonical_string
from vaultloom.model import Hub, Link, Satellite, Source, VaultTable
from vaultloom.operators import history
from vaultloom.operators.joins import repartition_unless_skewed, union_all
from vaultloom.operators.vault import VaultRows, build_hash_columns
from vaultloom.resources import bounded

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


class AuditError(Exception):
    """Raised when data violates a constraint that the warehouse depends on."""


def assert_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `AuditError` with an example row if there are any violations."""
    # Violations are rare. An ordered limit takes one pass, whereas a plain limit would scan partitions incrementally.
    with bounded(violations):
        example = violations.orderBy(*violations.columns).first()
    if example:
        raise AuditError(f"{message}, such as {example.asDict()}")


def compute_load_quality(df: DataFrame, source: Source) -> DataFrame:
    """Count the rows, keys, null keys, late arrivals, duplicates and conflicting keys in each load."""
    has_key = all_not_null(source.key)
    by_key = repartition_unless_skewed(df, ["load_ts", *source.key])
    variants = by_key.groupBy("load_ts", *source.columns).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.expr(f"arrived_at > load_ts + {LATE_ARRIVAL_THRESHOLD}")).alias(
            "n_late"
        ),
    )
    key_counts = variants.groupBy("load_ts", *source.key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_late").alias("n_late"),
        F.count("*").alias("n_variants"),
    )
    return key_counts.groupBy("load_ts").agg(
        F.sum("n_rows").alias("n_rows"),
        _sum_if(~has_key, F.col("n_rows")).alias("n_keyless"),
        F.sum("n_late").alias("n_late"),
        F.count_if(has_key).alias("n_keys"),
        _sum_if(has_key, F.col("n_rows") - F.col("n_variants")).alias("n_repeats"),
        F.count_if(has_key & (F.col("n_variants") > 1)).alias("n_conflicts"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, distinct, blank and padded values, and the occurrences of its most frequent value.

    Only counts are reported, so profiling a PII column exposes no values.
    """
    schema = df.schema
    as_strings = df.select(
        *[
            to_canonical_string(name, schema[name].dataType).alias(name)
            for name in columns
        ]
    )
    value_counts = (
        as_strings.unpivot([], None, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    text, n_rows = F.col("text"), F.col("count")
    return value_counts.groupBy("column_name").agg(
        F.sum(n_rows).alias("n_rows"),
        _sum_if(text.isNull(), n_rows).alias("n_null"),
        F.count(text).alias("n_distinct"),
        _sum_if(F.trim(text) == "", n_rows).alias("n_blank"),
        _sum_if(~F.trim(text).isin("", text), n_rows).alias("n_padded"),
        F.max(F.when(text.isNotNull(), n_rows).otherwise(0)).alias("n_commonest"),
    )


def find_duplicate_grains(df: DataFrame, link: Link, strict: bool = False) -> DataFrame:
    """Find key combinations duplicated within a load, flagged as `conflicting` if their other values differ.

    With `strict`, any conflict raises `AuditError`.
    """
    source = link.source
    by_grain = repartition_unless_skewed(
        df.filter(all_not_null(source.key)), [*link.key, "load_ts"]
    )
    variants = by_grain.groupBy("load_ts", *source.columns).count()
    duplicates = (
        variants.groupBy(*link.key, "load_ts")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter("n_rows > 1")
        .withColumn("conflicting", F.col("n_variants") > 1)
    )
    if strict:
        assert_no_violations(
            duplicates.filter("conflicting"),
            f"{source.record_source} contradicts itself within a load",
        )
    return duplicates


def find_ambiguous_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the hash collisions that would occur if nulls were skipped and delimiters were not escaped."""
    tuple_counts = df.groupBy(*columns).count()
    hash_inputs = tuple_counts.groupBy(
        F.concat_ws(DELIMITER, *columns).alias("text")
    ).agg(F.count("*").alias("n_tuples"), F.sum("count").alias("n_rows"))
    return hash_inputs.filter("n_tuples > 1").select(
        F.sha2("text", 256).alias("plain_hash"), "n_tuples", "n_rows"
    )


def count_load_outcomes(staged: DataFrame, satellite: Satellite) -> DataFrame:
    """Return a single row counting the staged rows that a satellite load should quarantine, skip and insert."""
    key = satellite.key
    input_flags = staged.select(
        F.lit(1).alias("input"), (~all_not_null(key)).alias("keyless")
    )
    change_flags = history.get_latest_per_load(
        staged, key, satellite.attributes
    ).select(
        history.is_first(key).alias("first"),
        history.is_change(key, satellite.attributes).alias("stored"),
    )
    return input_flags.unionByName(change_flags, allowMissingColumns=True).selectExpr(
        "count(input) AS n_input",
        "count_if(keyless) AS n_quarantined",
        "count_if(NOT keyless) - count(stored) AS n_superseded",
        "count_if(first) AS n_first",
        "count_if(NOT stored) AS n_unchanged",
        "count_if(stored AND NOT first) AS n_changed",
    )


def count_rule_violations(
    vault: VaultRows, table: VaultTable, hubs: Sequence[Hub]
) -> DataFrame:
    """Count a vault table's total rows (`n_rows`) and violations (`n_broken`) for each integrity `rule`.

    Keys must be unique, hashes must match the row's values, each version must differ from the previous one, and
    every key referenced by a link or satellite must exist in its hub.
    """
    stored = vault[table]
    is_satellite = isinstance(table, Satellite)
    hashes = build_hash_columns(stored, table)
    hashes_match = F.array(*hashes) == F.array(*hashes.values())
    df = stored.select(
        *table.key,
        "load_ts",
        *(table.attributes if is_satellite else ()),
        hashes_match.alias("_ok"),
    )
    previous_load_ts = F.lag("load_ts").over(history.history_window(table.key))
    checks = {"hashes_match": F.col("_ok"), "unique_key": previous_load_ts.isNull()}
    if is_satellite:
        checks["unique_key"] = ~previous_load_ts.eqNullSafe(F.col("load_ts"))
        checks["real_change"] = history.is_change(table.key, table.attributes)
    violation_counts = [F.count_if(~F.col(rule)).alias(rule) for rule in checks]
    partial_counts = [
        df.withColumns(checks).agg(F.count("*").alias("n_rows"), *violation_counts)
    ]
    rules = list(checks)
    for hub in hubs:
        if hub is not table and hub.entity.hash_key in hashes:
            rules.append(f"in_{hub.name}")
            key = list(table.key_of(hub.entity))
            referenced_keys = (
                stored.filter(all_not_null(key))
                .groupBy(*key)
                .agg(F.count("*").alias("_n"))
            )
            orphans = referenced_keys.join(
                vault[hub].select(*hub.key).toDF(*key), key, "left_anti"
            )
            partial_counts.append(
                orphans.agg(F.zeroifnull(F.sum("_n")).alias(rules[-1]))
            )
    counts = union_all(partial_counts).agg(
        *[F.sum(name).alias(name) for name in ("n_rows", *rules)]
    )
    return counts.unpivot("n_rows", rules, "rule", "n_broken").select(
        "rule", "n_rows", "n_broken"
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
