"""Skew-aware join and shuffle helpers for data in which one key holds a large share of the rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultloom.resources import UNKNOWN_SIZE_BYTES, estimate_shuffle_partitions
from vaultloom.session import SingleFlightCache, get_shuffle_partitions

# Hot keys are detected from a sample, in which counts below MIN_SAMPLE_OCCURRENCES could be noise. At most MAX_HOT_KEYS
# are salted; any further key holds under 0.1% of the rows and is left to adaptive query execution.
PROFILE_SAMPLE_FRACTION = 0.01
MIN_SAMPLE_OCCURRENCES = 10
MAX_HOT_KEYS = 1000
SALTS_PER_PARTITION = 4
# Skip hot key detection below this size, since a single task can easily process the whole table.
MIN_PROFILED_BYTES = 512 << 10
# Key sets too large to broadcast use a Bloom filter of about their stored size, in 64-byte blocks, capped at 4 MB.
# Above MAX_FILTERED_BYTES, false positives would let nearly every row through.
WORDS_PER_BLOCK = 8
MAX_FILTER_BLOCKS = 1 << 16
MAX_FILTERED_BYTES = 1 << 30

_profile_cache = SingleFlightCache()


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    profile: DataFrame | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to `lookup_df`, which has few rows per key.

    `how` is inner, left, left_semi or left_anti, and `where` is an additional join condition. If `lookup_df`
    is within the session's broadcast threshold, it is broadcast. Otherwise hot keys are salted across all
    partitions and their rows in `lookup_df` are replicated for each salt. Hot keys are detected in
    `profile`, a cheaper DataFrame with roughly the same key distribution as `rows`.

    The salt is a hash of the row's values, so partitioning is deterministic across task retries.
    `rows` should therefore still include the columns that distinguish rows with the same key.

    `n_partitions` sets the partition count of a shuffle join, for plans that are executed later, outside `bounded`.
    """
    join_columns = list(key)
    can_broadcast = fits_broadcast(lookup_df)
    profile = rows if profile is None else profile
    if can_broadcast:
        lookup_df = F.broadcast(lookup_df)
    elif hot_key_hashes := find_hot_key_hashes(profile, key):
        n_salts = max(
            SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
            estimate_shuffle_partitions(profile),
        )
        salts_per_key = F.when(
            F.xxhash64(*key).isin(hot_key_hashes), n_salts
        ).otherwise(1)
        rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), salts_per_key))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        join_columns.append("_salt")
    if n_partitions and not can_broadcast:
        rows = rows.repartition(n_partitions, *join_columns)
        lookup_df = lookup_df.repartition(n_partitions, *join_columns)
    aliases = {name: f"_other_{name}" for name in join_columns}
    condition = F.expr(
        " AND ".join(f"`{name}` = `{alias}`" for name, alias in aliases.items())
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined_df.drop("_salt", *aliases.values())


def flag_existing_keys(
    rows: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    flag_column: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's key exists in `existing_df`. Null keys never match."""
    keys = existing_df.select(*key).distinct().withColumn(flag_column, F.lit(True))
    return skew_aware_join(rows, keys, key, "left", profile=profile).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def find_missing_keys(rows: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the distinct keys in `rows` that are missing from `existing_keys`, whose columns form the join key."""
    return (
        rows.select(*existing_keys.columns)
        .distinct()
        .join(existing_keys, existing_keys.columns, "left_anti")
    )


def naming_any(rows: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Return the rows that match at least one key set. Each set's columns form its join key.

    The size of the sets only affects the join strategy. Either way, nearly all unmatched rows are dropped in the scan.
    """
    candidates_df, flag_columns = rows, []
    if not all(map(fits_broadcast, key_sets)):
        candidates_df = _filter_candidate_rows(rows, key_sets)
    if len(key_sets) == 1:
        return skew_aware_join(
            candidates_df,
            _prepare_join_keys(key_sets[0]),
            key_sets[0].columns,
            "left_semi",
            profile=rows,
        )
    for keys in key_sets:
        flag_columns.append(f"_named_{len(flag_columns)}")
        candidates_df = flag_existing_keys(
            candidates_df, keys, keys.columns, flag_columns[-1], profile=rows
        )
    return candidates_df.filter(" OR ".join(flag_columns) or "false").drop(
        *flag_columns
    )


def naming_none(
    rows: DataFrame, keys: DataFrame, derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """Anti-join stored rows against `keys`, shuffling only the rows that might match.

    `derived` maps columns to expressions over the other columns. These are recomputed instead of being shuffled.
    """
    if fits_broadcast(keys):
        return skew_aware_join(rows, keys, keys.columns, "left_anti")
    unmatched_df = skew_aware_join(
        _filter_candidate_rows(rows, [keys]),
        keys.distinct(),
        keys.columns,
        "left_anti",
        profile=rows,
    )
    unmatched_df = unmatched_df.withColumns(dict(derived or {}))
    return (
        rows.join(*_build_bloom_filter(keys), "left_anti").unionByName(unmatched_df)
        if _fits_bloom_filter(keys)
        else unmatched_df
    )


def prefilter_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop keys missing from the batch while scanning a large table, to avoid sorting and shuffling all of it.

    This is only an optimization ahead of a join on the key: unmatched rows may remain.
    """
    keys = batch_df.select(*key)
    if fits_broadcast(target_df):
        return target_df
    return (
        skew_aware_join(target_df, keys, key, "left_semi")
        if fits_broadcast(keys)
        else _filter_candidate_rows(target_df, [keys])
    )


def repartition_unless_skewed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by `key` once, so that windows or aggregations whose keys include it share one shuffle.

    If any key is hot, the partitioning is left unchanged. Each step then shuffles by its own, finer-grained key,
    after a map-side reduction of the hot key's rows.
    """
    return rows if find_hot_key_hashes(rows, key) else rows.repartition(*key)


def key_join_condition(key: Sequence[str], nullable: Sequence[str] = ()) -> Column:
    """Build the join condition for DataFrames aliased `old` and `new`, with null-safe equality on `nullable` columns."""
    return F.expr(
        " AND ".join(
            f"old.`{name}` {'<=>' if name in nullable else '='} new.`{name}`"
            for name in key
        )
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_missing_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add each column in `column_types` that is missing from `rows` as a typed null."""
    existing_columns = set(rows.columns)
    return rows.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in existing_columns
        }
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size of the rows is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters and aggregations."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_size_bytes_or_zero(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, or 0 if the size is unknown."""
    return (
        size_bytes
        if (size_bytes := estimate_size_bytes(rows)) < UNKNOWN_SIZE_BYTES
        else 0
    )


def find_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the xxhash64 of each key that would fill more than half of a shuffle partition on its own.

    A larger input has more partitions, so a smaller share of it makes a key hot.
    The first call runs a Spark job over a sample; the counts are cached for the same input and key.
    """
    if (size_bytes := estimate_size_bytes(rows)) < MIN_PROFILED_BYTES:
        return []
    hashes_df = rows.select(F.xxhash64(*key).alias("hash"))

    def sample_key_counts() -> list:
        counts_df = (
            hashes_df.sample(fraction=PROFILE_SAMPLE_FRACTION, seed=0)
            .rollup("hash")
            .count()
        )
        return counts_df.orderBy(F.desc("count"), "hash").take(MAX_HOT_KEYS + 1)

    if not (
        top_counts := _profile_cache.get(
            (hashes_df.semanticHash(), size_bytes, PROFILE_SAMPLE_FRACTION),
            sample_key_counts,
        )
    ):
        return []
    total, *key_counts = top_counts
    threshold = max(
        MIN_SAMPLE_OCCURRENCES, total["count"] / (2 * estimate_shuffle_partitions(rows))
    )
    return [row["hash"] for row in key_counts if row["count"] >= threshold]


def _prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate keys that are too large to broadcast, so that a frequent key cannot skew the shuffle."""
    return keys if fits_broadcast(keys) else keys.distinct()


def _filter_candidate_rows(rows: DataFrame, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Prefilter rows with Bloom filters, without shuffling them. Keeps every match, plus some false positives."""
    if not all(map(_fits_bloom_filter, key_sets)):
        return rows
    if len(key_sets) == 1:
        return rows.join(*_build_bloom_filter(key_sets[0]), "left_semi")
    flagged_df = rows.withColumn("_is_suspect", F.lit(False))
    for keys in key_sets:
        joined_df = flagged_df.join(*_build_bloom_filter(keys), "left")
        flagged_df = joined_df.withColumn(
            "_is_suspect", F.expr("_is_suspect OR _block IS NOT NULL")
        ).drop("_block", "_words")
    return flagged_df.filter("_is_suspect").drop("_is_suspect")


def _fits_bloom_filter(keys: DataFrame) -> bool:
    return estimate_size_bytes(keys) <= MAX_FILTERED_BYTES


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter and the join condition that probes it. Each key sets two bits of one word.

    The blocks are broadcast once. As a scalar subquery result they would be copied into the tasks of every later stage.
    """
    n_blocks = min(
        MAX_FILTER_BLOCKS, 1 + estimate_size_bytes(keys) // (8 * WORDS_PER_BLOCK)
    )
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    block_index = f"shiftrightunsigned({key_hash}, 24) % {n_blocks}"
    word_index = f"pmod(shiftright({key_hash}, 12), {WORDS_PER_BLOCK})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bitmasks_df = keys.selectExpr(
        f"{block_index} AS _block", f"{word_index} AS word", f"{bitmask} AS bits"
    )
    word_exprs = ", ".join(
        f"bit_or(IF(word = {index}, bits, 0L))" for index in range(WORDS_PER_BLOCK)
    )
    blocks_df = bitmasks_df.groupBy("_block").agg(
        F.expr(f"array({word_exprs}) AS _words")
    )
    return F.broadcast(blocks_df), F.expr(
        f"{block_index} = _block AND ({bitmask} & ~get(_words, int({word_index}))) = 0"
    )
