"""Build star schema dimensions and facts from the vault.

An SCD2 row is valid from `active_since` (inclusive) to `active_until` (exclusive), which is null while the row is
current. `current_ver` and `expiry_date` expose the same information in the form that BI tools expect.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultloom.functions.hashing import (
    all_not_null,
    fingerprint,
    hash_key,
    surrogate_key,
)
from vaultloom.functions.instants import timestamp_literal
from vaultloom.model import Dimension, Fact, KeyedFact, Satellite
from vaultloom.operators import history
from vaultloom.operators.joins import (
    flag_existing_keys,
    skew_aware_join,
    prefilter_by_batch_keys,
    union_all,
)
from vaultloom.operators.merge import (
    CHANGE_TYPE_COLUMN,
    INSERT,
    UPDATE,
    compute_change_set,
)
from vaultloom.operators.vault import ERASED_CHANGES, VaultRows, get_skew_profile_rows

# The expiry date of rows that are still current.
OPEN_END_DATE = date(9999, 12, 31)
# The surrogate key of a dimension's unknown member.
UNKNOWN_MEMBER = -1


def star_rows(vault: VaultRows, table: Dimension | Fact) -> DataFrame:
    """Build all rows of a dimension or fact table."""
    if not table.history:
        return (keyed_facts if isinstance(table, KeyedFact) else current_facts)(
            vault, table
        )
    scd2_df = build_scd2_rows(build_periods(vault, table), table)
    if isinstance(table, Dimension) and table.unknown_member:
        unknown_member_df = scd2_df.sparkSession.sql(
            f"SELECT {UNKNOWN_MEMBER}L AS surrogate_key"
        )
        return with_validity(union_all([scd2_df, unknown_member_df]))
    return scd2_df


def build_periods(
    vault: VaultRows, table: Dimension | Fact, since: datetime = datetime.min
) -> DataFrame:
    """Build one row per key and validity period, for periods that are still open or end after `since`."""
    periods_df = (
        build_dimension_periods(vault, table)
        if isinstance(table, Dimension)
        else build_fact_periods(vault, table, since)
    )
    return periods_df.filter(_ends_after(since))


def build_dimension_periods(vault: VaultRows, dimension: Dimension) -> DataFrame:
    """Return every version of each hub key with its validity period."""
    key = list(dimension.key)
    return (
        vault[dimension.satellite]
        .join(vault[dimension.hub], key, "left_semi")
        .select(
            *key,
            *dimension.attributes,
            F.col("load_ts").alias("active_since"),
            history.next_timestamp(key).alias("active_until"),
        )
    )


def build_fact_periods(vault: VaultRows, fact: Fact, since: datetime) -> DataFrame:
    """Return each link row once for every period in which its attributes were unchanged.

    Each satellite is first filtered to changes in the columns that the fact uses, including erased changes.
    The link's validity period is then split by each satellite's periods in turn. Every split is a real change, so the
    result, which is far larger than its inputs, needs no further sort or shuffle.
    """
    link_validity = {
        "active_since": F.col("link_load_ts"),
        "active_until": F.lit(None).cast("timestamp_ntz"),
    }
    periods_df = _get_complete_link_rows(vault, fact).withColumns(link_validity)
    overlaps = F.expr(
        "(_until IS NULL OR active_since < _until) AND (active_until IS NULL OR _since < active_until)"
    )
    for satellite, columns in _get_join_order(fact):
        key = satellite.key
        starts_period = history.is_change(satellite.key, columns)
        if ERASED_CHANGES in vault[satellite].columns:
            starts_period |= F.arrays_overlap(ERASED_CHANGES, F.lit(list(columns)))
        versions_df = (
            vault[satellite]
            .select(*key, "load_ts", *columns, starts_period.alias("_is_cut"))
            .filter("_is_cut")
            .select(
                *key,
                *columns,
                F.col("load_ts").alias("_since"),
                history.next_timestamp(key).alias("_until"),
            )
            .filter(_ends_after(since, "_until"))
        )
        periods_df = (
            skew_aware_join(
                periods_df,
                versions_df,
                key,
                where=overlaps,
                profile=get_skew_profile_rows(vault, fact.link),
            )
            .withColumn("active_since", F.greatest("active_since", "_since"))
            .withColumn("active_until", F.least("active_until", "_until"))
            .drop("_since", "_until")
        )
    return periods_df.select(
        *fact.key, "link_load_ts", *link_validity, *fact.attributes
    )


def keyed_facts(vault: VaultRows, fact: KeyedFact) -> DataFrame:
    """Return each link row with its latest satellite values and an `<entity>_key` foreign key for each dimension.

    The foreign key is the surrogate key of the version that was valid when the link row was loaded, falling back to
    the first version and then to the unknown member.
    """
    facts_df = _get_link_rows(vault, fact)
    profile = get_skew_profile_rows(vault, fact.link)
    for satellite, columns in fact.columns.items():
        latest_df = history.latest(vault[satellite], satellite.key).select(
            *satellite.key, *columns
        )
        facts_df = skew_aware_join(
            facts_df, latest_df, satellite.key, "left", profile=profile
        )
    is_valid_at_load = F.expr(
        "(_is_first OR active_since <= link_load_ts) AND (active_until IS NULL OR link_load_ts < active_until)"
    )
    for dimension in fact.dimensions:
        is_first = history.is_first(dimension.key, "active_since").alias("_is_first")
        versions_df = vault[dimension].select(
            *dimension.key, "surrogate_key", "active_since", "active_until", is_first
        )
        foreign_key = F.coalesce("surrogate_key", F.lit(UNKNOWN_MEMBER)).alias(
            f"{dimension.hub.entity.name}_key"
        )
        joined_df = skew_aware_join(
            facts_df,
            versions_df,
            dimension.key,
            "left",
            where=is_valid_at_load,
            profile=profile,
        )
        facts_df = joined_df.select(*facts_df.columns, foreign_key)
    return with_record_hashes(
        facts_df.withColumn("link_hk", fingerprint(facts_df, fact.key)), fact
    )


def compute_fact_changes(
    source_df: DataFrame, target_df: DataFrame, fact: Fact
) -> DataFrame:
    """Compute the change set of a non-historized fact by business key. `link_hk` is computed only for changed rows."""
    if not isinstance(fact, KeyedFact):
        return compute_change_set(source_df, target_df, fact.key)
    changes_df = compute_change_set(
        source_df.drop("link_hk"), target_df, fact.key, nullable=fact.link.nullable_key
    )
    return changes_df.withColumn("link_hk", fingerprint(changes_df, fact.key))


def current_facts(vault: VaultRows, fact: Fact) -> DataFrame:
    """Return each link row with its latest satellite values, keeping only rows that have a match in every satellite."""
    facts_df = _get_complete_link_rows(vault, fact)
    for satellite, columns in _get_join_order(fact):
        latest_df = history.latest(vault[satellite], satellite.key).select(
            *satellite.key, *columns
        )
        facts_df = skew_aware_join(
            facts_df,
            latest_df,
            satellite.key,
            profile=get_skew_profile_rows(vault, fact.link),
        )
    return with_record_hashes(
        facts_df.select(*fact.key, "link_load_ts", *fact.attributes), fact
    )


def rejected_links(vault: VaultRows, fact: Fact) -> DataFrame:
    """Return the link rows that produce no fact row, with a `missing_<entity>` flag for each satellite."""
    flagged_df = vault[fact.link].select(*fact.key, "load_ts")
    profile = get_skew_profile_rows(vault, fact.link)
    satellites_by_flag = {
        f"missing_{satellite.entity.name}": satellite for satellite in fact.columns
    }
    for flag, satellite in satellites_by_flag.items():
        if satellite.source is fact.link.source:
            # The link and this satellite are loaded from the same raw row, so the key cannot be missing.
            flagged_df = flagged_df.withColumn(flag, F.lit(False))
        else:
            flagged_df = flag_existing_keys(
                flagged_df, vault[satellite], satellite.key, flag, profile
            ).withColumn(flag, ~F.col(flag))
    return flagged_df.filter(
        F.expr(" OR ".join(satellites_by_flag)) | ~all_not_null(fact.key)
    )


def build_scd2_rows(periods_df: DataFrame, table: Dimension | Fact) -> DataFrame:
    """Convert periods to SCD2 rows by adding keys, the record hash and validity columns."""
    keyed_df = periods_df.withColumn(
        "surrogate_key", surrogate_key(*table.key, "active_since")
    )
    return with_validity(with_record_hashes(keyed_df, table))


def compute_scd2_upserts(
    periods_df: DataFrame,
    target_df: DataFrame,
    table: Dimension | Fact,
    since: datetime,
) -> DataFrame:
    """Compute the change set that closes current rows and inserts new ones. `since` must be after every target row."""
    return _extend_history(
        target_df.filter("current_ver = 1"),
        periods_df.filter(F.col("active_since") >= timestamp_literal(since)),
        table,
    )


def compute_scd2_inserts(
    periods_df: DataFrame, table: Dimension | Fact, since: datetime
) -> DataFrame:
    """Compute the inserts for keys that have no target row to correct or close, such as keys from another feed."""
    return build_scd2_rows(
        periods_df.filter(F.col("active_since") >= timestamp_literal(since)), table
    ).withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERT))


def filter_correctable_rows(target_df: DataFrame, since: datetime) -> DataFrame:
    """Return the target rows that a correction from `since` onward can affect: all except those that ended earlier."""
    return target_df.filter(
        F.col("active_until").isNull()
        | (F.col("active_until") >= timestamp_literal(since))
    )


def compute_scd2_corrections(
    periods_df: DataFrame,
    target_df: DataFrame,
    table: Dimension | Fact,
    since: datetime,
) -> DataFrame:
    """Compute the change set that reconciles the target history with the full set of periods from `since` onward.

    Rows that ended earlier are not read. A row is reopened if its successor turns out never to have been valid.
    """
    is_recent = F.col("active_since") >= timestamp_literal(since)
    recent_periods_df = periods_df.filter(is_recent)
    earlier_target_df = target_df.filter(~is_recent)
    recently_closed_df = earlier_target_df.filter(
        F.col("active_until") >= timestamp_literal(since)
    )
    corrected_df = _extend_history(
        union_all(
            [
                recently_closed_df,
                _get_current_rows(earlier_target_df, recent_periods_df, table),
            ]
        ),
        recent_periods_df,
        table,
    )
    changes_df = compute_change_set(
        corrected_df.drop(CHANGE_TYPE_COLUMN),
        target_df.filter(is_recent),
        row_key(table),
        keep=["surrogate_key"],
    )
    return changes_df.withColumn(
        CHANGE_TYPE_COLUMN,
        F.when(is_recent, F.col(CHANGE_TYPE_COLUMN)).otherwise(UPDATE),
    )


def compute_scd2_corrections_after_cutoff(
    periods_df: DataFrame,
    target_df: DataFrame,
    table: Dimension | Fact,
    since: datetime,
    cutoff: datetime,
) -> DataFrame:
    """Compute corrections like `compute_scd2_corrections` when versions before `cutoff` were purged from the vault.

    Target rows from before the cutoff are preserved. If a key's last such row differs from the values valid at the
    cutoff, a new row starts at the cutoff. Keys that have no such rows are corrected as usual.
    """
    key = list(table.key)
    starts_before_cutoff = F.col("active_since") < timestamp_literal(cutoff)
    reaches_cutoff = F.col("active_until").isNull() | (
        F.col("active_until") >= timestamp_literal(cutoff)
    )
    preserved_df = target_df.filter(starts_before_cutoff & reaches_cutoff).select(
        *key, F.struct(*table.attributes).alias("_held")
    )
    clipped_df = (
        periods_df.filter(_ends_after(cutoff))
        .join(preserved_df, key)
        .filter(
            ~(
                starts_before_cutoff
                & F.struct(*table.attributes).eqNullSafe(F.col("_held"))
            )
        )
        .withColumn(
            "active_since", F.greatest("active_since", timestamp_literal(cutoff))
        )
        .drop("_held")
    )
    unmatched_dfs = (
        df.join(preserved_df, key, "left_anti") for df in (periods_df, target_df)
    )
    post_cutoff_changes_df = compute_scd2_corrections(
        clipped_df, target_df.join(preserved_df, key, "left_semi"), table, cutoff
    )
    return post_cutoff_changes_df.unionByName(
        compute_scd2_corrections(*unmatched_dfs, table, since)
    )


def row_key(table: Dimension | Fact) -> list[str]:
    """Return the columns that uniquely identify a row of the table."""
    if isinstance(table, KeyedFact):
        return list(table.link.row_key)
    return [*table.key, "active_since"] if table.history else list(table.key)


def find_key_collisions(
    inserts_df: DataFrame, target_df: DataFrame | None
) -> DataFrame:
    """Return the surrogate keys of new rows that collide with another new row or with a target row (`is_taken`)."""
    keys = inserts_df.select("surrogate_key", F.lit(False).alias("is_taken"))
    if target_df is not None:
        target_keys = prefilter_by_batch_keys(
            target_df.select("surrogate_key"), inserts_df, ["surrogate_key"]
        )
        keys = keys.union(target_keys.withColumn("is_taken", F.lit(True)))
    counts_df = keys.groupBy("surrogate_key").agg(
        F.count("*").alias("n"), F.bool_or("is_taken").alias("is_taken")
    )
    return counts_df.filter("n > 1").drop("n")


def resolve_key_collisions(
    changes_df: DataFrame, table: Dimension | Fact, collisions_df: DataFrame
) -> DataFrame:
    """Return the change set with a rehashed surrogate key for all but one of the rows in each collision.

    64-bit hashes do collide across billions of rows. An existing row keeps its key; otherwise the oldest new row does.
    """
    is_insert = F.col(CHANGE_TYPE_COLUMN) == INSERT
    collision_rank = F.row_number().over(
        Window.partitionBy("surrogate_key").orderBy("active_since", *table.key)
    )
    rehashed_key = F.when(
        F.col("is_taken") | (collision_rank > 1),
        surrogate_key("surrogate_key", *row_key(table)),
    )
    colliding_df = changes_df.filter(is_insert).join(collisions_df, "surrogate_key")
    resolved_df = colliding_df.withColumn(
        "surrogate_key", F.coalesce(rehashed_key, "surrogate_key")
    ).drop("is_taken")
    non_colliding_df = changes_df.filter(is_insert).join(
        collisions_df, "surrogate_key", "left_anti"
    )
    return union_all([changes_df.filter(~is_insert), non_colliding_df, resolved_df])


def repeated(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row counts."""
    return df.groupBy(*key).count().filter("count > 1")


def snapshot_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return an SCD2 table as of a timestamp, dropping later rows and reopening rows that were closed afterwards."""
    active_until = F.when(
        F.col("active_until") <= timestamp_literal(as_of), F.col("active_until")
    )
    return with_validity(
        df.filter(F.col("active_since") <= timestamp_literal(as_of)).withColumn(
            "active_until", active_until
        )
    )


def diff_snapshots(
    df: DataFrame, table: Dimension | Fact, from_ts: datetime, to_ts: datetime
) -> DataFrame:
    """Return the keys of an SCD2 table that were inserted or updated between two timestamps, with their `old_` values.

    Changes that were reverted in between are ignored. Rows valid at both timestamps are dropped in the scan.
    """

    def is_valid_at(as_of: datetime) -> Column:
        has_ended = F.coalesce(
            F.col("active_until") <= timestamp_literal(as_of), F.lit(False)
        )
        return (F.col("active_since") <= timestamp_literal(as_of)) & ~has_ended

    values = F.struct(*table.attributes)
    old_df = df.filter(is_valid_at(from_ts) & ~is_valid_at(to_ts)).select(
        *table.key, values.alias("_old")
    )
    new_df = df.filter(is_valid_at(to_ts) & ~is_valid_at(from_ts)).join(
        old_df, list(table.key), "left"
    )
    return new_df.filter(~values.eqNullSafe(F.col("_old"))).select(
        *table.key,
        F.when(F.isnull("_old"), "inserted").otherwise("updated").alias("change_kind"),
        "active_since",
        *table.attributes,
        *[F.col("_old")[name].alias(f"old_{name}") for name in table.attributes],
    )


def with_current_and_previous(
    df: DataFrame, dimension: Dimension, attribute: str
) -> DataFrame:
    """Add the attribute's latest value (`current_`) and prior distinct value (`previous_`) to each dimension version."""
    window = history.history_window(dimension.key, "active_since")
    value = F.struct(attribute)
    previous_value = F.when(
        history.is_change(dimension.key, [attribute], "active_since"),
        F.lag(value).over(window),
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {
        f"current_{attribute}": F.last(attribute).over(unbounded_window),
        f"previous_{attribute}": F.last("_replaced", ignorenulls=True).over(window)[
            attribute
        ],
    }
    return (
        df.withColumn("_replaced", previous_value)
        .withColumns(new_columns)
        .drop("_replaced")
    )


def with_record_hashes(df: DataFrame, table: Dimension | Fact) -> DataFrame:
    """Add or recompute the record hash and, for dimensions, the hub hash key."""
    if isinstance(table, Dimension):
        record_hash = fingerprint(df, [*table.key, *table.attributes])
        return df.withColumns(
            {
                table.hub.entity.hash_key: hash_key(df, table.key),
                "record_hk": record_hash,
            }
        )
    return (
        df.withColumn("record_hk", fingerprint(df, table.record_hash))
        if table.record_hash
        else df
    )


def with_validity(df: DataFrame) -> DataFrame:
    """Derive `current_ver` and `expiry_date` from `active_until`."""
    active_until = F.col("active_until")
    return df.withColumns(
        {
            "current_ver": active_until.isNull().cast("int"),
            "expiry_date": F.coalesce(active_until.cast("date"), F.lit(OPEN_END_DATE)),
        }
    )


def _ends_after(timestamp: datetime, end_column: str = "active_until") -> Column:
    return F.col(end_column).isNull() | (
        F.col(end_column) > timestamp_literal(timestamp)
    )


def _get_join_order(fact: Fact) -> list[tuple[Satellite, tuple[str, ...]]]:
    """Order satellites that supply masked columns last. Hashes do not compress, so no later join should shuffle them."""
    return sorted(
        fact.columns.items(),
        key=lambda item: any(name in item[0].source.policy for name in item[1]),
    )


def _get_link_rows(vault: VaultRows, fact: Fact) -> DataFrame:
    return vault[fact.link].select(*fact.key, F.col("load_ts").alias("link_load_ts"))


def _get_complete_link_rows(vault: VaultRows, fact: Fact) -> DataFrame:
    """Return the link rows with no null key columns. An incomplete key cannot identify a fact."""
    return _get_link_rows(vault, fact).filter(all_not_null(fact.key))


def _get_current_rows(
    target_df: DataFrame, periods_df: DataFrame, table: Dimension | Fact
) -> DataFrame:
    return target_df.filter("current_ver = 1").join(
        periods_df.select(*table.key), list(table.key), "left_semi"
    )


def _extend_history(
    target_df: DataFrame, periods_df: DataFrame, table: Dimension | Fact
) -> DataFrame:
    """Append periods after at most one target row per key. That row is updated if its `active_until` changes."""
    existing_df = target_df.select(
        *[name for name in periods_df.columns if name in target_df.columns],
        F.col("surrogate_key").alias("_stored_key"),
        F.col("active_until").alias("_stored_until"),
    )
    is_insert = F.col("_stored_key").isNull()
    changed_df = (
        union_all([periods_df, existing_df])
        .withColumn("active_until", history.next_timestamp(table.key, "active_since"))
        .filter(is_insert | ~F.col("active_until").eqNullSafe(F.col("_stored_until")))
    )
    return (
        build_scd2_rows(changed_df, table)
        .withColumn("surrogate_key", F.coalesce("_stored_key", "surrogate_key"))
        .withColumn(CHANGE_TYPE_COLUMN, F.when(is_insert, INSERT).otherwise(UPDATE))
        .drop("_stored_key", "_stored_until")
    )
