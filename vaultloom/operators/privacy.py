"""Find, redact and remove the rows that belong to data subjects.

A set of subjects is a DataFrame whose columns are their business key. It may be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import all_not_null
from vaultloom.model import Entity
from vaultloom.operators.joins import (
    fits_broadcast,
    flag_existing_keys,
    skew_aware_join,
    naming_any,
    naming_none,
)


def get_requesting_subjects(
    requests_df: DataFrame, request_kind: str, entity: Entity
) -> DataFrame:
    """Return the distinct subjects with a request that exactly matches `request_kind`."""
    return (
        requests_df.filter(
            (F.col("request_kind") == request_kind) & all_not_null(entity.key)
        )
        .select(*entity.key)
        .distinct()
    )


def rows_of(df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Return the rows that reference one of the subjects."""
    return skew_aware_join(df, subjects_df, subjects_df.columns, "left_semi")


def exclude_subjects(df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Return the rows that reference none of the subjects, including rows with a null key."""
    return skew_aware_join(df, subjects_df, subjects_df.columns, "left_anti")


def find_rows_after_request(
    df: DataFrame, requests_df: DataFrame, request_kind: str, entity: Entity
) -> DataFrame:
    """Return the source rows that arrived after their subject's first request of this kind, with its `requested_at`."""
    matching_requests_df = requests_df.filter(F.col("request_kind") == request_kind)
    first_requests_df = matching_requests_df.groupBy(*entity.key).agg(
        F.min("requested_at").alias("requested_at")
    )
    return skew_aware_join(
        df,
        first_requests_df,
        entity.key,
        where=F.col("arrived_at") > F.col("requested_at"),
    )


def nullify_subject_columns(
    df: DataFrame, subjects_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all rows, with `columns` set to null for the given subjects. Very few unaffected rows are shuffled."""
    if not fits_broadcast(subjects_df):
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in df.dtypes
            if name in columns
        }
        return naming_none(df, subjects_df).unionByName(
            naming_any(df, [subjects_df]).withColumns(null_columns)
        )
    flagged_df = flag_existing_keys(
        df, F.broadcast(subjects_df), subjects_df.columns, "_is_subject"
    )
    redacted_columns = {
        name: F.when(~F.col("_is_subject"), F.col(name))
        for name in columns
        if name in df.columns
    }
    return flagged_df.withColumns(redacted_columns).drop("_is_subject")
