"""Identity resolution for accounts connected through shared email addresses.

Accounts are linked to addresses rather than pairwise, so the row count for a shared address is linear
in its number of accounts instead of quadratic. Addresses are hashed before any checkpoint is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.text import normalize_text
from vaultloom.operators.graphs import contract_to_stars, find_nearest_origins
from vaultloom.operators.joins import skew_aware_join
from vaultloom.sources.scratch import materialize


def build_same_as_groups(
    df: DataFrame, account_column: str, email_column: str
) -> DataFrame:
    """Return each account with its connected component's minimum account ID (`master_id`) and size (`group_size`)."""
    shared_emails = _find_shared_emails(df, account_column, email_column)
    stars = contract_to_stars(
        shared_emails.filter("account != least").selectExpr(
            "account AS node", "least AS parent"
        )
    )
    accounts = (
        df.filter(F.col(account_column).isNotNull())
        .select(F.col(account_column).alias("node"))
        .distinct()
    )
    with_master = accounts.join(stars, "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    with_counts = skew_aware_join(
        with_master, stars.groupBy("parent").count(), ["parent"], "left", profile=stars
    )
    return with_counts.selectExpr(
        f"node AS `{account_column}`",
        "parent AS master_id",
        "1 + coalesce(count, 0) AS group_size",
    )


def distances(
    df: DataFrame, account_column: str, email_column: str, subjects: DataFrame
) -> DataFrame:
    """Return each account reachable from a subject with its nearest `subject_id` and `hops`, breaking ties by smallest ID."""

    def to_account_node(column: str):
        return F.concat(F.lit("account:"), F.col(column).cast("string"))

    matched_subjects = subjects.join(
        df.select(account_column).distinct(), account_column, "left_semi"
    )
    origins = materialize(
        matched_subjects.select(
            to_account_node(account_column).alias("node"),
            F.col(account_column).alias("label"),
        )
    )
    edges = materialize(
        _find_shared_emails(df, account_column, email_column).select(
            to_account_node("account").alias("account"), "address"
        )
    )
    reached = find_nearest_origins(edges, origins)
    # Paths alternate between accounts and addresses, so accounts lie at even distances.
    return reached.filter(F.col("node").startswith("account:")).select(
        F.expr("substring(node, length('account:') + 1)")
        .cast(df.schema[account_column].dataType)
        .alias(account_column),
        F.col("label").alias("subject_id"),
        F.expr("CAST(distance DIV 2 AS int) AS hops"),
    )


def _find_shared_emails(
    df: DataFrame, account_column: str, email_column: str
) -> DataFrame:
    """Return `account` and hashed `address` pairs for shared emails, with each address's minimum account ID (`least`)."""
    account_emails = df.select(
        F.col(account_column).alias("account"),
        normalize_text(email_column).alias("address"),
    ).dropna()
    account_bounds = account_emails.groupBy("address").agg(
        F.min("account").alias("least"), F.max("account").alias("greatest")
    )
    shared = skew_aware_join(
        account_emails.distinct(),
        account_bounds.filter("least != greatest").drop("greatest"),
        ["address"],
        profile=account_emails,
    )
    return shared.withColumn("address", F.sha2("address", 256))
