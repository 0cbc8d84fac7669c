"""Mask and validate incoming rows before anything is written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.hashing import all_not_null
from vaultloom.functions.masking import mask
from vaultloom.model import Source

NULL_KEY = "null_key"


def stage(df: DataFrame, source: Source) -> DataFrame:
    """Mask PII columns and add `record_source`, which forms the audit trail together with `load_ts`."""
    return mask(df, source.policy).withColumn(
        "record_source", F.lit(source.record_source)
    )


def get_valid_rows(staged_df: DataFrame, source: Source) -> DataFrame:
    """Return the rows for the raw table: those with a non-null business key and no error reported by the reader."""
    if "problem" in staged_df.columns:
        staged_df = staged_df.filter("problem IS NULL").drop("problem", "column_name")
    return staged_df.filter(all_not_null(source.key))


def get_rejected_rows(staged_df: DataFrame, source: Source) -> DataFrame:
    """Return the malformed or null-key rows, with the reason in `problem` and the offending column in `column_name`."""
    if "problem" not in staged_df.columns:
        staged_df = staged_df.withColumns(
            dict.fromkeys(("problem", "column_name"), F.lit(None).cast("string"))
        )
    is_malformed = F.col("problem").isNotNull()
    null_key_header = F.coalesce(
        *[
            F.when(F.col(field.name).isNull(), field.header)
            for field in source.fields
            if field.name in source.key
        ]
    )
    return staged_df.filter(is_malformed | ~all_not_null(source.key)).withColumns(
        {
            "problem": F.coalesce("problem", F.lit(NULL_KEY)),
            "column_name": F.when(is_malformed, F.col("column_name")).otherwise(
                null_key_header
            ),
        }
    )
