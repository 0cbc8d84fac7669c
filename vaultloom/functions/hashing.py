"""Hash keys, hashdiffs and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, TimestampType

# Values are concatenated before hashing. Plain values hash as SHA-256 of "a||b||c", following Data Vault convention.
DELIMITER = "||"
NULL_TEXT = "\\N"


def hash_key(df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Return the lowercase hex SHA-256 of a business key, or null if any key column is null."""
    if len(key_columns) == 1:
        return F.sha2(
            to_canonical_string(key_columns[0], df.schema[key_columns[0]].dataType), 256
        )
    return F.when(all_not_null(key_columns), fingerprint(df, key_columns))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the lowercase hex SHA-256 of the columns. Hashes match exactly when the values do.

    Nulls are encoded with a sentinel, and pipes and backslashes are escaped, so that neither ("a", null) and
    (null, "a") nor ("a||b", "c") and ("a", "b||c") collide.
    """
    schema = df.schema
    return F.sha2(
        F.concat_ws(
            DELIMITER,
            *[_encode_hash_field(name, schema[name].dataType) for name in columns],
        ),
        256,
    )


def surrogate_key(*columns: str) -> Column:
    """Derive a deterministic 64-bit key from the column values, stable across runs."""
    return F.xxhash64(*columns)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true where none of the columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def to_canonical_string(name: str, data_type: DataType) -> Column:
    """Cast a column to a string that is identical for 0.0 and -0.0 and independent of the session time zone."""
    value = F.col(name)
    if isinstance(data_type, DoubleType | FloatType):
        value = value + 0
    elif isinstance(data_type, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def _encode_hash_field(name: str, data_type: DataType) -> Column:
    text = to_canonical_string(name, data_type)
    if isinstance(data_type, StringType):
        text = F.replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|")
        )
    return F.coalesce(text, F.lit(NULL_TEXT))
