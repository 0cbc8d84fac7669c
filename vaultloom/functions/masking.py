"""Policy-based masking of PII columns."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Supported masking methods and the placeholder for redacted values.
MASKING_METHODS = ("hash", "redact")
REDACTED = "REDACTED"


@dataclass(frozen=True)
class Mask:
    """Masking rule for a single column.

    `hash` returns the hex SHA-256 of `salt` followed by the value as a string, preserving equality and
    nulls. `redact` replaces every value with a fixed placeholder, including nulls unless `keep_null` is set.
    """

    method: str
    salt: str = ""
    keep_null: bool = False

    def __post_init__(self) -> None:
        if self.method not in MASKING_METHODS:
            raise ValueError(
                f"masking method must be one of {MASKING_METHODS}, not {self.method!r}"
            )

    def apply(self, value: Column) -> Column:
        if self.method == "hash":
            return F.sha2(F.concat(F.lit(self.salt), value.cast("string")), 256)
        return (
            F.when(value.isNotNull(), REDACTED) if self.keep_null else F.lit(REDACTED)
        )


type Policy = Mapping[str, Mask | str]


def mask(df: DataFrame, policy: Policy) -> DataFrame:
    """Apply a policy that maps column names to masks or masking method names.

    Matching is case-insensitive, so a change in casing cannot leave a column unmasked.
    Rules for columns missing from the DataFrame are skipped with a warning.
    """
    masks = {
        name.lower(): rule if isinstance(rule, Mask) else Mask(rule)
        for name, rule in policy.items()
    }
    for name in sorted(masks.keys() - {column.lower() for column in df.columns}):
        log.warning(
            "the masking policy has a rule for %s, but there is no such column", name
        )
    return df.withColumns(
        {
            column: masks[column.lower()].apply(df[f"`{column}`"])
            for column in df.columns
            if column.lower() in masks
        }
    )
