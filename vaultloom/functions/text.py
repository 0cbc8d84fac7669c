"""Normalization of free-text input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty.

    Non-ASCII letters keep their case, so the result depends on neither locale nor Unicode version.
    """
    return F.nullif(
        F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )
