"""TIMESTAMP_NTZ literals, which keep results independent of the session time zone."""

from collections.abc import Collection, Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    return F.expr(_to_sql_literal(moment))


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Build an array literal of the distinct timestamps in ascending order."""
    literals = ", ".join(
        _to_sql_literal(timestamp) for timestamp in sorted(set(timestamps))
    )
    return F.expr(f"CAST(array({literals}) AS array<timestamp_ntz>)")


def is_in_timestamps(column: str, timestamps: Collection[datetime]) -> Column:
    """Return a predicate that is true where the column equals one of the timestamps."""
    return F.expr(
        f"{column} IN ({', '.join(map(_to_sql_literal, timestamps)) or 'NULL'})"
    )


def _to_sql_literal(moment: datetime) -> str:
    if moment.tzinfo is not None:
        raise ValueError(f"load times carry no time zone, but {moment} does")
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"
