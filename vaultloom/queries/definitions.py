"""DuckDB reference queries over the input tables that define job results independently of the Spark implementation.

A file in `sql` named after a job defines its full result. The other files define the deterministic part of
a result, or the exact values that an approximation is compared against.
"""

from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files("vaultloom.queries") / "sql"


def load_sql_statement(name: str) -> str:
    """Load a query and prepend the definitions in `shared_terms.sql` to make it self-contained."""
    shared_sql, query = (
        (_SQL_DIR / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("shared_terms", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"


def get_job_sql(job: Callable) -> str | None:
    """Return the reference query for a job's full result, or None if SQL cannot define it exactly."""
    return (
        load_sql_statement(job.__name__)
        if (_SQL_DIR / f"{job.__name__}.sql").is_file()
        else None
    )
