"""Reference SQL queries that define the expected output of the jobs.

The queries target DuckDB and favour simplicity over scalability, providing an independent check of
the Spark jobs. Each input table must be registered as a view with the same name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{other}`` placeholder into a subquery."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
