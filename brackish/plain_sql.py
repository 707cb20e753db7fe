"""Reference SQL implementations of the named queries, in DuckDB's dialect.

They live in each package's `sql` directory, favour simplicity over scalability, and serve as an independent check.
`{{name}}` in a statement expands to the statement of that name, as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _list_sql_files()


def load_plain_sql(name: str) -> str:
    """Load a SQL statement and expand its includes. The result queries views named after the input tables."""
    sql = _list_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda include: f"(\n{load_plain_sql(include[1])})", sql
    )
