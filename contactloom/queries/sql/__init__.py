"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements favour clarity over performance, and the tests compare the Spark jobs against
them. A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for a query or shared fragment, with placeholders expanded recursively."""
    query_path = _SQL_DIR / f"{name}.sql"
    fragment_path = _SQL_DIR / "parts" / f"{name}.sql"
    template = (query_path if query_path.is_file() else fragment_path).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
