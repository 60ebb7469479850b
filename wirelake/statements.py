"""Reference SQL for each query, written in DuckDB's dialect against the input tables.

The SQL defines the expected result and is not tuned for scale. Tests compare each query against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS = Path(__file__).with_name("definitions.sql")


def load_query_sql(query: Callable) -> str | None:
    """Load `sql/<query name>.sql` from the query module's directory, or return `None` if absent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_definitions(path.read_text(encoding="utf-8")) if path.exists() else None


def with_definitions(select_sql: str) -> str:
    """Prepend the shared definitions, such as `stories` and `landed_stories`, to a SELECT."""
    return f"{_DEFINITIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"
