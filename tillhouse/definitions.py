"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions favour clarity over speed and share no code with the queries, which are tested
against them. Each is stored in `sql/<function name>.sql` next to its query's module.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# Views available to every statement, in dependency order.
SHARED_VIEWS = ("valid_sales", "keyed_sales", "landed_lines", "landed_records")


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for `query` over a data directory's tables, or None if missing."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return read_statement(path) if path.exists() else None


def read_statement(path: Path) -> str:
    """Read a SQL statement from a file and prepend the shared views it references as CTEs."""
    statement = path.read_text(encoding="utf-8")
    for view in reversed(SHARED_VIEWS):
        if re.search(rf"\b{view}\b", statement):
            view_sql = (Path(__file__).parent / "sql" / f"{view}.sql").read_text(
                encoding="utf-8"
            )
            statement = (
                f"WITH {view} AS (\n{view_sql})\nSELECT * FROM (\n{statement})\n"
            )
    return statement
