"""Independent SQL reference implementations of the queries, used to cross-check results with DuckDB.

Each query lives in a `sql` directory next to the code it validates and reads the raw sources by name. A
`{{name}}` placeholder references the result of another SQL file.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def expand_sql_references(query: str) -> str:
    """Replace each `{{name}}` placeholder with the referenced file's SQL as a parenthesised subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql(match[1])})", query)


def sql(name: str) -> str:
    """Return the DuckDB query for `name` with all references expanded."""
    return expand_sql_references(SQL_FILES[name].read_text(encoding="utf-8"))
