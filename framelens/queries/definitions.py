"""Reference SQL for the queries, in DuckDB's dialect, which tests use to compute expected results.

``sql/<query>.sql`` defines a query over views named after the tables. A ``${name}`` placeholder
expands to the contents of another file: either a query or a fragment in ``sql/shared``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definition(name: str) -> str:
    """Load the SQL for a query or shared fragment, expanding placeholders recursively."""
    [path] = _SQL_DIR.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), template)


def load_sql_definitions() -> dict[str, str]:
    """Load the expanded SQL for every query that has a definition, keyed by query name."""
    return {
        path.stem: load_sql_definition(path.stem)
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }
