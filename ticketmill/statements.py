"""Reference SQL implementations of the queries.

A ``<query>.sql`` file next to a query's module defines its expected result in DuckDB SQL, written
for clarity rather than performance. The tests compare the two implementations. In a statement,
``{{name}}`` expands to the contents of ``name.sql``, which can be anywhere in the package.
"""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load a statement and expand its includes. It reads views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
