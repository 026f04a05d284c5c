"""Helpers for safely quoting identifiers and literals in Spark SQL."""

from collections.abc import Iterable

Sql = str


def quoted(name: str) -> Sql:
    """Quote a column or field name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> Sql:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def listed(columns: Iterable[str]) -> Sql:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def struct_of(columns: Iterable[str]) -> Sql:
    """Combine columns into a struct, which compares field by field with nulls first."""
    return f"struct({listed(columns)})"
