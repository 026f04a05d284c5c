"""Expressions for flattening tag and link arrays."""

from ticketmill.functions.missing import is_valid_id
from ticketmill.functions.quoting import Sql, literal

# Characters stripped from tags in the ticket table.
TAG_STRIP_CHARS = "[]' "

# Hierarchy role values in the ticket table: Portuguese for parent and child.
PARENT_ROLE, CHILD_ROLE = "Pai", "Filho"


def join_non_null(values: Sql, separator: str) -> Sql:
    """Join an array's non-null elements into a string, in order; return null for a null array."""
    return f"array_join(CAST({values} AS ARRAY<STRING>), {literal(separator)})"


def tail_to_json(values: Sql, count: int) -> Sql:
    """Serialize the elements after the first ``count`` to JSON; return null if there are none."""
    tail = f"slice({values}, {count + 1}, array_size({values}))"
    return f"if(array_size({values}) > {count}, to_json({tail}), NULL)"


def clean_tags(tags: Sql) -> Sql:
    """Join tags with commas and strip brackets, apostrophes and spaces."""
    return f"translate(concat_ws(',', {tags}), {literal(TAG_STRIP_CHARS)}, '')"


def tag_slots(tags: Sql) -> Sql:
    """Return an array of cleaned tags, split on embedded commas, or ``['']`` if there are none."""
    return f"split({clean_tags(tags)}, ',', -1)"


def linked_ids(links: Sql) -> Sql:
    """Return the distinct valid ticket ids in an array of links, preserving order."""
    return f"array_distinct(filter({links}.id, linked -> {is_valid_id('linked')}))"


def linked_ids_text(links: Sql) -> Sql:
    """Join all linked ids into a string such as ``3, 1``, which is empty if there are no links."""
    return f"coalesce({join_non_null(f'{links}.id', ', ')}, '')"


def hierarchy_role(parents: Sql) -> Sql:
    """Return the parent role if ``parents`` is empty, or the child role if non-empty or null."""
    return f"if(array_size({parents}) = 0, '{PARENT_ROLE}', '{CHILD_ROLE}')"
