"""Expressions for detecting and normalizing missing values."""

from ticketmill.functions.quoting import Sql, literal

# Placeholders that agents enter when a field does not apply. Other spellings are treated as data.
NOT_APPLICABLE = ("n/a", "N/A")


def or_blank(text: Sql) -> Sql:
    """Replace null with an empty string."""
    return f"coalesce({text}, '')"


def or_zero(number: Sql) -> Sql:
    """Replace null with 0."""
    return f"coalesce({number}, 0)"


def blank_to_null(text: Sql) -> Sql:
    """Replace an empty string with null."""
    return f"if({text} = '', NULL, {text})"


def blank_not_applicable(text: Sql) -> Sql:
    """Replace null and the "not applicable" placeholders with an empty string."""
    return f"if({text} NOT IN ({', '.join(map(literal, NOT_APPLICABLE))}), {text}, '')"


def nan_to_null(number: Sql) -> Sql:
    """Replace NaN with null."""
    return f"if(isnan({number}), NULL, {number})"


def is_finite(number: Sql) -> Sql:
    """Check whether a number is finite. False for NaN, which Spark sorts above infinity."""
    return f"(abs({number}) < double('Infinity'))"


def finite_or_null(number: Sql) -> Sql:
    """Replace NaN and infinities with null. ``x % Infinity`` is ``x`` if finite, otherwise NaN."""
    return f"nanvl({number} % double('Infinity'), NULL)"


def is_valid_id(number: Sql) -> Sql:
    """Check whether a number is a valid record id: non-null and non-zero."""
    return f"({number} IS NOT NULL AND {number} <> 0)"
