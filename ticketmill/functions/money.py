"""Expressions for parsing manually entered amounts with a decimal comma or point."""

from ticketmill.functions.missing import finite_or_null
from ticketmill.functions.quoting import Sql, literal

CURRENCY_SYMBOL = "R$"

_SPACE = r"\p{IsWhite_Space}*+"
_NUMBER = r"[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?"
_GROUPED_AMOUNT = r"\d{1,3}(?:\.\d\d\d)++(?:,\d\d?)?"
_PLAIN_AMOUNT = r"\d++(?:[.,]\d\d?)?"
_AMOUNT = f"[+-]?(?:{_GROUPED_AMOUNT}|{_PLAIN_AMOUNT})"
_THOUSANDS_SEPARATOR = r"\.(?=\d\d\d)"


def strip_currency(text: Sql, symbol: str = CURRENCY_SYMBOL) -> Sql:
    """Remove all occurrences of the currency symbol."""
    return f"replace({text}, {literal(symbol)}, '')"


def has_content(text: Sql) -> Sql:
    """Check whether ``text`` contains anything other than Unicode whitespace."""
    return f"({text} RLIKE " + literal(r"\P{IsWhite_Space}") + ")"


def decimal_number(text: Sql) -> Sql:
    """Parse a finite double, ignoring surrounding whitespace; return null for anything else.

    A comma or point is always the decimal separator: ``1.234`` has three decimal places and
    ``1.234,56`` is invalid. Use ``exact_amount`` for input with thousands separators.
    """
    number = f"try_cast(replace({_extract(text, _NUMBER)}, ',', '.') AS DOUBLE)"
    return (
        f"CASE WHEN {_is_full_match(text, _NUMBER)} THEN {finite_or_null(number)} END"
    )


def exact_amount(text: Sql) -> Sql:
    """Parse an amount as ``decimal(18,2)``. A point before three digits separates thousands."""
    ungrouped = f"regexp_replace({_extract(text, _AMOUNT)}, {literal(_THOUSANDS_SEPARATOR)}, '')"
    amount = f"try_cast(replace({ungrouped}, ',', '.') AS DECIMAL(18, 2))"
    return f"CASE WHEN {_is_full_match(text, _AMOUNT)} THEN {amount} END"


def _is_full_match(text: Sql, pattern: str) -> Sql:
    anchored_pattern = rf"^{_SPACE}{pattern}{_SPACE}\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"


def _extract(text: Sql, pattern: str) -> Sql:
    return f"regexp_extract({text}, {literal(pattern)}, 0)"
