"""Text normalization and tokenization, ignoring case, padding and Unicode form."""

from ticketmill.functions.missing import or_blank
from ticketmill.functions.quoting import Sql, literal

# Portuguese accented letters and their unaccented equivalents.
ACCENTED_CHARS = "áàâãçéêíóôõúü"
UNACCENTED_CHARS = "aaaaceeiooouu"

_COMBINING_MARK = literal(r"\p{M}")
_WORD = literal(r"[\p{L}\p{N}]+")


def normalize_text(text: Sql) -> Sql:
    """Lowercase ``text``, trim spaces and strip accents. Null becomes an empty string."""
    without_marks = (
        f"regexp_replace(lower(trim({or_blank(text)})), {_COMBINING_MARK}, '')"
    )
    return f"translate({without_marks}, '{ACCENTED_CHARS}', '{UNACCENTED_CHARS}')"


def distinct_words(text: Sql) -> Sql:
    """Return all distinct alphanumeric tokens in the normalized text."""
    return f"array_distinct(regexp_extract_all({normalize_text(text)}, {_WORD}, 0))"
