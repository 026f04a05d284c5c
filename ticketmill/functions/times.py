"""Expressions for parsing timestamps and computing durations.

Timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``timestampdiff`` and ``to_timestamp`` are
avoided because they depend on the session time zone and its daylight-saving gaps.
"""

from ticketmill.functions.quoting import Sql, literal

# The help desk's UTC offset is fixed, with no daylight saving time.
UTC_OFFSET_HOURS = -3

# Matches years 1678 to 2261. Other years are placeholders, such as 0001-01-01 for "never".
_YEAR = r"2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89]"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE = r"[Zz]|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIME = rf"^(?:{_YEAR})-\d\d-\d\d(?:[Tt ]{_TIME_OF_DAY}(?:\.\d++)?(?:{_ZONE})?)?\z"
_DAYFIRST_DATE = r"^\d\d/\d\d/(?!0000)\d\d\d\d"


def local_time(text: Sql, offset_hours: int = UTC_OFFSET_HOURS) -> Sql:
    """Parse an ISO string to local time with microsecond precision; return null if invalid.

    Input without a time zone is treated as UTC, and date-only input as midnight.
    """
    return _to_local(text, f"upper({text})", offset_hours)


def local_seconds(text: Sql, offset_hours: int = UTC_OFFSET_HOURS) -> Sql:
    """Parse like ``local_time``, truncating to whole seconds."""
    return _to_local(text, f"upper(left({text}, 19))", offset_hours)


def local_date(text: Sql, offset_hours: int = UTC_OFFSET_HOURS) -> Sql:
    """Parse an ISO string to a local date. Negative offsets shift date-only input back one day."""
    return f"date({local_time(text, offset_hours)})"


def utc_to_local_date(timestamp: Sql, offset_hours: int = UTC_OFFSET_HOURS) -> Sql:
    """Convert a ``timestamp_ntz`` in UTC to a local date."""
    return f"date({timestamp} + INTERVAL {offset_hours} HOURS)"


def dayfirst_timestamp(text: Sql) -> Sql:
    """Strictly parse ``dd/MM/yyyy HH:mm:ss`` as a timestamp; return null for anything else."""
    return _parse_dayfirst(text, rf"{_DAYFIRST_DATE} {_TIME_OF_DAY}\z", "TIMESTAMP_NTZ")


def dayfirst_date(text: Sql) -> Sql:
    """Strictly parse ``dd/MM/yyyy`` as a date; return null for anything else."""
    return _parse_dayfirst(text, rf"{_DAYFIRST_DATE}\z", "DATE")


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return the elapsed time in fractional seconds."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def hours_between(start: Sql, end: Sql) -> Sql:
    """Return the elapsed time in fractional hours."""
    return f"({seconds_between(start, end)} / 3600)"


def _to_local(text: Sql, normalized_text: Sql, offset_hours: int) -> Sql:
    # The cast to timestamp_ntz ignores a time zone suffix, so subtract that offset afterwards.
    local_offset = f"INTERVAL '{offset_hours}:00' HOUR TO MINUTE"
    source_offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    shift = f"if(contains(substr({text}, 20), ':'), {local_offset} - {source_offset}, {local_offset})"
    return f"""CASE WHEN {text} RLIKE {literal(_ISO_TIME)}
        THEN try_cast({normalized_text} AS TIMESTAMP_NTZ) + {shift} END"""


def _parse_dayfirst(text: Sql, pattern: str, data_type: str) -> Sql:
    iso_date_parts = (
        f"substr({text}, 7, 4), '-', substr({text}, 4, 2), '-', left({text}, 2)"
    )
    return f"""CASE WHEN {text} RLIKE {literal(pattern)}
        THEN try_cast(concat({iso_date_parts}, substr({text}, 11)) AS {data_type}) END"""
