"""Local calendar date ranges, used to specify which days to load."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from itertools import groupby

from ticketmill.functions.quoting import Sql
from ticketmill.functions.times import UTC_OFFSET_HOURS

# A daily run also re-reads this many earlier days to pick up late-arriving changes.
LOOKBACK_DAYS = 7

Day = date | str
TimestampLike = datetime | str


def parse_day(day: Day) -> date:
    """Parse a date object, a strict ``yyyy-MM-dd`` string, or ``today`` in local time."""
    if day == "today":
        return datetime.now(timezone(timedelta(hours=UTC_OFFSET_HOURS))).date()
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", str(day), re.ASCII):
        raise ValueError(f"Expected a day as yyyy-MM-dd, got {day!r}.")
    return date.fromisoformat(str(day))


def parse_moment(moment: TimestampLike) -> datetime:
    """Parse a datetime, ISO string or ``now`` into naive UTC. Naive input is treated as UTC."""
    parsed = (
        datetime.now(timezone.utc)
        if moment == "now"
        else datetime.fromisoformat(str(moment))
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}."
            )

    @classmethod
    def of(cls, first: Day, last: Day) -> "DayRange":
        """Create a range from two days in any format that ``parse_day`` accepts."""
        return cls(parse_day(first), parse_day(last))

    @classmethod
    def trailing(cls, as_of: Day, lookback_days: int = LOOKBACK_DAYS) -> "DayRange":
        """Create a range covering ``as_of`` and the preceding ``lookback_days`` days."""
        last = parse_day(as_of)
        return cls(last - timedelta(days=lookback_days), last)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def contains(self, expr: Sql) -> Sql:
        """Return a predicate testing whether a local date or timestamp is within the range."""
        return f"(date({expr}) >= DATE '{self.first}' AND date({expr}) <= DATE '{self.last}')"

    def in_utc(self) -> tuple[datetime, datetime]:
        """Return the first and last microsecond of the range in UTC."""
        start = datetime.combine(self.first, time()) - timedelta(hours=UTC_OFFSET_HOURS)
        return start, start + timedelta(days=len(self), microseconds=-1)


def group_consecutive_days(days: Sequence[date]) -> Iterator[DayRange]:
    """Group dates into contiguous ranges. ``days`` must be in ascending order."""
    for _, group in groupby(
        enumerate(days), lambda pair: pair[1].toordinal() - pair[0]
    ):
        consecutive_days = [day for _, day in group]
        yield DayRange(consecutive_days[0], consecutive_days[-1])
