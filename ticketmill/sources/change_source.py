"""Batch and streaming Spark data source for the service's paginated list of changed tickets.

The API returns no total count, so reads are partitioned by update time: each partition paginates
through one time slice. A high-volume slice can be split into several partitions (``lanes``), with
pages assigned round-robin. Like ``endpoint``, this module is pickled by value with the tasks.

Options (timestamps are ISO 8601, and UTC unless they specify an offset):

``since``, ``until``
    Batch only: inclusive bounds on the update time.
``slices``
    Alternative to ``since`` and ``until``: a JSON array of objects with a ``scan_id`` and optional
    ``start``, ``end`` and ``lanes``.
``polls``
    Streaming only: comma-separated poll timestamps. Defaults to one poll per trigger.
``after``
    Timestamp of the last loaded poll. Polls at or before it are skipped.
``lookback_days``, ``utc_offset_hours``
    Each poll covers whole local days, from ``lookback_days`` before the previous poll's date
    through the current poll's date.
``slice_minutes``, ``lanes``, ``page_size``
    Slice duration, partitions per slice and entries per page.
"""

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta, timezone
from itertools import count
from urllib.parse import urlencode

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from ticketmill.functions.times import UTC_OFFSET_HOURS
from ticketmill.model.days import LOOKBACK_DAYS
from ticketmill.model.responses import PAGE_SIZE
from ticketmill.sources.endpoint import Connection, Endpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICES_SCHEMA = "polled_at timestamp_ntz, scan_id bigint, slice_start timestamp_ntz, slice_end timestamp_ntz"
_PAGES_SCHEMA = f"{_SLICES_SCHEMA}, page_skip int, attempts int, entries int, ticket_ids array<bigint>"


@dataclass
class Lane(InputPartition):
    """A partition covering pages ``number``, ``number + lanes``, ... of one time slice."""

    polled_at: datetime | None
    scan_id: int
    start: datetime | None
    end: datetime | None
    number: int = 0
    lanes: int = 1

    @property
    def slice(self) -> tuple:
        """The column values that identify this partition's time slice."""
        return self.polled_at, self.scan_id, self.start, self.end


class TicketChanges(DataSource):
    """Data source with one row per requested page, holding its entry count and ``ticket_ids``.

    A partition ends at the first empty or failed page. Failed pages have null ``entries``.
    """

    endpoint: Endpoint

    @classmethod
    def at(cls, endpoint: Endpoint) -> type["TicketChanges"]:
        """Return a subclass bound to ``endpoint``, ready to register.

        The endpoint is not passed as an option because options appear in query plans and logs.
        """
        return type(cls.__name__, (cls,), {"endpoint": endpoint})

    @classmethod
    def name(cls) -> str:
        return "ticket_changes"

    def schema(self) -> str:
        return _PAGES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PageReader(self.options, self.endpoint)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollReader(self.options, PageReader(self.options, self.endpoint))


class PollWindows(DataSource):
    """Streams only each poll's time slices, for a service that Spark can query directly."""

    @classmethod
    def name(cls) -> str:
        return "poll_windows"

    def schema(self) -> str:
        return _SLICES_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollReader(self.options)


class PageReader(DataSourceReader):
    """Batch reader that plans ``lanes`` partitions per time slice and paginates through each."""

    def __init__(self, options: Mapping[str, str], endpoint: Endpoint):
        self._options, self._endpoint = options, endpoint

    def partitions(self) -> Sequence[Lane]:
        options = self._options
        if "slices" not in options:
            return _plan_partitions(
                None, _time(options["since"]), _time(options["until"]), options
            )
        partitions = []
        for spec in json.loads(options["slices"]):
            bounds = _time(spec.get("start")), _time(spec.get("end"))
            parallelism = spec.get("lanes", 1)
            partitions += [
                Lane(None, spec["scan_id"], *bounds, i, parallelism)
                for i in range(parallelism)
            ]
        return partitions

    def read(self, partition: Lane | None) -> Iterator[tuple]:
        # Spark still calls read(None) when no partitions were planned.
        if partition is None:
            return
        page_size = int(self._options.get("page_size", PAGE_SIZE))
        connection = Connection(self._endpoint)
        for skip in count(partition.number * page_size, partition.lanes * page_size):
            query = _build_query_string(partition, skip, page_size)
            request = {"scan_id": partition.scan_id, "page_skip": skip, "query": query}
            attempts = list(connection.send([request], list))
            entries = attempts[-1].content
            page = (
                (None, None)
                if entries is None
                else (len(entries), _parse_ticket_ids(entries))
            )
            yield *partition.slice, skip, len(attempts), *page
            if not entries:
                return


class PollReader(DataSourceStreamReader):
    """Stream reader with one micro-batch per poll, using the poll timestamp as the offset.

    Each window is derived from the previous offset, so the first poll after any downtime covers
    all days since the last committed poll.
    """

    def __init__(
        self, options: Mapping[str, str], page_reader: PageReader | None = None
    ):
        self._options, self._pages = options, page_reader
        self._planned = _time(options.get("after"))

    def initialOffset(self) -> dict:
        return _to_offset(_time(self._options.get("after")))

    def latestOffset(self) -> dict:
        if "polls" not in self._options:
            return _to_offset(datetime.now(timezone.utc).replace(tzinfo=None))
        poll_times = map(_time, self._options["polls"].split(","))
        pending = [ts for ts in poll_times if ts > (self._planned or datetime.min)]
        return _to_offset(min(pending, default=self._planned))

    def partitions(self, start: dict, end: dict) -> Sequence[Lane]:
        poll_ts = _time(end["polled_at"])
        prev_ts = _time(start["polled_at"]) or poll_ts
        if poll_ts < prev_ts:
            raise ValueError(
                f"The poll at {poll_ts} lies before the saved position, {prev_ts}."
            )
        self._planned = max(self._planned or poll_ts, poll_ts)
        if start == end:
            return []
        utc_offset = timedelta(
            hours=int(self._options.get("utc_offset_hours", UTC_OFFSET_HOURS))
        )
        prev_day, poll_day = (
            datetime.combine(ts + utc_offset, time()) - utc_offset
            for ts in (prev_ts, poll_ts)
        )
        since = prev_day - timedelta(
            days=int(self._options.get("lookback_days", LOOKBACK_DAYS))
        )
        return _plan_partitions(
            poll_ts, since, poll_day + timedelta(days=1, microseconds=-1), self._options
        )

    def read(self, partition: Lane) -> Iterator[tuple]:
        return self._pages.read(partition) if self._pages else iter([partition.slice])


def _plan_partitions(
    poll_ts: datetime | None, since: datetime, until: datetime, options: Mapping
) -> list[Lane]:
    """Plan partitions over fixed-length slices. Adjacent slices share a boundary to avoid gaps."""
    if until < since:
        raise ValueError(f"The window ends at {until}, before it starts at {since}.")
    starts, parallelism = [since], int(options.get("lanes", 1))
    if "slice_minutes" in options:
        step = timedelta(minutes=float(options["slice_minutes"]))
        starts += [since + i * step for i in range(1, -((since - until) // step))]
    return [
        Lane(poll_ts, scan_id, start, end, i, parallelism)
        for scan_id, (start, end) in enumerate(zip(starts, [*starts[1:], until]), 1)
        for i in range(parallelism)
    ]


def _build_query_string(partition: Lane, skip: int, page_size: int) -> str:
    predicates = [
        f"lastUpdate {op} {bound.isoformat()}{'' if bound.microsecond else '.00'}z"
        for op, bound in (("ge", partition.start), ("le", partition.end))
        if bound
    ]
    filter_param = {"$filter": " and ".join(predicates)} if predicates else {}
    return urlencode(
        {**filter_param, "$select": "id", "$skip": skip, "$top": page_size}, safe="$"
    )


def _parse_ticket_ids(entries: list) -> list[int]:
    ids = (entry.get("id") for entry in entries if isinstance(entry, dict))
    return [n for n in ids if type(n) is int and n != 0 and -(2**63) <= n < 2**63]


def _time(text: str | None) -> datetime | None:
    ts = datetime.fromisoformat(text) if text else None
    return ts and ts.replace(tzinfo=None) - (ts.utcoffset() or timedelta())


def _to_offset(poll_ts: datetime | None) -> dict:
    return {"polled_at": poll_ts and poll_ts.isoformat()}
