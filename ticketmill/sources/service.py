"""Parallel reads from the paginated ticket service.

Each request is a row. Spark distributes requests over a fixed number of connections and returns one
row per attempt. The listing is also available as a batch or streaming data source (see
``change_source``). Task retries are safe because they only repeat GET requests.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.functions.quoting import Sql
from ticketmill.functions.times import UTC_OFFSET_HOURS
from ticketmill.model import schemas
from ticketmill.model.days import DayRange
from ticketmill.model.responses import PAGE_ENTRIES, PAGE_SIZE
from ticketmill.operators.joins import salted_join
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.scratch import materialize, materialize_counting
from ticketmill.sources.change_source import TicketChanges
from ticketmill.sources.endpoint import MAX_CONNECTIONS, Endpoint, send_all

_PAGE_KEY = ["scan_id", "page_skip"]
_FIRST_WAVE_PAGES = 8
_SECONDS_PER_DAY = 24 * 60 * 60


class Poll(NamedTuple):
    """A poll's timestamp and the inclusive range of update times it requests, all in UTC."""

    at: datetime
    since: datetime
    until: datetime


class TicketService:
    """Client for the service at ``endpoint``, using up to ``connections`` concurrent connections.

    The endpoint's ``requests_per_minute`` rate limit is split evenly across the connections.
    """

    def __init__(
        self,
        endpoint: Endpoint,
        connections: int = 8,
        scans_per_day: int = 4,
        page_size: int = PAGE_SIZE,
    ):
        if not 0 < connections <= MAX_CONNECTIONS:
            raise ValueError(f"connections must be between 1 and {MAX_CONNECTIONS}.")
        if page_size < 1 or endpoint.max_attempts < 1:
            raise ValueError(
                "The page size and the number of attempts must be at least 1."
            )
        if endpoint.requests_per_minute <= 0 or endpoint.burst < 1:
            raise ValueError("The rate and the burst of requests must be positive.")
        self.endpoint = endpoint
        self._line = replace(
            endpoint, requests_per_minute=endpoint.requests_per_minute / connections
        )
        self.connections = connections
        self.scans_per_day = scans_per_day
        self.page_size = page_size

    def plan_scans(
        self, spark: SparkSession, days: DayRange, first_id: int = 1
    ) -> DataFrame:
        """Split ``days`` into equal time slices. Adjacent slices share a boundary to avoid gaps."""
        midnight = (
            f"TIMESTAMP_NTZ '{days.first} 00:00:00' - INTERVAL {UTC_OFFSET_HOURS} HOURS"
        )

        def build_boundary(index: Sql) -> Sql:
            seconds = f"({index}) * {_SECONDS_PER_DAY} DIV {self.scans_per_day}"
            return f"{midnight} + make_dt_interval(0, 0, 0, {seconds})"

        return spark.range(len(days) * self.scans_per_day).selectExpr(
            f"id + {first_id} AS scan_id",
            f"DATE '{days.first}' AS start_date",
            f"DATE '{days.last}' AS end_date",
            f"{build_boundary('id')} AS slice_start",
            f"{build_boundary('id + 1')} AS slice_end",
        )

    def list_changes(self, scans: DataFrame) -> DataFrame:
        """Paginate the ticket IDs updated in each scan's slice, returning one row per attempt.

        The service does not report a page count, so pages are requested in batches that double in
        size until a scan reaches an empty or failed page. This distributes even a single long scan
        across all connections.
        """
        size, has_more = self.page_size, True
        batches = []
        first_skip = 0
        num_pages = _FIRST_WAVE_PAGES
        while has_more:
            offsets = (
                f"sequence({first_skip}, {first_skip + (num_pages - 1) * size}, {size})"
            )
            requests = scans.selectExpr("*", f"explode({offsets}) AS page_skip")
            batches.append(materialize(self._ask_for_pages(requests)))
            counts = (
                batches[-1]
                .where(f"array_size({PAGE_ENTRIES}) > 0")
                .groupBy("scan_id")
                .count()
            )
            scans, has_more = materialize_counting(
                scans.join(counts.where(f"count = {num_pages}"), "scan_id", "left_semi")
            )
            first_skip += num_pages * size
            num_pages *= 2
        return reduce(DataFrame.union, batches)

    def fetch_tickets(self, listed_tickets: DataFrame) -> DataFrame:
        """Request each ``(scan_id, ticket_id)``, returning one row per attempt.

        Every evaluation of the result sends the requests, so materialize it before use.
        """
        requests = listed_tickets.selectExpr(
            "*", _build_query_string({"id": "ticket_id"})
        )
        return self._send(
            requests, ["ticket_id"], dict, schemas.DETAIL_RESPONSES_SCHEMA
        )

    def read_pages(self, spark: SparkSession, **options: object) -> DataFrame:
        """Read pages from the ``ticket_changes`` source. Every evaluation requests them again."""
        pages = spark.read.load(format=self._register(spark), **self._options(options))
        return pages.coalesce(self.connections)

    def stream_polls(
        self, spark: SparkSession, options: Mapping[str, object]
    ) -> DataFrame:
        """Stream pages from the ``ticket_changes`` source, with one micro-batch per poll."""
        pages = spark.readStream.load(
            format=self._register(spark), **self._options(options)
        )
        return pages.coalesce(self.connections)

    def answer_poll(self, poll: Poll, pages: DataFrame) -> DataFrame:
        """Return ``(ticket_id, version_id, body)`` for each ticket in a poll's materialized pages.

        The version is the ticket's last request ID. Incomplete listings raise ``ConnectionError``.
        """
        if num_incomplete := get_scan_end_offsets(pages).where("NOT complete").count():
            raise ConnectionError(
                f"{num_incomplete} scans of the poll at {poll.at} broke off."
            )
        listed = (
            extract_listed_tickets(pages)
            .groupBy("ticket_id")
            .agg(F.max("scan_id").alias("scan_id"))
        )
        attempts = self.fetch_tickets(listed).selectExpr(
            "ticket_id",
            "request_id AS version_id",
            "if(http_status = 200, body, NULL) AS body",
        )
        return get_latest_per_key(attempts, ["ticket_id"], ["version_id"])

    def _register(self, spark: SparkSession) -> str:
        spark.dataSource.register(TicketChanges.at(self._line))
        return TicketChanges.name()

    def _options(self, overrides: Mapping[str, object]) -> dict[str, object]:
        minutes = _SECONDS_PER_DAY / 60 / self.scans_per_day
        return {"page_size": self.page_size, "slice_minutes": minutes, **overrides}

    def _ask_for_pages(self, requests: DataFrame) -> DataFrame:
        time_filter = f"""format_string('lastUpdate ge %sz and lastUpdate le %sz',
            {_format_filter_timestamp("slice_start")}, {_format_filter_timestamp("slice_end")})"""
        paging = {"$select": "'id'", "$skip": "page_skip", "$top": str(self.page_size)}
        requests = requests.selectExpr(
            "*", _build_query_string({"$filter": time_filter, **paging})
        )
        schema = schemas.LISTING_PAGES_SCHEMA.replace("page_id", "request_id")
        responses = self._send(requests, _PAGE_KEY, list, schema)
        return responses.withColumnRenamed("request_id", "page_id")

    def _send(
        self, requests: DataFrame, keys: list[str], body_type: type, ddl: str
    ) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        send = partial(send_all, self._line, body_type, to_arrow_schema(schema))
        # Use one partition, and therefore one task, per connection.
        return requests.repartition(self.connections, *keys).mapInArrow(send, schema)


def get_scan_end_offsets(pages: DataFrame) -> DataFrame:
    """Return each scan's end offset and whether it completed by reaching an empty page."""
    return (
        pages.where("coalesce(entries, 0) = 0")
        .groupBy("scan_id")
        .agg(
            F.expr("min(page_skip) AS stop_skip"),
            F.expr("min_by(entries IS NOT NULL, page_skip) AS complete"),
        )
    )


def extract_listed_tickets(pages: DataFrame) -> DataFrame:
    """Extract ``(scan_id, page_skip, ticket_id)`` from source pages, which should be materialized.

    One partition may read past the page where another ended the scan. Those pages are ignored.
    """
    with_end_offsets = salted_join(
        pages, get_scan_end_offsets(pages), ["scan_id"], "page_skip"
    )
    return with_end_offsets.where("page_skip < stop_skip").selectExpr(
        "scan_id", "page_skip", "explode(ticket_ids) AS ticket_id"
    )


def _format_filter_timestamp(timestamp: Sql) -> Sql:
    """Format a timestamp for the service's filter, which requires fractional seconds."""
    text = f"replace(string({timestamp}), ' ', 'T')"
    return f"if(contains({text}, '.'), rpad({text}, 26, '0'), {text} || '.00')"


def _build_query_string(parameters: Mapping[str, Sql]) -> Sql:
    pairs = [
        f"'{name}=' || url_encode(string({value}))"
        for name, value in parameters.items()
    ]
    return f"concat_ws('&', {', '.join(pairs)}) AS query"
