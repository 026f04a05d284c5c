"""List changed tickets from paginated scans.

A scan reads offsets that are multiples of the page size, such as 0, 20 and 40, and uses the first
valid response for each. An empty page completes the scan, and a page with no valid response aborts
it. A short page does not end the scan.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.model.days import LOOKBACK_DAYS, Day, DayRange
from ticketmill.model.responses import PAGE_ENTRIES, PAGE_SIZE, extract_ticket_ids
from ticketmill.model.versions import get_latest_versions
from ticketmill.operators.sequences import (
    RunningAggregate,
    collapse_runs,
    with_running_aggregates,
)
from ticketmill.scratch import (
    create_app_temp_dir,
    observe_counts,
    materialize,
    new_scratch_path,
)
from ticketmill.sources.datasets import read_table
from ticketmill.sources.endpoint import MAX_CONNECTIONS
from ticketmill.sources.files import Location
from ticketmill.sources.recorded_pages import RecordedPages
from ticketmill.sources.service import (
    TicketService,
    extract_listed_tickets,
    get_scan_end_offsets,
)
from ticketmill.sources.tables import Table

log = logging.getLogger(__name__)

_REQUESTS_PER_LANE = 5000


class Listing:
    """Paginated scans reconstructed from a table of listing requests."""

    def __init__(self, requests: DataFrame, page_size: int = PAGE_SIZE):
        self._page_size = page_size
        responses = requests.selectExpr("*", f"{PAGE_ENTRIES} AS entries").selectExpr(
            "scan_id",
            "page_skip",
            "if(entries IS NULL, NULL, page_id) AS usable_id",
            f"struct(array_size(entries) AS entries, {extract_ticket_ids('entries')} AS ids) AS page",
        )
        offsets = responses.groupBy("scan_id", "page_skip").agg(
            F.expr("min_by(page, usable_id) AS page"),
            F.expr("count(*) AS requests"),
            F.expr("count_if(usable_id IS NULL) AS failed_requests"),
        )
        # A page is reachable if and only if every preceding offset has entries.
        has_next = (
            f"page.entries > 0 AND page_skip >= 0 AND page_skip % {page_size} = 0"
        )
        pages = with_running_aggregates(
            offsets,
            ["scan_id"],
            ["page_skip"],
            earlier=RunningAggregate("sum", f"int({has_next})"),
        )
        self._pages = pages.withColumn(
            "page",
            F.expr(f"if(page_skip = coalesce(earlier, 0) * {page_size}, page, NULL)"),
        )

    def entries(self) -> DataFrame:
        """Return ``(scan_id, page_skip, ticket_id)`` for every id on a page that was read."""
        return self._pages.selectExpr(
            "scan_id", "page_skip", "explode(page.ids) AS ticket_id"
        )

    def scans(self) -> DataFrame:
        """Return each scan's completion status, end offset, and entry, page and request counts."""
        size = self._page_size
        return self._pages.groupBy("scan_id").agg(
            F.expr("count_if(page.entries = 0) > 0 AS complete"),
            F.expr(f"int(count_if(page.entries > 0) * {size}) AS stop_skip"),
            F.expr("coalesce(sum(page.entries), 0) AS entries"),
            F.expr(
                f"count_if(page.entries > 0 AND page.entries < {size}) AS short_pages"
            ),
            F.expr("sum(requests) AS requests"),
            F.expr("sum(failed_requests) AS failed_requests"),
        )

    def report_broken_scans(self, output_dir: str) -> int:
        """Write incomplete scans to the ``broken_scans`` table and return their count."""
        return _report_incomplete_scans(self.scans(), output_dir)


def paged_key_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = PAGE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each id's first offset and occurrence count per scan, and report incomplete scans."""
    listing = Listing(read_table(spark, data_dir, "listing_pages"), page_size)
    listing.report_broken_scans(output_dir or new_scratch_path(spark, "key-scan"))
    return _count_entries_per_ticket(listing.entries())


def list_changed_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    service: TicketService | None = None,
    as_of: Day = "today",
    lookback_days: int = LOOKBACK_DAYS,
    page_size: int = PAGE_SIZE,
    lanes: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Page through the ids of changed tickets with the data source, without fetching any ticket.

    Each time slice in the lookback window ending on ``as_of`` is one scan, read by ``lanes`` tasks.
    Without a ``service``, the scans in ``data_dir`` are replayed against their recorded responses.
    The result and the ``broken_scans`` table have the same format as in ``paged_key_scan``.
    """
    if service:
        since, until = DayRange.trailing(as_of, lookback_days).in_utc()
        pages = service.read_pages(spark, since=since, until=until, lanes=lanes)
    else:
        pages = _replay_scans(
            read_table(spark, data_dir, "listing_pages"), page_size, lanes
        )
    pages = materialize(pages)
    _report_incomplete_scans(
        get_scan_end_offsets(pages), output_dir or new_scratch_path(spark, "listing")
    )
    return _count_entries_per_ticket(extract_listed_tickets(pages))


def listing_scan_audit(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Report whether each scan completed, so a partial id list is never treated as complete."""
    listing = Listing(read_table(spark, data_dir, "listing_pages"), page_size)
    id_counts = (
        listing.entries()
        .groupBy("scan_id")
        .agg(F.expr("count(DISTINCT ticket_id) AS ids"))
    )
    return (
        listing.scans()
        .join(id_counts, "scan_id", "left")
        .selectExpr(
            "scan_id",
            "complete",
            "stop_skip",
            "entries",
            "coalesce(ids, 0) AS tickets",
            "short_pages",
            "requests",
            "failed_requests",
        )
    )


def listing_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = PAGE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the update timeline into periods by the number of complete scans that cover them.

    A scan covers its slice only up to the scan's start time, because it may miss later changes.
    Uncovered periods are written to the ``slices_to_scan`` table. Timestamps are in UTC.
    """
    requests = read_table(spark, data_dir, "listing_pages")
    complete_scans = Listing(requests, page_size).scans().filter("complete")
    start_times = requests.groupBy("scan_id").agg(F.min("requested_at").alias("began"))
    # Every scan contributes to the overall time range, even if it provides no coverage.
    deltas_expr = """stack(3, slice_start, covers, slice_end, 0,
        if(covers = 1, least(slice_end, began), slice_end), -covers) AS (moment, step)"""
    deltas = (
        read_table(spark, data_dir, "listing_scans")
        .filter("slice_start < slice_end")
        .join(
            start_times.join(complete_scans, "scan_id", "left_semi"), "scan_id", "left"
        )
        .selectExpr("*", "if(began > slice_start, 1, 0) AS covers")
        .selectExpr("0 AS timeline", deltas_expr)
        .groupBy("timeline", "moment")
        .agg(F.sum("step").alias("step"))
    )
    aggs = {
        "since": RunningAggregate("last", "moment"),
        "scans": RunningAggregate("sum", "step"),
    }
    intervals = with_running_aggregates(
        deltas, ["timeline"], ["moment"], **aggs
    ).filter("since IS NOT NULL")
    periods = collapse_runs(intervals, ["timeline"], ["moment"], ["scans"]).selectExpr(
        "head.since AS period_start",
        "tail.moment AS period_end",
        "head.scans AS complete_scans",
    )
    gaps = periods.filter("complete_scans = 0").select("period_start", "period_end")
    slices_table = Table(
        spark, output_dir or new_scratch_path(spark, "coverage"), "slices_to_scan"
    )
    slices_table.replace(gaps.toDF("slice_start", "slice_end"))
    return periods


def detail_lookup(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Join each listed ticket to its latest ingested version; ``landed`` is false for new ones."""
    listing = Listing(read_table(spark, data_dir, "listing_pages"), page_size)
    listed_ids = listing.entries().select("ticket_id").distinct()
    documents = read_table(spark, data_dir, "ticket_docs")
    latest = get_latest_versions(
        documents, "subject", "status", "lastUpdate AS last_update_text"
    )
    return listed_ids.join(latest, F.expr("ticket_id = id"), "left").selectExpr(
        "ticket_id",
        "id IS NOT NULL AS landed",
        "fetch_id",
        "subject",
        "status",
        "last_update_text",
    )


def _count_entries_per_ticket(entries: DataFrame) -> DataFrame:
    by_ticket = entries.groupBy("scan_id", "ticket_id")
    return by_ticket.agg(
        F.expr("min(page_skip) AS first_skip"), F.expr("count(*) AS times_listed")
    )


def _report_incomplete_scans(scans: DataFrame, output_dir: str) -> int:
    incomplete_scans = scans.filter("NOT complete").select("scan_id", "stop_skip")
    incomplete_scans, counts = observe_counts(incomplete_scans, scans="true")
    table = Table(incomplete_scans.sparkSession, output_dir, "broken_scans")
    table.replace(incomplete_scans)
    if count := counts.get["scans"]:
        log.warning(
            "%d scans broke off and may have missed tickets; see %s", count, table.path
        )
    return count


def _replay_scans(requests: DataFrame, page_size: int, lanes: int) -> DataFrame:
    """Replay all recorded scans through the data source, using more tasks for long scans.

    Partitions are planned on the driver, so one row per scan is collected, but no page data.
    """
    spark = requests.sparkSession
    request_counts = requests.groupBy("scan_id", "page_skip").count()
    scan_stats = (
        request_counts.groupBy("scan_id").agg(F.sum("count"), F.max("count")).collect()
    )
    parallelism = min(spark.sparkContext.defaultParallelism, MAX_CONNECTIONS)
    num_partitions = max(
        parallelism, sum(total for _, total, _ in scan_stats) // _REQUESTS_PER_LANE
    )
    recording_uri = Location(spark, create_app_temp_dir(spark)).uri
    (
        requests.selectExpr("*", f"{RecordedPages.part_of_row(num_partitions)} AS part")
        .repartition("part")
        .sortWithinPartitions("part", "scan_id", "page_skip")
        .write.parquet(recording_uri, mode="append", partitionBy="part")
    )
    max_attempts = max((attempts for *_, attempts in scan_stats), default=1)
    retry_options = {"max_attempts": max_attempts, "retry_seconds": 0}
    transport = RecordedPages(
        recording_uri, token="", folders=num_partitions, **retry_options
    )
    slices = [
        {"scan_id": scan_id, "lanes": max(lanes, total // _REQUESTS_PER_LANE)}
        for scan_id, total, _ in scan_stats
    ]
    service = TicketService(transport, parallelism, page_size=page_size)
    return service.read_pages(spark, slices=json.dumps(slices))
