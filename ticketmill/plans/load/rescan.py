"""Rescan only the time ranges that incomplete scans left uncovered."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.times import utc_to_local_date
from ticketmill.model.answers import parse_ticket_responses
from ticketmill.model.days import parse_day
from ticketmill.model.responses import PAGE_SIZE
from ticketmill.model.ticket_table import COLUMN_NAMES
from ticketmill.operators.sequences import RunningAggregate, with_running_aggregates
from ticketmill.plans.extract.listing import listing_coverage_gaps
from ticketmill.plans.extract.payloads import Extraction, get_max_scan_id
from ticketmill.plans.load.sync import missing_documents, update_retry_table
from ticketmill.plans.load.target import (
    DATABASE_TABLE,
    Store,
    load_tickets,
    open_target,
    read_tickets,
)
from ticketmill.scratch import materialize, new_scratch_path
from ticketmill.sources.datasets import open_table_for_write, read_table
from ticketmill.sources.files import write_report
from ticketmill.sources.published import OfflineTicketService
from ticketmill.sources.service import TicketService


def rescan_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    service: TicketService | None = None,
    page_size: int = PAGE_SIZE,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescan the update-time ranges that no complete scan covered and load the listed tickets.

    The gaps are the slices written by ``listing_coverage_gaps``, with inclusive bounds. Without a
    ``service``, responses come from the ``service_versions`` table. A listed ticket's document
    overwrites its stored row, even if that row is newer. Tickets with no document are added to
    ``missing_documents``, the retry table that every ``sync_tickets`` run processes.

    Returns the ticket table, with ``version_id`` and ``gap_start`` set on the rows just loaded.
    With a service, the version is the id of the request that fetched the document. The new scans
    are recorded in ``output_dir`` only after the load, so a gap stays open until its tickets are
    in the table.
    """
    output_dir = output_dir or new_scratch_path(spark, "rescan")
    listing_coverage_gaps(spark, data_dir, page_size=page_size, output_dir=output_dir)
    gaps = read_table(spark, output_dir, "slices_to_scan")
    if service:
        scans, responses = _fetch_gap_tickets(service, gaps, output_dir)
    else:
        offline_service = OfflineTicketService(
            read_table(spark, data_dir, "service_versions")
        )
        scans = None
        responses = offline_service.answer_slices(gaps)
    parsed_rows = parse_ticket_responses(
        responses.withColumnRenamed("slice_start", "gap_start")
    )
    valid_rows = parsed_rows.filter("usable")

    target = open_target(spark, data_dir, output_dir, database, table_name)
    counts = load_tickets(target, valid_rows.selectExpr(*COLUMN_NAMES))
    retry_table = missing_documents(spark, output_dir)
    counts |= update_retry_table(retry_table, parsed_rows.select("id"), valid_rows)
    if scans is not None:
        open_table_for_write(spark, output_dir, "listing_scans").append(scans)
    write_report(spark, output_dir, "rescan", **counts)
    return read_tickets(target).join(
        valid_rows.select("id", "version_id", "gap_start"), "id", "left"
    )


def _fetch_gap_tickets(
    service: TicketService, gaps: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Scan the gaps and return the new ``listing_scans`` rows and each listed ticket's response."""
    first_scan_id = get_max_scan_id(gaps.sparkSession, output_dir) + 1
    timeline = gaps.selectExpr("*", "0 AS timeline")
    scans = with_running_aggregates(
        timeline, ["timeline"], ["slice_start"], earlier=RunningAggregate("sum", "1")
    )
    scans = materialize(
        scans.selectExpr(
            f"coalesce(earlier, 0) + {first_scan_id} AS scan_id",
            f"DATE '{parse_day('today')}' AS run_day",
            f"{utc_to_local_date('slice_start')} AS start_date",
            f"{utc_to_local_date('slice_end')} AS end_date",
            "slice_start",
            "slice_end",
        )
    )
    extraction = Extraction.from_scans(service, scans, first_scan_id, output_dir)
    responses = (
        extraction.outcomes()
        .join(extraction.listed.join(scans, "scan_id"), "ticket_id")
        .selectExpr(
            "ticket_id", "request_id AS version_id", "slice_start", "payload AS body"
        )
    )
    return scans.drop("start_date", "end_date"), responses
