"""Extract the document for each listed ticket, tolerating failed attempts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.model.answers import PAYLOAD_ID, to_documents
from ticketmill.model.days import LOOKBACK_DAYS, Day, DayRange
from ticketmill.model.responses import IS_DOCUMENT, PAGE_SIZE
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.payloads import with_payload
from ticketmill.plans.extract.listing import Listing
from ticketmill.scratch import observe_counts, materialize, new_scratch_path
from ticketmill.sources.datasets import open_table_for_write, table_exists, read_table
from ticketmill.sources.files import write_report
from ticketmill.sources.service import TicketService
from ticketmill.sources.tables import Table

OUTCOMES = ("fetched", "failed", "unanswered")

_REQUEST_KEY = ["scan_id", "ticket_id"]


@dataclass(frozen=True)
class Extraction:
    """The ``listed`` (scan, ticket) pairs and the ``responses`` to document requests.

    The factory methods also write the ``broken_scans`` table.
    """

    listed: DataFrame
    responses: DataFrame
    broken_scans: int

    @classmethod
    def from_recording(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        page_size: int = PAGE_SIZE,
    ) -> "Extraction":
        """Build an extraction from the API traffic recorded in ``data_dir``."""
        listing = Listing(read_table(spark, data_dir, "listing_pages"), page_size)
        listed = materialize(listing.entries().select(*_REQUEST_KEY).distinct())
        responses = read_table(spark, data_dir, "detail_responses")
        return cls(listed, responses, listing.report_broken_scans(output_dir))

    @classmethod
    def from_service(
        cls,
        spark: SparkSession,
        service: TicketService,
        days: DayRange,
        output_dir: str,
        pending_ids: DataFrame | None = None,
    ) -> "Extraction":
        """Extract from the service, fetching each ticket once even if several scans list it.

        Tickets in ``pending_ids`` are also fetched, as if the first scan had listed them. The API
        traffic is appended to ``listing_scans``, ``listing_pages`` and ``detail_responses`` under
        new scan ids. Downstream steps read those tables, so they never resend a request.
        """
        first_scan_id = get_max_scan_id(spark, output_dir) + 1
        scans = service.plan_scans(spark, days, first_scan_id)
        planned_scans = scans.drop("start_date").withColumnRenamed(
            "end_date", "run_day"
        )
        open_table_for_write(spark, output_dir, "listing_scans").append(planned_scans)
        return cls.from_scans(service, scans, first_scan_id, output_dir, pending_ids)

    @classmethod
    def from_scans(
        cls,
        service: TicketService,
        scans: DataFrame,
        first_scan_id: int,
        output_dir: str,
        pending_ids: DataFrame | None = None,
    ) -> "Extraction":
        """Like ``from_service``, but run the given scans, whose ids start at ``first_scan_id``.

        The scans themselves are not written to ``listing_scans``.
        """

        def append_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
            table = open_table_for_write(scans.sparkSession, output_dir, table_name)
            table.append(df)
            return table.read().filter(f"scan_id >= {first_scan_id}")

        listing = Listing(
            append_and_read_back("listing_pages", service.list_changes(scans)),
            service.page_size,
        )
        to_fetch = listing.entries().select("ticket_id", "scan_id")
        if pending_ids is not None:
            to_fetch = to_fetch.union(pending_ids.selectExpr("*", f"{first_scan_id}L"))
        listed = materialize(
            to_fetch.groupBy("ticket_id").agg(F.expr("max(scan_id) AS scan_id"))
        )
        responses = append_and_read_back(
            "detail_responses", service.fetch_tickets(listed)
        )
        return cls(listed, responses, listing.report_broken_scans(output_dir))

    def outcomes(self) -> DataFrame:
        """Return each listed ticket's outcome, attempt count and latest successful response."""
        # A distinct count takes two shuffles, so compute it separately from the response bodies.
        counts = self.responses.groupBy(*_REQUEST_KEY).agg(
            F.expr("count(DISTINCT request_id) n")
        )
        attempts = (
            self.listed.join(counts, _REQUEST_KEY, "left")
            .groupBy("ticket_id")
            .agg(F.expr("coalesce(sum(n), 0) AS attempts"))
        )
        outcome_expr = """CASE WHEN request_id IS NOT NULL THEN 'fetched'
            WHEN attempts > 0 THEN 'failed' ELSE 'unanswered' END AS outcome"""
        bodies = self.responses.filter(IS_DOCUMENT).select(
            *_REQUEST_KEY, "request_id", "body"
        )
        latest = self._last_listed(
            get_latest_per_key(bodies, _REQUEST_KEY, ["request_id"]), "ticket_id"
        )
        return attempts.join(latest, "ticket_id", "left").selectExpr(
            "ticket_id", outcome_expr, "attempts", "request_id", "body AS payload"
        )

    def documents(self) -> DataFrame:
        """Return the last received typed document per ticket, keyed by the id in the payload.

        Every body is parsed once, so call this inside ``variant_parsing_context``. Only the rows
        left after deduplication are converted to the document schema.
        """
        return to_documents(
            self._last_listed(get_latest_payloads_by_request(self.responses), "id")
        )

    def _last_listed(self, responses: DataFrame, key: str) -> DataFrame:
        """Return the latest response per key, considering only listed (scan, ticket) pairs."""
        listed_responses = responses.join(self.listed, _REQUEST_KEY, "left_semi")
        return get_latest_per_key(listed_responses, [key], ["request_id"])


def get_latest_payloads_by_request(responses: DataFrame) -> DataFrame:
    """Return the latest ``payload`` per scan, requested ticket and payload ``id``.

    Deduplicating here reduces a frequently requested ticket to one row in downstream joins.
    """
    parsed = with_payload(responses.filter("http_status = 200")).filter(
        "payload IS NOT NULL"
    )
    payloads = parsed.selectExpr(
        *_REQUEST_KEY, f"{PAYLOAD_ID} AS id", "request_id", "payload"
    )
    return get_latest_per_key(payloads, [*_REQUEST_KEY, "id"], ["request_id"])


def extract_changed_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = PAGE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the payload of every listed ticket and return each ticket's outcome.

    Writes three tables: ``payloads`` (appended idempotently), ``retry_list`` (tickets that failed
    or were never requested) and ``broken_scans``.
    """
    output_dir = output_dir or new_scratch_path(spark, "extract")
    extraction = Extraction.from_recording(spark, data_dir, output_dir, page_size)
    outcomes, counts = observe_counts(
        extraction.outcomes(),
        **{outcome: f"outcome = '{outcome}'" for outcome in OUTCOMES},
    )
    outcomes = materialize(outcomes)

    fetched = outcomes.filter("outcome = 'fetched'").select(
        "request_id", "ticket_id", "payload"
    )
    Table(spark, output_dir, "payloads").append_new(fetched, "request_id")
    missing = outcomes.filter("outcome <> 'fetched'").select(
        "ticket_id", "outcome", "attempts"
    )
    Table(spark, output_dir, "retry_list").replace(missing)
    write_report(
        spark, output_dir, "extract", broken_scans=extraction.broken_scans, **counts.get
    )
    return outcomes


def fetch_from_live_service(
    spark: SparkSession,
    data_dir: str,
    *,
    service: TicketService | None = None,
    as_of: Day = "today",
    lookback_days: int = LOOKBACK_DAYS,
    page_size: int = PAGE_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch the tickets changed up to ``as_of`` from the service and return each ticket's outcome.

    The API traffic is appended to the recording in ``output_dir``, which the sync and audits read.

    Without a ``service``, no requests are sent. Outcomes are then derived from all traffic recorded
    in ``data_dir``, paginated by ``page_size``: every attempt is counted, and the latest successful
    response is kept.
    """
    output_dir = output_dir or new_scratch_path(spark, "fetch")
    if service:
        days = DayRange.trailing(as_of, lookback_days)
        extraction = Extraction.from_service(spark, service, days, output_dir)
    else:
        extraction = Extraction.from_recording(spark, data_dir, output_dir, page_size)
    return extraction.outcomes().select("ticket_id", "outcome", "attempts", "payload")


def get_max_scan_id(spark: SparkSession, output_dir: str) -> int:
    """Return the maximum scan id recorded in ``output_dir``, or 0 if there is none."""
    names = [
        n
        for n in ("listing_scans", "listing_pages")
        if table_exists(spark, output_dir, n)
    ]
    max_id_dfs = [
        read_table(spark, output_dir, name).selectExpr("max(scan_id)") for name in names
    ]
    return max((df.first()[0] or 0 for df in max_id_dfs), default=0)
