"""Test the ticket service client with fake URLs and tokens. No network requests are made."""

import io
from datetime import datetime
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests import fake_desk
from tests.building import make_page_row, make_response_row
from tests.comparing import assert_same_rows, connect, collect_sorted_rows
from ticketmill.plans.extract.listing import listing_coverage_gaps, listing_scan_audit
from ticketmill.plans.extract.payloads import fetch_from_live_service
from ticketmill.plans.load.sync import sync_tickets
from ticketmill.plans.quality.traffic import fetch_retry_report
from ticketmill.sources import endpoint
from ticketmill.sources.datasets import read_table
from ticketmill.sources.endpoint import Endpoint
from ticketmill.sources.service import TicketService
from ticketmill.statements import load_statement

cloudpickle.register_pickle_by_value(fake_desk)

URL = "https://desk.example/tickets"


@pytest.fixture
def network(monkeypatch):
    """Mock the URL opener to record the request and return or raise ``network.answer``."""
    state = SimpleNamespace()

    def fake_open(url, timeout):
        state.address, state.timeout = url, timeout
        if isinstance(state.answer, Exception):
            raise state.answer
        response = io.BytesIO(state.answer)
        response.status = 200
        return response

    def fake_build_opener(proxy_handler):
        state.proxies = proxy_handler.proxies
        return SimpleNamespace(open=fake_open)

    monkeypatch.setattr(endpoint, "build_opener", fake_build_opener)
    return state


def test_request_uses_token_proxy_and_timeout(network):
    network.answer = '{"subject": "Geração"}'.encode()
    client = Endpoint(URL, "se same", proxy="http://proxy.example:3128")
    assert client.send({"query": "id=7"}, 0) == (200, '{"subject": "Geração"}')
    assert (network.address, network.timeout) == (f"{URL}?token=se+same&id=7", 30)
    assert network.proxies["https"] == "http://proxy.example:3128"
    assert "same" not in repr(client)


@pytest.mark.parametrize(
    "error, status",
    [
        (HTTPError(URL, 429, "", {}, None), 429),
        (URLError("down"), None),
        (TimeoutError(), None),
    ],
)
def test_request_errors_are_returned_as_responses(network, error, status):
    network.answer = error
    assert Endpoint(URL, "sesame").send({"query": "id=7"}, 0) == (status, None)


def test_failed_requests_share_retry_delay(clock, monkeypatch):
    monkeypatch.setattr(
        endpoint.TaskContext, "get", lambda: SimpleNamespace(partitionId=int)
    )
    requests = pa.RecordBatch.from_pylist([{"query": f"id={n}"} for n in (7, 8, 9)])
    schema = pa.schema([("query", pa.string()), ("request_id", pa.int64())])
    client = fake_desk.FakeDesk(URL, "sesame", max_attempts=4)
    [attempts] = endpoint.send_all(client, dict, schema, [requests])
    assert [query[-1] for query in attempts["query"].to_pylist()] == list("78978788")
    assert attempts["request_id"].to_pylist() == sorted(
        set(attempts["request_id"].to_pylist())
    )
    assert [delay for delay in clock.waits if delay > 1] == [60, 60, 60]


def test_next_run_retries_failed_tickets_and_preserves_scan_history(spark, output_dir):
    def run_sync(day, attempts):
        client = fake_desk.FakeDesk(
            URL, "sesame", max_attempts=attempts, retry_seconds=0
        )
        service = TicketService(client, connections=2, scans_per_day=1, page_size=50)
        options = {"as_of": day, "lookback_days": 0, "output_dir": output_dir}
        tickets_df = sync_tickets(spark, output_dir, service=service, **options)
        return {row.id for row in tickets_df.collect()}

    assert fake_desk.FLAKY_TICKET not in run_sync("2024-07-08", attempts=2)
    assert {fake_desk.FLAKY_TICKET, 500} <= run_sync("2024-07-09", attempts=3)
    assert collect_sorted_rows(read_table(spark, output_dir, "missing_documents")) == [
        (fake_desk.LOST_TICKET,)
    ]
    audit_df = listing_scan_audit(spark, output_dir, page_size=50)
    assert collect_sorted_rows(audit_df, "scan_id", "complete", "stop_skip") == [
        (1, True, 250),
        (2, True, 50),
    ]
    coverage_df = listing_coverage_gaps(spark, output_dir, page_size=50)
    assert collect_sorted_rows(coverage_df) == [
        (datetime(2024, 7, 8, 3), datetime(2024, 7, 10, 3), 1)
    ]


def test_counts_all_recorded_attempts_and_keeps_latest_success(spark, folder):
    failures = [make_response_row(n, 1, 1, None, http_status=503) for n in range(5)]
    updates = [
        make_response_row(6, 1, 2, '{"v": 1}'),
        make_response_row(7, 2, 2, '{"v": 2}'),
    ]
    others = [
        make_response_row(5, 1, 1, "{}"),
        make_response_row(8, 2, 3, "{}"),
        make_response_row(9, 1, 4, "[]"),
    ]
    folder.add(
        listing_pages=[
            make_page_row(1, 1, 0, [1, 2, 3, 4]),
            make_page_row(2, 2, 0, [2]),
        ],
        detail_responses=failures + updates + others,
    )
    assert collect_sorted_rows(fetch_from_live_service(spark, folder.path)) == [
        (1, "fetched", 6, "{}"),
        (2, "fetched", 2, '{"v": 2}'),
        (3, "unanswered", 0, None),
        (4, "failed", 1, None),
    ]


@pytest.mark.parametrize("data_dir", ["awkward", "sample"], indirect=True)
def test_falls_back_to_recorded_responses_without_service(spark, data_dir):
    expected = connect(data_dir).sql(
        f"SELECT * EXCLUDE (request_id) FROM ({load_statement('extract_changed_tickets')})"
    )
    assert_same_rows(
        fetch_from_live_service(spark, data_dir).collect(), expected.fetchall()
    )
