"""Test retries and rate limits offline, on a fake clock advanced only by sleeps and responses."""

from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest

from ticketmill.sources import endpoint
from ticketmill.sources.endpoint import Connection, Endpoint, TokenBucket


@pytest.fixture
def traffic(clock):
    """Provide a request simulator that returns (time, request number, status) for each attempt."""

    def simulate_requests(count, get_status, seconds=0, **settings):
        attempts = []

        class StubEndpoint(Endpoint):
            def send(self, request, attempt):
                attempts.append(
                    (clock.now, request["n"], get_status(request["n"], clock.now))
                )
                clock.now += seconds
                return attempts[-1][-1], "{}"

        connection = Connection(StubEndpoint("", "", **settings))
        assert len(
            list(connection.send(({"n": n} for n in range(count)), dict))
        ) == len(attempts)
        return attempts

    return simulate_requests


def test_retries_on_schedule_without_blocking_other_requests(traffic, clock):
    attempts = traffic(300, lambda n, now: 404 if n == 0 else 200, seconds=1)
    assert [ts for ts, n, _ in attempts if n == 0] == [0, 61, 122, 183, 244]
    assert clock.now == len(attempts) == 304


def test_retry_delays_overlap_across_batches(clock, monkeypatch):
    class NotFoundEndpoint(Endpoint):
        def send(self, request, attempt):
            return 404, None

    monkeypatch.setattr(
        endpoint.TaskContext, "get", lambda: SimpleNamespace(partitionId=int)
    )
    batches = [pa.RecordBatch.from_pylist([{"n": n}]) for n in range(50)]
    [attempts] = endpoint.send_all(
        NotFoundEndpoint("", ""), dict, batches[0].schema, batches
    )
    assert (len(attempts), clock.now) == (250, 240)


def test_retries_run_in_due_time_order(traffic):
    attempts = traffic(
        2, lambda n, now: 500, seconds=10, retry_seconds=5, backoff=10, max_attempts=3
    )
    assert [(ts, n) for ts, n, _ in attempts] == [
        (0, 0),
        (10, 1),
        (20, 0),
        (30, 1),
        (80, 0),
        (90, 1),
    ]


def test_exponential_backoff_recovers_from_outage_with_bounded_queue(
    traffic, monkeypatch
):
    monkeypatch.setattr(endpoint, "_MAX_WAITING", 10)
    attempts = traffic(
        100, lambda n, now: 503 if now < 3600 else 200, backoff=2, max_attempts=8
    )
    assert sorted(n for _, n, status in attempts if status == 200) == list(range(100))
    assert {n for _, n, status in attempts if status == 503} == set(range(10))


def test_rate_limit_applies_to_retries(traffic):
    attempts = traffic(20, lambda n, now: 500 if n % 2 else 200, requests_per_minute=30)
    assert min(curr[0] - prev[0] for prev, curr in pairwise(attempts)) == pytest.approx(
        2
    )


def test_idle_token_bucket_is_capped_at_burst_size(clock):
    bucket = TokenBucket(interval=2, burst=3, slowest=60)
    times = []
    clock.now = 100
    for _ in range(5):
        bucket.take()
        times.append(clock.now)
    assert times == [100, 100, 100, 102, 104]


def test_connection_throttles_on_429_then_recovers(traffic):
    attempts = traffic(1000, lambda n, now: 429 if now < 30 else 200)
    assert sum(status == 429 for *_, status in attempts) == 7
    assert sum(status == 200 for *_, status in attempts) == 1000
    assert attempts[500][0] == attempts[900][0]
