"""Per-task HTTP client for the ticket service, with retries and rate limiting.

The modules that call the service use no other code from this package. They are pickled by value
with each task, so the package does not need to be installed on executors.
"""

import heapq
import json
import math
import sys
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import ProxyHandler, build_opener

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Request ids combine a microsecond timestamp with the partition id, which must be below this limit.
MAX_CONNECTIONS = 2048

_RESPONSES_PER_BATCH = 256
# Backpressure: send no new requests while this many are queued for retry, e.g. during an outage.
_MAX_WAITING = 10_000
# Delay between requests after the first HTTP 429 response, in seconds.
_INITIAL_RETRY_DELAY = 0.25

RawResponse = tuple[int | None, str | None]


@dataclass(frozen=True)
class Endpoint:
    """Connection, retry and rate limit settings for the service.

    The retry delay is multiplied by ``backoff`` after each retry. After an idle period, up to
    ``burst`` requests are sent without waiting.
    """

    url: str
    token: str = field(repr=False)
    proxy: str | None = field(default=None, repr=False)
    max_attempts: int = 5
    retry_seconds: float = 60
    timeout_seconds: float = 30
    backoff: float = 1
    requests_per_minute: float = math.inf
    burst: int = 1

    def send(self, request: dict, attempt: int) -> RawResponse:
        """Send the request's ``query`` and return ``(status, body)``, both None if no response.

        Exceptions are suppressed because their messages can contain the URL and leak the token.
        """
        auth_param = urlencode({"token": self.token})
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{auth_param}&{request['query']}"
        proxies = {"http": self.proxy, "https": self.proxy} if self.proxy else None
        opener = build_opener(ProxyHandler(proxies))
        try:
            with opener.open(request_url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8-sig", "replace")
        except HTTPError as error:
            error.close()
            return error.code, None
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class Attempt:
    """A request and its response. ``content`` is the parsed body if valid, otherwise None."""

    request: dict
    sent_at: int
    status: int | None
    body: str | None
    content: object


class TokenBucket:
    """Rate limiter that adds a token every ``interval`` seconds, up to a capacity of ``burst``.

    The bucket starts empty so that consecutive short tasks cannot exceed the rate limit. While the
    service throttles requests, the refill interval backs off to at most ``slowest`` seconds.
    """

    def __init__(self, interval: float, burst: int, slowest: float):
        self._interval = interval
        self._burst = burst
        self._slowest = slowest
        self._tokens = 0.0
        self._pause = 0.0
        self._counted_at = time.monotonic()

    def take(self) -> None:
        """Block until a token is available, then consume it."""
        if interval := max(self._interval, self._pause):
            new_tokens = (time.monotonic() - self._counted_at) / interval
            self._tokens = min(self._tokens + new_tokens, self._burst)
            if self._tokens < 1:
                time.sleep((1 - self._tokens) * interval)
            self._tokens = max(self._tokens - 1, 0)
        self._counted_at = time.monotonic()

    def adapt(self, throttled: bool) -> None:
        """Double the delay if the request was throttled; otherwise halve it."""
        if throttled:
            next_delay = max(2 * self._pause, 2 * self._interval, _INITIAL_RETRY_DELAY)
            self._tokens, self._pause = 0, min(next_delay, self._slowest)
        else:
            self._pause = self._pause / 2 if self._pause > _INITIAL_RETRY_DELAY else 0


class Connection:
    """Sends one task's requests sequentially, within the endpoint's rate limit."""

    def __init__(self, endpoint: Endpoint):
        self._endpoint = endpoint
        self._clock = _monotonic_microseconds()
        interval = 60 / endpoint.requests_per_minute
        self._bucket = TokenBucket(interval, endpoint.burst, endpoint.retry_seconds)

    def send(self, requests: Iterable[dict], expected: type) -> Iterator[Attempt]:
        """Send the requests with retries and yield every attempt.

        A request is tried up to ``max_attempts`` times until it returns JSON of the ``expected``
        type. Failed requests wait in a priority queue ordered by retry time while new ones are
        sent. The task sleeps for a retry only when it has nothing else to send.
        """
        endpoint = self._endpoint
        pending = iter(requests)
        retry_queue = []
        tiebreaker = count()
        while True:
            retry_due = retry_queue and (
                retry_queue[0][0] <= time.monotonic()
                or len(retry_queue) >= _MAX_WAITING
            )
            request = None if retry_due else next(pending, None)
            retries = 0
            if request is None:
                if not retry_queue:
                    return
                retry_at, _, retries, request = heapq.heappop(retry_queue)
                time.sleep(max(retry_at - time.monotonic(), 0))
            attempt = self._attempt(request, retries, expected)
            if attempt.content is None and retries + 1 < endpoint.max_attempts:
                retry_at = (
                    time.monotonic()
                    + endpoint.retry_seconds * endpoint.backoff**retries
                )
                heapq.heappush(
                    retry_queue, (retry_at, next(tiebreaker), retries + 1, request)
                )
            yield attempt

    def _attempt(self, request: dict, number: int, expected: type) -> Attempt:
        self._bucket.take()
        sent_at = next(self._clock)
        status, body = self._endpoint.send(request, number)
        self._bucket.adapt(throttled=status == HTTPStatus.TOO_MANY_REQUESTS)
        content = _parse_body(body, expected) if status == HTTPStatus.OK else None
        return Attempt(request, sent_at, status, body, content)


def send_all(
    endpoint: Endpoint,
    expected: type,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send a task's requests over one ``Connection`` and yield batches with one row per attempt."""
    partition_id = TaskContext.get().partitionId()
    requests = (request for batch in batches for request in batch.to_pylist())
    rows = (
        {
            **attempt.request,
            "request_id": attempt.sent_at * MAX_CONNECTIONS + partition_id,
            "requested_at": attempt.sent_at,
            "http_status": attempt.status,
            "body": attempt.body,
        }
        for attempt in Connection(endpoint).send(requests, expected)
    )
    while responses := list(islice(rows, _RESPONSES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(responses, schema)


def _parse_body(body: str | None, expected: type) -> object:
    try:
        # Python accepts NaN and Infinity, which are not valid JSON; ``int`` rejects them.
        content = json.loads(body or "", parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return content if isinstance(content, expected) else None


def _monotonic_microseconds() -> Iterator[int]:
    now = 0
    while True:
        now = max(now + 1, time.time_ns() // 1000)
        yield now
