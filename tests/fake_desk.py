"""A made-up help desk that answers inside the task, so that tests need no server."""

import json
import re
from urllib.parse import parse_qsl

from ticketmill.sources.endpoint import Endpoint

# Tickets 1 to 205 fill more than one wave of pages. Ticket 300 lies on the boundary of two scans,
# and tickets 400 and 500 lie just outside the local day 2024-07-08.
TICKET_UPDATE_TIMES = dict.fromkeys(range(1, 206), "2024-07-08T12:00:00") | {
    300: "2024-07-08T09:00:00",
    400: "2024-07-08T02:59:59",
    500: "2024-07-09T03:00:01",
}
FLAKY_TICKET, LOST_TICKET = 7, 8


class FakeDesk(Endpoint):
    def send(self, request, attempt):
        query = dict(parse_qsl(request["query"]))
        if "id" in query:
            return self.ticket(int(query["id"]), attempt)
        if query["$skip"] == "20" and attempt == 0:
            return 200, "<html>busy</html>"
        pattern = r"lastUpdate ge (\S+\.\d+)z and lastUpdate le (\S+\.\d+)z"
        bounds = re.fullmatch(pattern, query["$filter"]).groups()
        since, until = (bound.removesuffix(".00") for bound in bounds)
        changed = [
            {query["$select"]: n}
            for n, time in TICKET_UPDATE_TIMES.items()
            if since <= time <= until
        ]
        return 200, json.dumps(changed[int(query["$skip"]) :][: int(query["$top"])])

    def ticket(self, ticket_id, attempt):
        if ticket_id == LOST_TICKET:
            return 404, None
        if ticket_id == FLAKY_TICKET and attempt < 2:
            return None, None
        return 200, json.dumps(
            {"id": ticket_id, "lastUpdate": TICKET_UPDATE_TIMES[ticket_id]}
        )
