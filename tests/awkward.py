"""Synthetic input tables with a high rate of ties, boundary values and malformed data."""

import json
import random
from datetime import date, datetime, timedelta

from tests.building import (
    NOON,
    SHEET_NUMERIC_COLUMNS,
    SHEET_TIME_COLUMNS,
    document,
    make_custom_field,
    make_page_row,
    make_response_row,
    make_staged_row,
)
from ticketmill.model.custom_fields import Field

LABELS = [None, "", "Campo", "campo ", "É", "É", "\U0001f600", "～"]
TAGS = [None, "", "a,b", "[vip]", "d'água", "usina parada", "x", '"y"']
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "2024-02-30",
    " 2024-06-25",
    "2024-06-25\n",
    "2024-06-25T24:00:00",
]
BOUNDARY_DAYS = [
    "03-01",
    "03-10",
    "04-01",
    "06-01",
    "06-17",
    "06-23",
    "06-24",
    "06-25",
    "07-01",
]
AMOUNTS = [
    *(
        "R$ 1.234,56",
        "1.234",
        "1.23",
        "R$",
        " ",
        "",
        None,
        "n/a",
        "N/a",
        "-1,5",
        ".5",
        "5.",
        "1e3",
    ),
    *("1e999", "NaN", "12d", "1_0", "R$ 9,90", " 7\u0085", "9" * 17, "+2R$0", "٣"),
]
NUMBERS = [None, float("nan"), 0.0, 1.5, -2.25, 310.5]
INVALID_BODIES = [
    None,
    "",
    "null",
    "<html></html>",
    '{"id": 1',
    '[{"id": 1},',
    '{"id": 1} x',
    "7",
]
TICKET_IDS = [None, 0, -4, *range(1, 40)]


class RandomDataGenerator(random.Random):
    def some(self, factory, max_size):
        """Return None or a list of up to ``max_size`` items, each None or built by ``factory``."""
        if self.random() < 0.1:
            return None
        return [
            factory() if self.random() < 0.9 else None
            for _ in range(self.randint(0, max_size))
        ]

    def time_text(self):
        """Return a timestamp at or near local midnight in any valid format, or an invalid value."""
        if self.random() < 0.15:
            return self.choice(INVALID_TIMESTAMPS)
        midnight = datetime.fromisoformat(f"2024-{self.choice(BOUNDARY_DAYS)}T03:00:00")
        instant = midnight + timedelta(
            microseconds=self.choice([0, 0, 1, -1, -1_800_000_000])
        )
        tz_suffix, offset_hours = self.choice(
            [("", 0), ("z", 0), ("-18:00", -18), ("+05:30", 5.5)]
        )
        wall_time = instant + timedelta(hours=offset_hours)
        return (
            wall_time.isoformat(self.choice("Tt "), "microseconds")
            + self.choice(["", "9"])
            + tz_suffix
        )

    def local_time(self):
        day = self.choice(
            ["2022-12-31", "2023-01-01", "2023-03-12", "2024-01-31", "2024-02-01"]
        )
        return self.choice(
            [None, *(datetime.fromisoformat(f"{day}T0{h}:00") for h in (0, 2, 3))]
        )

    def request_time(self):
        return NOON + timedelta(
            minutes=5 * self.randint(0, 6), microseconds=self.choice([0, 0, 1])
        )

    def status_code(self):
        return self.choice([200] * 7 + [None, 429, 500])

    def contact(self):
        details = {
            name: self.choice(LABELS) for name in ("businessName", "email", "phone")
        }
        return {"id": self.choice([None, "", "c1", "c1", "c1", "C1", "c2"])} | details

    def custom_entry(self):
        date_fields = [
            Field.PLANT_DOWNTIME_START_DATE,
            Field.PLANT_DOWNTIME_SOLUTION_DATE,
        ]
        amount_fields = [
            Field.SERVICE_COST,
            Field.SV_COST,
            Field.ESTIMATED_SERVICE_COST,
            None,
            1,
        ]
        answers = [None, "", "Sim", "N/A"]
        return self.choice(
            [
                make_custom_field(self.choice(date_fields), self.time_text()),
                make_custom_field(
                    self.choice(amount_fields),
                    self.choice(AMOUNTS),
                    self.choice(AMOUNTS),
                ),
                make_custom_field(
                    Field.SATISFACTION_SURVEY_SENT,
                    self.choice(answers),
                    self.choice(answers),
                ),
            ]
        )

    def link(self):
        return {"id": self.choice([*TICKET_IDS, -9, 77, 78])}

    def content(self):
        """Generate a document's fields, excluding its id and last update time."""
        return {
            "subject": self.choice([*LABELS, 'line\n"two" \\']),
            "serviceFirstLevel": self.choice([None, "", "Reparo", "Reparo", "Reparo"]),
            "status": self.choice(LABELS[:4]),
            "urgency": self.choice(LABELS[:3]),
            "ownerTeam": self.choice(LABELS[:3]),
            "isDeleted": self.choice([None, False, False, False, True]),
            "createdDate": self.time_text(),
            "resolvedIn": self.choice([None, self.time_text(), self.time_text()]),
            "slaSolutionDate": self.time_text(),
            "owner": self.choice([None, {"businessName": self.choice(LABELS[:3])}]),
            "tags": self.some(lambda: self.choice(TAGS), 7),
            "clients": self.some(self.contact, 4),
            "satisfactionSurveyResponses": self.some(self.contact, 1),
            "parentTickets": self.some(self.link, 2),
            "childrenTickets": self.some(self.link, self.choice([0, 0, 2])),
            "customFieldValues": self.some(self.custom_entry, 12),
        }

    def ticket(self, row_seed):
        """Generate a flattened ticket's columns. The same seed always produces the same row."""
        rng = RandomDataGenerator(row_seed)
        label_columns = [
            "status",
            "category",
            "owner_team",
            "owner_business_name",
            "warranty",
            "tag1",
        ]
        time_columns = [
            "created_date",
            "last_update",
            "resolved_in",
            "sla_solution_date",
            "closed_in",
        ]
        amount_columns = [
            "service_cost",
            "real_client_charge",
            "entry_value",
            "final_payment_value",
        ]
        dates = [None, date(2023, 1, 31), date(2023, 2, 1)]
        return {
            **{
                name: rng.choice(LABELS)
                for name in [*label_columns, "tag2", "tag5", "sla_delay_reason"]
            },
            **{name: rng.local_time() for name in time_columns},
            **{name: rng.choice(NUMBERS) for name in amount_columns},
            **{
                name: rng.choice(dates)
                for name in ("payment_entry_date", "final_payment_date")
            },
            "estimated_service_cost": rng.choice(AMOUNTS),
            "is_deleted": rng.choice([None, False, False, True]),
        }

    def listing_body(self):
        if self.random() < 0.1:
            return self.choice([*INVALID_BODIES, "{}"])
        malformed = [{}, None, 7, {"id": "8"}, {"id": 9.5}, {"ID": 3}, [{"id": 2}]]
        elements = [self.link() for _ in range(self.choice([0, 1, 5, 5, 19, 20]))]
        return json.dumps(elements + [self.choice(malformed)] if elements else [])

    def detail_body(self, ticket_id):
        if self.random() < 0.2:
            return self.choice([*INVALID_BODIES, "[]"])
        body = {
            "id": self.choice([ticket_id] * 6 + [ticket_id + 1, None, 0, "5"]),
            "lastUpdate": self.time_text(),
            "stoppedTime": self.choice([5, "5", "soon", None]),
            self.choice(["extra", "Status"]): self.choice(
                [1.5, "true", True, {}, [], "{}", None]
            ),
        }
        return json.dumps(body | self.content(), indent=self.choice([None, 1]))

    def sheet_row(self, row_id):
        date_strings = [
            "05/03/2024",
            "10/03/2024 02:30:00",
            "5/3/2024",
            "31/02/2024",
            "",
            None,
        ]
        json_cells = {
            "owner_json": {
                "businessName": self.choice(LABELS),
                "profileType": 3,
                "nickname": 1,
            },
            "tags_json": self.some(lambda: self.choice(TAGS), 3),
            "clients_json": self.some(self.contact, 2),
            "parents_json": self.some(self.link, 2),
        }
        return {
            "sheet_row_id": row_id,
            "id": self.choice(TICKET_IDS),
            "status": self.choice(LABELS),
            **{name: self.choice(date_strings) for name in SHEET_TIME_COLUMNS},
            **{name: self.choice(NUMBERS) for name in SHEET_NUMERIC_COLUMNS},
            **{
                name: self.choice(
                    [json.dumps(cell), self.choice([*INVALID_BODIES, "{}", "[]"])]
                )
                for name, cell in json_cells.items()
            },
        }

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed):
    """Generate rows for each table, skewed so that about a third belong to ticket 1."""
    rng = RandomDataGenerator(seed)

    def pick_skewed_id(choices):
        return 1 if rng.random() < 0.3 else rng.choice(choices)

    def generate_document(fetch_id):
        fetched_at = datetime(2024, 6, 22, 3) + timedelta(
            rng.randint(0, 10), rng.choice([0, -1])
        )
        fields = rng.content() | {"fetched_at": fetched_at}
        return document(fetch_id, pick_skewed_id(TICKET_IDS), rng.time_text(), **fields)

    def generate_listing_page(page_id):
        scan_and_skip = rng.randint(1, 8), rng.choice([0, 0, 20, 20, 40, 60, 10])
        return make_page_row(
            page_id,
            *scan_and_skip,
            rng.listing_body(),
            rng.status_code(),
            rng.request_time(),
        )

    def generate_detail_response(request_id):
        ticket_id = pick_skewed_id(range(1, 25))
        response = rng.detail_body(ticket_id), rng.status_code(), rng.request_time()
        return make_response_row(request_id, rng.randint(1, 8), ticket_id, *response)

    def generate_scan(scan_id):
        start, end = (
            rng.request_time() - timedelta(minutes=lookback) for lookback in (30, 20)
        )
        run_day = date(2024, 7, rng.randint(8, 11))
        return {
            "scan_id": scan_id,
            "run_day": run_day,
            "slice_start": start,
            "slice_end": end,
        }

    def generate_staged_ticket(load_id):
        ticket_id = pick_skewed_id(range(0, 90, 3))
        columns = rng.ticket(ticket_id + rng.choice([0, 0, 1000, 2000]))
        return make_staged_row(
            load_id, ticket_id, **columns, batch_date=date(2024, 2, rng.randint(1, 3))
        )

    def generate_version(version_id):
        ticket_id = pick_skewed_id(range(-1, 80))
        day_boundary = datetime(2024, 6, 23, 3) + timedelta(
            rng.randint(0, 20), 0, rng.choice([0, -1])
        )
        return {
            "version_id": version_id,
            "ticket_id": ticket_id,
            "published_at": datetime(2024, 6, 24, 11) + timedelta(hours=2 * version_id),
            "changed_at": rng.choice(
                [None, day_boundary, day_boundary, *[pick_time_in_scan_range()] * 4]
            ),
            "body": rng.detail_body(ticket_id),
        }

    def pick_time_in_scan_range():
        return rng.request_time() - timedelta(minutes=rng.choice([20, 30]))

    return {
        "ticket_docs": rng.with_copies([generate_document(i) for i in range(300)]),
        "listing_pages": [generate_listing_page(i) for i in range(70)],
        "detail_responses": rng.with_copies(
            [generate_detail_response(i) for i in range(250)]
        ),
        "stored_tickets": [
            {"id": key} | rng.ticket(key) for key in range(-5, 70) if key % 7
        ],
        "staged_tickets": [
            generate_staged_ticket(i) for i in rng.sample(range(500), 120)
        ],
        "ticket_sheets": [rng.sheet_row(i) for i in range(80)],
        "listing_scans": [generate_scan(i) for i in range(2, 12)],
        "service_versions": rng.with_copies([generate_version(i) for i in range(230)]),
    }
