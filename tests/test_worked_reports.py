"""Tests for history and report jobs, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

from tests.building import NOON, document, make_custom_field, make_links
from tests.comparing import assert_same_rows, collect_sorted_rows
from ticketmill.model.custom_fields import Field
from ticketmill.plans.hierarchy.links import (
    descendant_cost_rollup,
    hierarchy_link_audit,
)
from ticketmill.plans.history import clients, timeline
from ticketmill.plans.reports import finance, service_level, workload

JANUARY = date(2024, 1, 1)
DUE = datetime(2024, 1, 10)


def add_stored_tickets(folder, *tickets):
    """Store tickets with ids from 1, plus a soft-deleted copy of the first that jobs must ignore."""
    rows = [tickets[0] | {"is_deleted": True}, *tickets]
    return folder.add(stored_tickets=[row | {"id": n} for n, row in enumerate(rows)])


def add_ticket_docs(folder, *tickets):
    rows = [
        document(n, n, "2024-03-01", **fields) for n, fields in enumerate(tickets, 1)
    ]
    return folder.add(ticket_docs=rows)


def test_versions_are_ordered_by_update_time_then_fetch(spark, folder):
    def at_hour(hour):
        return datetime(2024, 3, 1, hour)

    versions = [
        document(1, 7, "2024-03-01T18:00:00Z", ownerTeam="A"),
        document(2, 7, "2024-03-01T14:00:00Z", ownerTeam="overruled"),
        document(3, 7, "2024-03-01T23:00:00+09:00"),
        document(4, 7, "2024-03-01T15:00:00Z", ownerTeam=""),
        document(5, 7, "2024-03-01T12:00:00Z", ownerTeam="A"),
        document(6, 7, "tomorrow", ownerTeam="undated"),
        document(7, 0, "2024-03-02"),
    ]
    folder.add(ticket_docs=versions * 2)
    assert collect_sorted_rows(timeline.latest_per_ticket(spark, folder.path)) == [
        (7, 1, at_hour(15), None, "A", 6, True)
    ]
    assert collect_sorted_rows(timeline.ticket_status_history(spark, folder.path)) == [
        (7, 1, "", "A", "", at_hour(9), at_hour(11), 1),
        (7, 2, "", "", "", at_hour(11), at_hour(15), 2),
        (7, 3, "", "A", "", at_hour(15), None, 1),
    ]
    handoffs_df = timeline.team_handoffs(spark, folder.path)
    assert collect_sorted_rows(handoffs_df, *handoffs_df.columns[:2], "max_hours") == [
        ("", "A", 4),
        ("A", "", 2),
    ]


def test_client_directory_uses_latest_non_empty_contact_fields(spark, folder):
    old_clients = [
        {"id": "c", "businessName": "Old", "email": "old@example.com", "phone": "1"}
    ]
    new_clients = [
        {"id": "c", "phone": "2"},
        None,
        {"id": ""},
        {"id": "c", "email": "", "phone": "3"},
    ]
    data_dir = add_ticket_docs(
        folder, {"clients": old_clients}, {"clients": new_clients}
    )
    assert collect_sorted_rows(clients.client_directory(spark, data_dir)) == [
        ("c", "Old", "old@example.com", "3", 2, NOON, NOON)
    ]


def test_repeat_ticket_must_be_created_within_720_hours_after_resolution(spark, folder):
    base_ticket = {"clients": [{"id": "c"}], "serviceFirstLevel": "s"}
    created_dates = ["2024-03-01", "2024-03-31", "2024-03-31T00:00:01"]
    resolved = [base_ticket | {"resolvedIn": "2024-03-01"}] * 2
    data_dir = add_ticket_docs(
        folder,
        *resolved,
        *(base_ticket | {"createdDate": text} for text in created_dates),
    )
    assert collect_sorted_rows(clients.repeat_tickets(spark, data_dir)) == [
        (4, 2, "c", "s", 720)
    ]


def test_outages_merge_unless_separated_by_full_day(spark, folder):
    def make_outage(start_day, end_day):
        fields = Field.PLANT_DOWNTIME_START_DATE, Field.PLANT_DOWNTIME_SOLUTION_DATE
        entries = [
            make_custom_field(f, f"2024-06-{day}T12:00:00")
            for f, day in zip(fields, (start_day, end_day))
        ]
        return {"clients": [{"id": "c"}], "customFieldValues": entries}

    periods = [(10, 12), (13, 13), (15, "??"), (14, 13), ("??", 14)]
    data_dir = add_ticket_docs(folder, *(make_outage(*period) for period in periods))
    assert collect_sorted_rows(clients.client_downtime(spark, data_dir)) == [
        ("c", date(2024, 6, 10), date(2024, 6, 13), 4, 2),
        ("c", date(2024, 6, 15), date(2024, 6, 30), 16, 1),
    ]


def test_audit_classifies_links_and_rollup_counts_shared_descendant_once(spark, folder):
    def make_ticket(cost, *parent_ids):
        fields = [make_custom_field(Field.SERVICE_COST, cost)]
        return {"parentTickets": make_links(*parent_ids), "customFieldValues": fields}

    root = make_ticket("1", 1, 9) | {"childrenTickets": make_links(2, 0)}
    data_dir = add_ticket_docs(
        folder,
        root,
        make_ticket(None, 1),
        make_ticket("10", 1, 1),
        make_ticket("R$ 100,5", 2, 3),
    )
    assert collect_sorted_rows(descendant_cost_rollup(spark, data_dir)) == [
        (1, 1, 3, 111.5),
        (2, None, 1, 100.5),
        (3, 10, 1, 110.5),
        (4, 100.5, 0, 100.5),
    ]
    assert collect_sorted_rows(
        hierarchy_link_audit(spark, data_dir).filter("child_id < 4")
    ) == [
        (1, 1, True, False, "self"),
        (1, 2, True, True, "mutual"),
        (1, 3, True, False, "one_sided"),
        (9, 1, True, False, "dangling"),
    ]


def test_sla_deadline_is_inclusive(spark, folder):
    resolution_times = [DUE, DUE + timedelta(seconds=1), None]
    tickets = [
        {"sla_solution_date": DUE, "resolved_in": time} for time in resolution_times
    ]
    canceled = tickets[2] | {"canceled_in": DUE}
    future_deadline = datetime(2024, 2, 1)
    data_dir = add_stored_tickets(
        folder, *tickets, canceled, {"sla_solution_date": future_deadline}
    )
    assert collect_sorted_rows(service_level.sla_compliance(spark, data_dir)) == [
        (JANUARY, "", 1, 2, 0, 1 / 3),
        (date(2024, 2, 1), "", 0, 0, 1, None),
    ]


def test_tied_delay_reasons_share_rank(spark, folder):
    delays = [
        ("parts", 1),
        ("parts", 2),
        (None, 4),
        ("", 8),
        ("rain", 0.5),
        ("on time", 0),
    ]
    tickets = [
        {
            "sla_solution_date": DUE,
            "resolved_in": DUE + timedelta(hours=hours),
            "sla_delay_reason": reason,
        }
        for reason, hours in delays
    ]
    assert collect_sorted_rows(
        service_level.sla_delay_reasons(spark, add_stored_tickets(folder, *tickets))
    ) == [
        ("", "", 2, 0.4, 6, 1),
        ("", "parts", 2, 0.4, 1.5, 1),
        ("", "rain", 1, 0.2, 0.5, 3),
    ]


def test_response_rate_counts_only_sent_surveys(spark, folder):
    def make_ticket(team, sent, responses):
        fields = {
            "customFieldValues": [
                make_custom_field(Field.SATISFACTION_SURVEY_SENT, sent)
            ]
        }
        return fields | {"ownerTeam": team, "satisfactionSurveyResponses": responses}

    tickets = (
        make_ticket(None, "Sim", [None]),
        make_ticket("", "Sim", []),
        make_ticket("B", "sim", [{}]),
    )
    assert collect_sorted_rows(
        service_level.survey_response_rate(spark, add_ticket_docs(folder, *tickets))
    ) == [
        ("", 2, 2, 1, 0, 0.5),
        ("B", 1, 0, 0, 1, None),
    ]


def test_backlog_includes_tickets_created_before_report_period(spark, folder):
    before_period = datetime(2022, 5, 1)
    jan_2 = datetime(2023, 1, 2)
    jan_3 = datetime(2023, 1, 3)
    data_dir = add_stored_tickets(
        folder,
        {"created_date": before_period, "closed_in": jan_3, "resolved_in": DUE},
        {"created_date": jan_2, "canceled_in": before_period},
        {"resolved_in": jan_2},
    )
    daily_rows = workload.daily_backlog(spark, data_dir).orderBy("report_day").collect()
    assert [row[2:] for row in daily_rows] == [
        (0, 0, 1),
        (1, 1, 1),
        (0, 1, 0),
        *[(0, 0, 0)] * 393,
    ]


def test_top_owners_breaks_ties_by_code_point(spark, folder):
    names = ["z", "z", "a", "Z", "É", "", None]
    tickets = [{"resolved_in": DUE, "owner_business_name": name} for name in names]
    data_dir = add_stored_tickets(
        folder, tickets[0] | {"life_time_working_time": 5}, *tickets[1:]
    )
    assert collect_sorted_rows(workload.top_owners(spark, data_dir)) == [
        (JANUARY, "", 1, "z", 2, 5),
        (JANUARY, "", 2, "Z", 1, 0),
        (JANUARY, "", 3, "a", 1, 0),
    ]


def test_tag_pair_lift_includes_untagged_tickets(spark, folder):
    both_tags = {"tag1": "a", "tag2": "B", "tag5": "a"}
    single_tag = {"tag1": "", "tag3": "a"}
    data_dir = add_stored_tickets(folder, both_tags, single_tag, {})
    assert collect_sorted_rows(workload.tag_pairs(spark, data_dir)) == [
        ("B", "a", 1, 1, 2, 1.5)
    ]


def test_margin_rollup_includes_subtotals(spark, folder):
    amounts = [
        (None, 100.0, 60.0),
        ("Sim", 0.0, 15.0),
        ("Sim", float("inf"), 1.0),
        ("", 1.0, None),
    ]
    tickets = [
        dict(zip(("warranty", "real_client_charge", "service_cost"), a))
        for a in amounts
    ]
    assert_same_rows(
        finance.service_margin_rollup(
            spark, add_stored_tickets(folder, *tickets)
        ).collect(),
        [
            ("detail", "", "", 1, 0, 100.0, 60.0, 0.4),
            ("detail", "", "Sim", 1, 1, 0.0, 15.0, None),
            ("service", "", None, 2, 1, 100.0, 75.0, 0.25),
            ("total", None, None, 2, 1, 100.0, 75.0, 0.25),
        ],
    )


def test_unparseable_estimates_are_counted_separately(spark, folder):
    costs = [
        (None, "R$ 9,5 ", 10.0),
        ("", "1e1", 10.0),
        ("", "5", 0.0),
        ("x", "1.234,56", 1.0),
    ]
    tickets = [
        dict(zip(("category", "estimated_service_cost", "service_cost"), c))
        for c in costs
    ]
    assert collect_sorted_rows(
        finance.cost_estimate_variance(spark, add_stored_tickets(folder, *tickets))
    ) == [
        ("", 2, 0, 1, 19.5, 20, 0.25),
        ("x", 0, 1, 0, None, None, None),
    ]


def test_payment_requires_date_and_finite_amount(spark, folder):
    billed = {
        "resolved_in": DUE,
        "real_client_charge": 100.0,
        "payment_entry_date": JANUARY,
    }
    final_payment = {
        "final_payment_value": 70.0,
        "final_payment_date": date(2024, 1, 31),
    }
    data_dir = add_stored_tickets(
        folder,
        billed
        | final_payment
        | {"entry_value": 30.0, "final_payment_date": date(2024, 3, 1)},
        billed | final_payment | {"entry_value": 30.0},
        billed | {"entry_value": float("nan"), "final_payment_value": 5.0},
    )
    assert collect_sorted_rows(finance.monthly_payments(spark, data_dir)) == [
        (JANUARY, 3, 2, 60, 70, 130),
        (date(2024, 3, 1), 1, 1, 0, 70, 200),
    ]
    assert collect_sorted_rows(finance.unpaid_balances(spark, data_dir)) == [
        (1, "", 21, 100, 30, 70),
        (3, "", 21, 100, 0, 100),
    ]
