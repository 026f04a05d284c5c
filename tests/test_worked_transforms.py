"""Tests for transforms and data quality checks, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

from tests.building import (
    NOON,
    document,
    make_custom_field,
    make_links,
    make_page_row,
    make_response_row,
)
from tests.comparing import collect_sorted_rows
from ticketmill.model.custom_fields import Field
from ticketmill.plans.extract import listing
from ticketmill.plans.quality import cells, freshness, traffic
from ticketmill.plans.transform import documents, sheets

NAN = float("nan")


def test_listing_extracts_ids_only_from_objects_on_scanned_pages(spark, folder):
    mixed_body = r'[{"id": 7}, "{\"id\":55}", {"id": "8"}, {"sid": 9}, [{"id": 6}], null, {"id": 3}]'
    pages = [
        make_page_row(2, 1, 0, mixed_body),
        make_page_row(3, 1, 0, [4]),
        make_page_row(4, 1, 20, [7, 7, 0]),
        make_page_row(5, 1, 60, [5]),
    ]
    docs = [
        document(1, 7, "2024-03-01", status="valid"),
        document(2, 7, "soon", status="later"),
    ]
    folder.add(listing_pages=pages, ticket_docs=docs * 2)
    assert collect_sorted_rows(listing.paged_key_scan(spark, folder.path)) == [
        (1, 3, 0, 1),
        (1, 7, 0, 3),
    ]
    assert collect_sorted_rows(listing.detail_lookup(spark, folder.path)) == [
        (3, False, None, None, None, None),
        (7, True, 1, None, "valid", "2024-03-01"),
    ]


def test_flattening_people_contacts_and_links_preserves_all_rows(spark, folder):
    populated_fields = {
        "owner": {"businessName": " Ana", "personType": 0},
        "clients": [{"id": "c"}, None, {"id": "c", "phone": "1"}, {"id": "d"}],
        "parentTickets": make_links(None),
        "childrenTickets": [*make_links(5, 3, 5), None],
    }
    minimal_doc = document(2, None, "", parentTickets=[])
    folder.add(ticket_docs=[document(1, 7, None, **populated_fields), minimal_doc])
    assert collect_sorted_rows(documents.flatten_people(spark, folder.path)) == [
        (1, 7, " Ana", 0, None, None, None, None),
        (2, None, None, None, None, None, None, None),
    ]
    slots_df = documents.spread_contact_slots(spark, folder.path)
    columns = [
        "clients_0_id",
        "clients_1_id",
        "clients_2_phone",
        "client_count",
        "width_needed",
    ]
    assert collect_sorted_rows(slots_df, *columns) == [
        ("", "", "", 0, 4),
        ("c", "", "1", 4, 4),
    ]
    assert collect_sorted_rows(documents.related_ticket_ids(spark, folder.path)) == [
        (1, 7, "", "5, 3, 5", "Filho"),
        (2, None, "", "", "Pai"),
    ]


def test_custom_fields_use_first_entry(spark, folder):
    entries = [
        make_custom_field(Field.WARRANTY, ""),
        make_custom_field(Field.WARRANTY, "Sim"),
        make_custom_field(Field.AUTHORIZED_BY, "n/a", "item"),
        make_custom_field(Field.CALL_FOLDER, None, "N/a", "second"),
        make_custom_field(Field.SERVICE_COST, "R$ 1.234"),
        make_custom_field(Field.SV_COST, "1.23"),
        make_custom_field(Field.ENTRY_VALUE, "1.2345"),
        make_custom_field(7, "unknown"),
        make_custom_field(None, "no field"),
    ]
    folder.add(ticket_docs=[document(1, 1, None, customFieldValues=entries)])
    pivoted_df = documents.pivot_custom_fields(spark, folder.path)
    columns = [
        "field_93890",
        "field_93892",
        "field_158945",
        "field_93889",
        "field_74474",
    ]
    assert collect_sorted_rows(pivoted_df, *columns) == [
        ("", "", "N/a", "R$ 1.234", "")
    ]
    amounts_df = documents.parse_money_with_thousands(spark, folder.path)
    assert collect_sorted_rows(
        amounts_df.selectExpr("raw_value", "string(amount)")
    ) == [
        ("1.23", "1.23"),
        ("1.2345", None),
        ("R$ 1.234", "1234.00"),
    ]
    coverage_df = cells.custom_field_coverage(spark, folder.path)
    assert collect_sorted_rows(
        coverage_df.filter("field_id IN (7, 74474, 93890) OR field_id IS NULL")
    ) == [
        (7, None, 1, 1, 0, 1),
        (74474, "File_Number", 0, 0, 0, 0),
        (93890, "Warranty", 1, 0, 1, 0),
    ]


def test_ticket_tags_includes_tags_beyond_fifth_slot(spark, folder):
    tags = ["a b", None, "", "c,[d]", "e", "d'f"]
    folder.add(
        ticket_docs=[
            document(1, 1, None, tags=["old"]),
            document(2, 1, None, tags=tags),
        ]
    )
    assert collect_sorted_rows(
        documents.ticket_tags(spark, folder.path), "slot", "tag", "stored"
    ) == [
        (1, "ab", True),
        (3, "c", True),
        (4, "d", True),
        (5, "e", True),
        (6, "df", False),
    ]


def test_sheet_cells_are_parsed_independently(spark, folder):
    sheet_row = {
        "sheet_row_id": 1,
        "status": " ",
        "created_date": "01/02/2022 23:59:59",
        "last_update": "01/02/2022",
        "resolved_in": "01/02/2022 24:00:00",
        "next_contact_date": "29/02/2022",
        "stopped_time": NAN,
        "service_cost": NAN,
        "owner_json": '{"businessName": "Ana"',
        "created_by_json": '{"personType": 2, "other": 1}',
        "tags_json": '["a", null, "a"]',
        "clients_json": "{}",
        "parents_json": "[{}]",
    }
    folder.add(ticket_sheets=[sheet_row], stored_tickets=[{"id": 1, "category": "c"}])
    assert collect_sorted_rows(sheets.parse_nested(spark, folder.path)) == [
        (1, None, None, None, 2, 3, None, 1, "a|a", None, "")
    ]
    assert collect_sorted_rows(sheets.parse_dayfirst_times(spark, folder.path)) == [
        (1, None, datetime(2022, 2, 1, 23, 59, 59), *[None] * 11)
    ]
    assert collect_sorted_rows(sheets.fill_missing_values(spark, folder.path)) == [
        (1, 0, "", " ", "", "", None, 0, 0, None, None)
    ]
    assert collect_sorted_rows(sheets.append_batches(spark, folder.path)) == [
        ("stored_tickets", 1, None, None, None, None, None, "c", None, None, None),
        ("ticket_sheets", None, None, 1, None, None, " ", None, None, None, None),
    ]


def test_schema_drift_uses_last_value_per_top_level_key(spark, folder):
    later = NOON + timedelta(hours=1)
    first_response = make_response_row(
        1, 1, 1, '{"id": "1", "id": 1, "Tags": {"id": null}}'
    )
    other_responses = [
        make_response_row(2, 1, 1, {"id": 2}, requested_at=later),
        make_response_row(3, 1, 1, "[]"),
    ]
    folder.add(
        detail_responses=[
            first_response,
            first_response,
            *other_responses,
            make_response_row(4, 1, 1, {"id": ""}, 500),
        ]
    )
    assert collect_sorted_rows(traffic.payload_schema_drift(spark, folder.path)) == [
        ("Tags", "object", False, 1, 0.5, NOON, NOON),
        ("id", "number", True, 2, 1.0, NOON, later),
    ]


def test_column_profile_distinguishes_null_blank_and_nan(spark, folder):
    values = [(None, NAN), ("", None), ("a", 0.0), ("A\U0001f600", 0.0)]
    tickets = [
        {"id": n, "subject": text, "sv_cost": cost}
        for n, (text, cost) in enumerate(values)
    ]
    profile = collect_sorted_rows(
        cells.target_column_profile(spark, folder.add(stored_tickets=tickets))
    )
    assert len(profile) == 51
    assert {("subject", 4, 1, 1, 2, 2), ("tag1", 4, 4, 0, 0, None)} <= set(profile)
    assert ("sv_cost", 4, 2, 0, 1, None) in profile


def test_reconciliation_compares_local_time_truncated_to_seconds(spark, folder):
    last_update = datetime(2024, 3, 1, 9)
    source_timestamps = [
        "2024-03-01T12:00:00.9Z",
        "2024-03-01T12:00:01Z",
        "bad",
        None,
        None,
    ]
    folder.add(
        ticket_docs=[
            document(n, n, text) for n, text in enumerate(source_timestamps, 1)
        ],
        stored_tickets=[{"id": n, "last_update": last_update} for n in (1, 2, 3, 6)]
        + [{"id": 4}],
    )
    verdicts = collect_sorted_rows(
        freshness.reconcile_source_target(spark, folder.path), "id", "verdict"
    )
    assert verdicts == list(
        enumerate("current stale ahead current missing not_fetched".split(), 1)
    )


def test_lag_and_refetch_metrics_use_local_dates(spark, folder):
    def make_fetched_doc(fetch_id, ticket_id, day, hour):
        fetched_at = datetime(2024, 3, day, hour)
        return document(
            fetch_id, ticket_id, "2024-03-02T12:00:00Z", fetched_at=fetched_at
        )

    first_fetch = make_fetched_doc(1, 1, 1, 12)
    refetch = make_fetched_doc(4, 1, 10, 5)
    folder.add(
        ticket_docs=[
            first_fetch,
            make_fetched_doc(2, 2, 10, 2),
            make_fetched_doc(3, 3, 10, 3),
            refetch,
            refetch,
        ]
    )
    assert collect_sorted_rows(freshness.lookback_coverage(spark, folder.path)) == [
        (0, 1, 1, 1 / 3, False),
        (7, 1, 1, 2 / 3, False),
        (8, 1, 1, 1.0, True),
    ]
    assert collect_sorted_rows(freshness.refetch_overhead(spark, folder.path)) == [
        (date(2024, 3, 1), 1, 1, 0.0),
        (date(2024, 3, 10), 2, 1, 0.5),
        (date(2024, 3, 9), 1, 1, 0.0),
    ]
