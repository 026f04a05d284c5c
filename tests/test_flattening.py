"""Tests for flattening nested documents into rows."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from tests.building import document, make_custom_field, make_links
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from ticketmill.model.custom_fields import Field
from ticketmill.model.schemas import DOCUMENT_FIELDS
from ticketmill.model.ticket_table import to_ticket_rows
from ticketmill.operators import cleanse, nested
from ticketmill.plans.quality.cells import rejected_cells
from ticketmill.plans.transform import documents
from ticketmill.sources.datasets import read_table

TICKET = document(
    1,
    101,
    "2024-03-05T14:00:00.5",
    subject="Inversor offline",
    createdDate="2024-03-01T02:30:15.9876543",
    closedIn="ontem",
    lifeTimeWorkingTime=960,
    owner={"businessName": "Agent 1", "personType": 1},
    tags=["usina parada", "a,b", "[vip]"],
    clients=[{"id": "c9", "email": "c9@example.com"}, None, {"id": "c7"}, {"id": "c8"}],
    parentTickets=[],
    childrenTickets=make_links(102, 103),
    customFieldValues=[
        make_custom_field(Field.AUTHORIZED_BY, "N/A", "unused"),
        make_custom_field(Field.ESTIMATED_SERVICE_COST, "R$ 100,00"),
        make_custom_field(Field.SERVICE_COST, "R$ 150,50"),
        make_custom_field(Field.SERVICE_COST, "999"),
        make_custom_field(
            Field.PLANT_DOWNTIME_SOLUTION_DATE, "2024-03-05T02:59:59.000Z"
        ),
        make_custom_field(Field.NEXT_CONTACT_DATE, "2024-03-10"),
        make_custom_field(Field.RESPONSIBLE_TEAM, "", "Equipe A", "B"),
        make_custom_field(Field.WARRANTY, None),
        make_custom_field(Field.WARRANTY, "Sim"),
        make_custom_field(Field.REAL_CLIENT_CHARGE, "R$ 1.234,56"),
        make_custom_field(Field.ENTRY_VALUE, "R$"),
        make_custom_field(Field.FINAL_PAYMENT_VALUE, "0"),
        make_custom_field(Field.SV_COST, "R$ 5,00"),
        make_custom_field(7, "not configured"),
    ],
)


def test_normalized_ticket_matches_hand_computed_values(spark, folder):
    row = documents.normalize_tickets(spark, folder.add(ticket_docs=[TICKET])).first()
    expected = {
        "subject": "Inversor offline",
        "justification": "",
        "is_deleted": None,
        "created_date": datetime(2024, 2, 29, 23, 30, 15),
        "last_update": datetime(2024, 3, 5, 11),
        "closed_in": None,
        "owner_business_name": "Agent 1",
        "life_time_working_time": 960,
        "stopped_time": 0,
        "relative_tickets": "Pai",
        "tag1": "usinaparada",
        "tag3": "b",
        "tag4": "vip",
        "tag5": None,
        "authorized_by": "",
        "estimated_service_cost": "R$ 100,00",
        "service_cost": 150.5,
        "plant_downtime_solution_date": date(2024, 3, 4),
        "next_contact_date": date(2024, 3, 9),
        "responsible_team": "Equipe A",
        "warranty": "",
        "real_client_charge": None,
        "entry_value": None,
        "final_payment_value": 0.0,
        "sv_cost": None,
    }
    assert {name: row[name] for name in expected} == expected


def test_unparseable_values_are_reported_as_rejected_cells(spark, folder):
    rejected_df = rejected_cells(spark, folder.add(ticket_docs=[TICKET, TICKET]))
    assert collect_sorted_rows(rejected_df, "column_name", "raw_value", "reason") == [
        ("closed_in", "ontem", "bad_time"),
        ("real_client_charge", "R$ 1.234,56", "bad_amount"),
        ("sv_cost", "R$ 5,00", "bad_amount"),
    ]


def test_wide_format_includes_fields_omitted_from_ticket_table(spark, folder):
    labels = [
        {"entry_no": 90, "field_id": 7, "field_label": "Nº da peça (nova)"},
        {
            "entry_no": 91,
            "field_id": int(Field.SERVICE_COST),
            "field_label": "Gasto final",
        },
    ]
    data_dir = folder.add(ticket_docs=[TICKET], custom_fields=labels)
    wide_df = documents.normalize_tickets_wide(spark, data_dir)
    extra_fields = {
        "owner_person_type": 1,
        "created_by_business_name": None,
        "clients_0_email": "c9@example.com",
        "clients_1_id": "",
        "clients_3_id": "c8",
        "children_ticket_ids": "102, 103",
        "7_no_da_peca_nova": "not configured",
        "93889_gasto_final": "R$ 150,50",
    }
    expected = (
        documents.normalize_tickets(spark, data_dir).first().asDict() | extra_fields
    )
    assert expected.items() <= wide_df.first().asDict().items()
    assert "clients_4_id" not in wide_df.columns
    assert not [dtype for _, dtype in wide_df.dtypes if "<" in dtype]


def test_large_clients_array_does_not_widen_schema(spark, folder):
    baseline_columns = documents.normalize_tickets_wide(spark, folder.path).columns
    clients = [{"id": str(n)} for n in range(10_000)]
    folder.add(
        ticket_docs=[document(1, 1, None, clients=clients), document(2, 2, None)]
    )
    wide_df = documents.normalize_tickets_wide(spark, folder.path)
    many_clients_row, no_clients_row = wide_df.orderBy("id").collect()
    assert wide_df.columns == baseline_columns
    assert (
        many_clients_row.clients_3_id,
        json.loads(many_clients_row.more_clients),
    ) == ("3", clients[4:])
    assert no_clients_row.more_clients is None


def test_missing_source_field_raises(spark, small_sample):
    with pytest.raises(AnalysisException, match="closedIn"):
        to_ticket_rows(read_table(spark, small_sample, "ticket_docs").drop("closedIn"))


def test_flattening_avoids_shuffles_python_udfs_and_unused_fields(
    spark, small_sample, capsys
):
    plan = get_physical_plan(documents.normalize_tickets(spark, small_sample), capsys)
    assert not [
        term for term in ("Exchange", "Python", "clients", "personType") if term in plan
    ]


@pytest.mark.parametrize("data_dir", ["awkward", "sample"], indirect=True)
def test_serialized_columns_round_trip(spark, data_dir):
    nested_types = {
        name: dtype for name, dtype in DOCUMENT_FIELDS.items() if "<" in dtype
    }
    landed_df = read_table(spark, data_dir, "ticket_docs")
    original_df = landed_df.select("fetch_id", "id", "subject", *nested_types)
    serialized_df = documents.serialize_nested(spark, data_dir).toDF(
        *original_df.columns
    )
    assert {dtype for name, dtype in serialized_df.dtypes if name in nested_types} == {
        "string"
    }
    assert_same_rows(
        nested.parse_columns(serialized_df, nested_types).collect(),
        original_df.collect(),
    )
    assert nested.parse_columns(original_df, nested_types).dtypes == original_df.dtypes


def test_flatten_structs_recurses_and_rejects_name_collisions(spark):
    df = spark.sql(
        "SELECT struct(struct(1 AS zipCode) AS homeTown, 2 AS `a.b`) AS person"
    )
    flattened_df = nested.flatten_structs(df, ["person"])
    assert flattened_df.first().asDict() == {
        "person_home_town_zip_code": 1,
        "person_a_b": 2,
    }
    with pytest.raises(ValueError, match="person_a_b"):
        nested.flatten_structs(df.selectExpr("*", "3 AS person_a_b"), ["person"])


def test_flatten_arrays_creates_columns_up_to_max_array_length(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (array(1, 2), array('x')), (NULL, array()) t(a, b)"
    )
    flattened_df = nested.flatten_arrays(df, ["a", "b"])
    assert flattened_df.columns == ["a_0", "a_1", "b_0"]
    assert collect_sorted_rows(flattened_df) == [("", "", ""), ("1", "2", "x")]


def test_drops_rows_with_null_zero_or_empty_keys(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (7, ''), (0, '0'), (NULL, NULL) t(number, text)"
    )
    assert collect_sorted_rows(cleanse.keep_identified(df, "number")) == [(7, "")]
    assert collect_sorted_rows(cleanse.keep_identified(df, "text")) == [(0, "0")]
