"""Transforms that flatten nested ticket documents."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions import lists, money
from ticketmill.model.custom_fields import Field, get_field_labels, field_text
from ticketmill.model.ticket_table import (
    COLUMNS,
    TAG_COLUMNS,
    TAG_SLOTS,
    to_ticket_rows,
)
from ticketmill.model.versions import get_latest_versions
from ticketmill.operators import nested
from ticketmill.operators.cleanse import keep_identified, project
from ticketmill.sources.datasets import read_table

MONEY_FIELDS = (
    Field.ESTIMATED_SERVICE_COST,
    Field.SERVICE_COST,
    Field.ESTIMATED_CLIENT_CHARGE,
    Field.REAL_CLIENT_CHARGE,
    Field.ENTRY_VALUE,
    Field.FINAL_PAYMENT_VALUE,
    Field.SV_COST,
)

_PEOPLE = ("owner", "createdBy")
_CONTACT_LISTS = {"clients": "clients", "surveys": "satisfactionSurveyResponses"}
_RELATED_IDS = {
    "parent_ticket_ids": lists.linked_ids_text("parentTickets"),
    "children_ticket_ids": lists.linked_ids_text("childrenTickets"),
}


def normalize_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw document with a ticket id to ``fetch_id`` and the 51 table columns."""
    return to_ticket_rows(read_table(spark, data_dir, "ticket_docs"), keep=["fetch_id"])


def normalize_tickets_wide(
    spark: SparkSession, data_dir: str, *, slots: int = 4
) -> DataFrame:
    """Extend ``normalize_tickets`` with the fields the ticket table omits, fully flattened.

    Adds the owner and author, all clients and survey responses, the linked ticket ids, and one
    string column named ``<field id>_<label>`` for each field in the ``custom_fields`` table.

    The first ``slots`` clients and responses get their own columns. The rest are serialized to JSON
    in ``more_clients`` and ``more_surveys``, so a single document cannot widen the schema.
    """
    # The custom field table is configuration: each field defines an output column.
    labels = dict(
        sorted(get_field_labels(read_table(spark, data_dir, "custom_fields")).collect())
    )
    docs_df = keep_identified(read_table(spark, data_dir, "ticket_docs"), "id")
    columns = {
        "fetch_id": "fetch_id",
        **{
            column.name: column.value
            for column in COLUMNS
            if not column.raw.startswith("owner.")
        },
        **{person: person for person in _PEOPLE},
        **_CONTACT_LISTS,
        **{
            f"more_{name}": lists.tail_to_json(raw, slots)
            for name, raw in _CONTACT_LISTS.items()
        },
        **_RELATED_IDS,
        **{
            f"{field_id}_{nested.snake_case(label)}": field_text(
                field_id, one_of_many=True
            )
            for field_id, label in labels.items()
        },
    }
    wide_df = nested.flatten_structs(project(docs_df, columns), _PEOPLE)
    return nested.flatten_arrays(wide_df, list(_CONTACT_LISTS), slots)


def serialize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize struct and array columns to JSON for sinks that do not support nested types."""
    columns = {
        "fetch_id": "fetch_id",
        "id": "id",
        "subject": "subject",
        "owner_json": "owner",
        "created_by_json": "createdBy",
        "tags_json": "tags",
        "clients_json": "clients",
        "surveys_json": "satisfactionSurveyResponses",
        "parents_json": "parentTickets",
        "children_json": "childrenTickets",
        "custom_fields_json": "customFieldValues",
    }
    return nested.serialize_columns(
        project(read_table(spark, data_dir, "ticket_docs"), columns)
    )


def flatten_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the owner and author structs into prefixed columns. Missing values stay null."""
    docs_df = read_table(spark, data_dir, "ticket_docs")
    return nested.flatten_structs(docs_df.select("fetch_id", "id", *_PEOPLE), _PEOPLE)


def spread_contact_slots(
    spark: SparkSession, data_dir: str, *, width: int | None = 3
) -> DataFrame:
    """Flatten each document's clients and survey responses into numbered columns.

    The counts and ``width_needed`` reveal any truncation. Pass ``width=None`` to keep all elements.
    """
    docs_df = read_table(spark, data_dir, "ticket_docs")
    contacts_df = project(
        docs_df, {"fetch_id": "fetch_id", "id": "id", **_CONTACT_LISTS}
    )
    array_cols = list(_CONTACT_LISTS)
    with_counts_df = contacts_df.selectExpr(
        "*",
        "coalesce(array_size(clients), 0) AS client_count",
        "coalesce(array_size(surveys), 0) AS survey_count",
        f"{max(nested.get_max_array_lengths(contacts_df, array_cols).values())} AS width_needed",
    )
    return nested.flatten_arrays(with_counts_df, array_cols, width)


def related_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's parent and child ids as strings, and its role in the hierarchy."""
    role = lists.hierarchy_role("parentTickets")
    columns = {
        "fetch_id": "fetch_id",
        "id": "id",
        **_RELATED_IDS,
        "relative_tickets": role,
    }
    return project(read_table(spark, data_dir, "ticket_docs"), columns)


def pivot_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each document's custom field values into one string column per configured field."""
    exprs = [
        f"{field_text(field, one_of_many=True)} AS field_{field:d}" for field in Field
    ]
    return read_table(spark, data_dir, "ticket_docs").selectExpr(
        "fetch_id", "id", *exprs
    )


def ticket_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all cleaned tags of each ticket's latest version, even beyond the table's tag limit.

    ``slot`` is 1-based, and ``stored`` indicates whether the ticket table includes the tag.
    """
    latest_df = get_latest_versions(read_table(spark, data_dir, "ticket_docs"), "tags")
    return (
        latest_df.selectExpr("id", f"posexplode({TAG_SLOTS}) AS (position, tag)")
        .filter("tag <> ''")
        .selectExpr(
            "id",
            "position + 1 AS slot",
            "tag",
            f"position < {len(TAG_COLUMNS)} AS stored",
        )
    )


def parse_money_with_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the non-empty money fields of each ticket's latest version into exact amounts.

    The ticket table treats the dot in ``1.234`` as a decimal point and cannot parse ``1.234,56``.
    This query handles the thousands separator, so use it for accounting.
    """
    pairs = ", ".join(
        f"{f:d}L, {field_text(f, one_of_many=True)}" for f in MONEY_FIELDS
    )
    return (
        get_latest_versions(
            read_table(spark, data_dir, "ticket_docs"), f"map({pairs}) AS fields"
        )
        .selectExpr("id", "explode(fields) AS (field_id, raw_value)")
        .filter("raw_value <> ''")
        .selectExpr(
            "*", f"{money.exact_amount(money.strip_currency('raw_value'))} AS amount"
        )
    )
