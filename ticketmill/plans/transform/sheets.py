"""Transforms for spreadsheet exports, where lists and dates are strings and nulls are NaN."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions import times
from ticketmill.functions.lists import join_non_null
from ticketmill.model import schemas
from ticketmill.model.ticket_table import COLUMNS, DATE, TIME
from ticketmill.operators import cleanse
from ticketmill.operators.nested import parse_columns
from ticketmill.sources.datasets import read_table

_JSON_COLUMNS = {
    "owner_json": schemas.PERSON_TYPE,
    "created_by_json": schemas.PERSON_TYPE,
    "tags_json": schemas.TAGS_TYPE,
    "clients_json": schemas.CONTACTS_TYPE,
    "parents_json": schemas.LINKS_TYPE,
}


def parse_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the person and list JSON columns. Malformed JSON yields nulls for that cell only."""
    parsed_df = parse_columns(
        read_table(spark, data_dir, "ticket_sheets"), _JSON_COLUMNS
    )
    return parsed_df.selectExpr(
        "sheet_row_id",
        "owner_json.businessName AS owner_business_name",
        "owner_json.profileType AS owner_profile_type",
        "created_by_json.businessName AS created_by_business_name",
        "created_by_json.personType AS created_by_person_type",
        "array_size(tags_json) AS tag_count",
        "array_size(clients_json) AS client_count",
        "array_size(parents_json) AS parent_count",
        f"{join_non_null('tags_json', '|')} AS tags",
        f"{join_non_null('clients_json.id', '|')} AS client_ids",
        f"{join_non_null('parents_json.id', '|')} AS parent_ids",
    )


def parse_dayfirst_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first timestamps and dates. They are already local, so no offset is applied."""
    timestamp_cols = [column.name for column in COLUMNS if column.rule is TIME]
    date_cols = [column.name for column in COLUMNS if column.rule is DATE]
    return (
        read_table(spark, data_dir, "ticket_sheets")
        .selectExpr("sheet_row_id", "id", *timestamp_cols, *date_cols)
        .transform(cleanse.convert, timestamp_cols, times.dayfirst_timestamp)
        .transform(cleanse.convert, date_cols, times.dayfirst_date)
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with ticket table defaults: empty strings, zero minutes, null amounts."""
    text_cols = ["subject", "status", "justification", "owner_team"]
    duration_cols = ["life_time_working_time", "stopped_time"]
    amount_cols = ["service_cost", "real_client_charge"]
    return (
        read_table(spark, data_dir, "ticket_sheets")
        .selectExpr(
            "sheet_row_id", "id", *text_cols, "is_deleted", *duration_cols, *amount_cols
        )
        .transform(cleanse.fill_by_type, ["id", *text_cols, *duration_cols])
        .transform(cleanse.nans_to_null)
    )


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored, staged and spreadsheet rows, filling missing columns with null."""
    sources = ("stored_tickets", "staged_tickets", "ticket_sheets")
    batches = {name: read_table(spark, data_dir, name) for name in sources}
    lineage_cols = ["source_table", "id", "load_id", "sheet_row_id", "batch_date"]
    data_cols = [
        "subject",
        "status",
        "category",
        "owner_team",
        "is_deleted",
        "service_cost",
    ]
    unioned_df = cleanse.union_batches(batches, label="source_table")
    return cleanse.nans_to_null(unioned_df.selectExpr(*lineage_cols, *data_cols))
