"""Import tickets from spreadsheets into the ticket table."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions import times
from ticketmill.functions.json_text import parse_or_null
from ticketmill.functions.missing import nan_to_null, or_blank, or_zero
from ticketmill.functions.quoting import Sql
from ticketmill.model.schemas import DOCUMENT_FIELDS
from ticketmill.model.ticket_table import (
    COLUMN_BY_NAME,
    COLUMN_NAMES,
    COLUMNS,
    DATE,
    TAG_COLUMNS,
    TICKET_KEY,
    TIME,
)
from ticketmill.operators.cleanse import keep_identified, project
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.plans.load.target import (
    DATABASE_TABLE,
    Store,
    held_rows,
    open_target,
    read_tickets,
)
from ticketmill.scratch import observe_counts, materialize, new_scratch_path
from ticketmill.sources.datasets import read_table
from ticketmill.sources.files import write_report


def _whole_minutes(number: Sql) -> Sql:
    in_range = f"{number} >= -pow(2, 63) AND {number} < pow(2, 63)"
    return or_zero(f"if({in_range}, try_cast({number} AS BIGINT), NULL)")


# Document fields stored as JSON strings in a sheet, and the table columns derived from them.
_JSON_FIELDS = {
    "owner": "owner_json",
    "tags": "tags_json",
    "parentTickets": "parents_json",
}
_JSON_DERIVED_COLUMNS = ("owner_business_name", "relative_tickets", *TAG_COLUMNS)

# Expressions for the table columns that map to a sheet column of the same name.
_CELL_EXPRESSIONS = {
    **{name: name for name in ("id", "is_deleted")},
    **{
        name: or_blank(name)
        for name in ("subject", "status", "justification", "owner_team")
    },
    **{c.name: times.dayfirst_timestamp(c.name) for c in COLUMNS if c.rule is TIME},
    **{c.name: times.dayfirst_date(c.name) for c in COLUMNS if c.rule is DATE},
    **{
        name: _whole_minutes(name)
        for name in ("life_time_working_time", "stopped_time")
    },
    **{name: nan_to_null(name) for name in ("service_cost", "real_client_charge")},
}

_OUTCOMES = ("inserted", "overwritten", "kept_newer")


def import_ticket_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each ticket's latest spreadsheet version, unless the stored row is newer.

    Existing rows keep their values in columns that the sheets do not provide. Returns the full
    table, with the ``sheet_row_id`` that was applied to each row, if any.
    """
    output_dir = output_dir or new_scratch_path(spark, "sheet-import")
    target = open_target(spark, data_dir, output_dir, database, table_name)
    versions = _sheets_to_ticket_rows(read_table(spark, data_dir, "ticket_sheets"))
    latest_versions = materialize(
        get_latest_per_key(versions, TICKET_KEY, ["last_update", "sheet_row_id"])
    )

    stored_rows = held_rows(target, latest_versions).selectExpr(
        "id", "struct(*) AS held"
    )
    sheet_columns = (*_CELL_EXPRESSIONS, *_JSON_DERIVED_COLUMNS)
    columns = {
        n: n if n in sheet_columns else f"if(held IS NULL, {n}, held.{n})"
        for n in COLUMN_NAMES
    }
    outcome_expr = """CASE WHEN held IS NULL THEN 'inserted'
        WHEN struct(held.last_update) > struct(last_update) THEN 'kept_newer'
        ELSE 'overwritten' END"""
    columns |= {"sheet_row_id": "sheet_row_id", "outcome": outcome_expr}
    merged_rows, counts = observe_counts(
        project(latest_versions.join(stored_rows, "id", "left"), columns),
        **{name: f"outcome = '{name}'" for name in _OUTCOMES},
    )
    upsert_rows = materialize(merged_rows).filter("outcome <> 'kept_newer'")
    target.upsert(upsert_rows.selectExpr(*COLUMN_NAMES), TICKET_KEY)
    write_report(spark, output_dir, "sheet-import", **counts.get)
    return read_tickets(target).join(
        upsert_rows.select("id", "sheet_row_id"), "id", "left"
    )


def _sheets_to_ticket_rows(sheets: DataFrame) -> DataFrame:
    """Convert sheet rows to ticket rows. Missing fields get the same defaults as in a document."""
    # Treat each sheet row as a document with only its JSON fields populated.
    document_exprs = {
        name: (
            parse_or_null(_JSON_FIELDS[name], data_type)
            if name in _JSON_FIELDS
            else f"CAST(NULL AS {data_type})"
        )
        for name, data_type in DOCUMENT_FIELDS.items()
    }
    row_id_column = {"sheet_row_id": "sheet_row_id"}
    typed_rows = project(
        keep_identified(sheets, "id"),
        document_exprs | _CELL_EXPRESSIONS | row_id_column,
    )
    columns = {
        n: n if n in _CELL_EXPRESSIONS else COLUMN_BY_NAME[n].value
        for n in COLUMN_NAMES
    }
    return project(typed_rows, columns | row_id_column)
