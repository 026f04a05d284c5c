"""Builders for small input tables. All test names, contacts and malformed texts are synthetic."""

import json
import uuid
from datetime import date, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.model import schemas
from ticketmill.model.custom_fields import Field
from ticketmill.model.ticket_table import COLUMNS, DATE, TIME, to_ticket_rows

NOON = datetime(2024, 7, 8, 12)

SHEET_TIME_COLUMNS = [column.name for column in COLUMNS if column.rule in (TIME, DATE)]
SHEET_JSON_COLUMNS = [
    "owner_json",
    "created_by_json",
    "tags_json",
    "clients_json",
    "parents_json",
]
SHEET_NUMERIC_COLUMNS = [
    "life_time_working_time",
    "stopped_time",
    "service_cost",
    "real_client_charge",
]
SHEET_STRING_COLUMNS = [
    "subject",
    "status",
    "justification",
    "owner_team",
    *SHEET_TIME_COLUMNS,
    *SHEET_JSON_COLUMNS,
]
SHEET_SCHEMA = ", ".join(
    ["sheet_row_id bigint, id bigint, is_deleted boolean"]
    + [f"{name} string" for name in SHEET_STRING_COLUMNS]
    + [f"{name} double" for name in SHEET_NUMERIC_COLUMNS]
)


@cache
def table_schemas(spark):
    tickets_df = to_ticket_rows(spark.createDataFrame([], schemas.DOCUMENT_SCHEMA))
    ticket_ddl = ", ".join(f"{name} {dtype}" for name, dtype in tickets_df.dtypes)
    ddl_by_table = {
        "ticket_docs": schemas.TICKET_DOCS_SCHEMA,
        "listing_scans": schemas.LISTING_SCANS_SCHEMA,
        "listing_pages": schemas.LISTING_PAGES_SCHEMA,
        "detail_responses": schemas.DETAIL_RESPONSES_SCHEMA,
        "service_versions": schemas.SERVICE_VERSIONS_SCHEMA,
        "stored_tickets": ticket_ddl,
        "staged_tickets": f"load_id bigint, batch_date date, {ticket_ddl}",
        "ticket_sheets": SHEET_SCHEMA,
        "custom_fields": "entry_no bigint, field_id bigint, field_label string",
    }
    return {
        name: to_arrow_schema(StructType.fromDDL(ddl))
        for name, ddl in ddl_by_table.items()
    }


class DataFolder:
    """A directory containing every input table. All but ``custom_fields`` start out empty."""

    def __init__(self, spark, path):
        self.path = str(path)
        self._schemas = table_schemas(spark)
        field_rows = [
            {
                "entry_no": entry_no,
                "field_id": int(field),
                "field_label": field.name.title(),
            }
            for entry_no, field in enumerate(Field)
        ]
        self.add(**dict.fromkeys(self._schemas, []) | {"custom_fields": field_rows})

    def add(self, **tables):
        """Append the rows to each named table as a new Parquet file. Missing columns are null."""
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(rows, self._schemas[name])
            pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
        return self.path


def document(fetch_id, ticket_id, last_update, **fields):
    base_fields = {
        "fetch_id": fetch_id,
        "fetched_at": NOON,
        "id": ticket_id,
        "lastUpdate": last_update,
    }
    return base_fields | fields


def make_custom_field(field_id, value, *items):
    selected_items = [{"customFieldItem": item} for item in items]
    return {
        "customFieldId": field_id and int(field_id),
        "value": value,
        "items": selected_items,
    }


def make_links(*ticket_ids):
    return [{"id": ticket_id} for ticket_id in ticket_ids]


def make_page_row(
    page_id, scan_id, page_skip, content, http_status=200, requested_at=NOON
):
    return {
        "page_id": page_id,
        "scan_id": scan_id,
        "start_date": date(2024, 7, 1),
        "end_date": date(2024, 7, 8),
        "page_skip": page_skip,
        "requested_at": requested_at,
        "http_status": http_status,
        "body": (
            json.dumps(make_links(*content)) if isinstance(content, list) else content
        ),
    }


def make_response_row(
    request_id, scan_id, ticket_id, content, http_status=200, requested_at=NOON
):
    return {
        "request_id": request_id,
        "scan_id": scan_id,
        "ticket_id": ticket_id,
        "requested_at": requested_at,
        "http_status": http_status,
        "body": json.dumps(content) if isinstance(content, dict) else content,
    }


def version(version_id, ticket_id, changed_at, content=None, published_at=None):
    """Build a published version row.

    A string ``content`` is used as the body verbatim. Otherwise the body is a JSON object with the
    ticket id and the fields in ``content``.
    """
    body = (
        content
        if isinstance(content, str)
        else json.dumps({"id": ticket_id, **(content or {})})
    )
    return {
        "version_id": version_id,
        "ticket_id": ticket_id,
        "published_at": published_at or changed_at or NOON,
        "changed_at": changed_at,
        "body": body,
    }


def make_staged_row(load_id, ticket_id, **columns):
    return {
        "load_id": load_id,
        "batch_date": date(2024, 2, 1),
        "id": ticket_id,
    } | columns
