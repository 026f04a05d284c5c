"""Convert ticket API response bodies into ticket table rows, parsing each body once."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from ticketmill.functions import variants
from ticketmill.model.schemas import DOCUMENT_FIELDS
from ticketmill.model.ticket_table import SOURCE_FIELDS, to_ticket_rows
from ticketmill.operators.payloads import (
    variant_parsing_context,
    with_declared_fields,
    with_payload,
)
from ticketmill.scratch import materialize

# Extracts the integer ``id`` from a payload.
PAYLOAD_ID = variants.cast_validated("try_variant_get(payload, '$.id')", LongType())

_SOURCE_SCHEMA = ", ".join(f"{name} {DOCUMENT_FIELDS[name]}" for name in SOURCE_FIELDS)


def to_documents(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` with the ticket table's source fields, excluding ``id``."""
    return with_declared_fields(payloads, _SOURCE_SCHEMA).drop("payload")


def parse_ticket_responses(responses: DataFrame) -> DataFrame:
    """Replace ``ticket_id`` and ``body`` with a ``usable`` flag and the 51 table columns.

    A response is usable if its body is exactly one JSON object whose ``id`` is the requested
    integer. For unusable responses, only ``id`` is meaningful. The result is materialized to files.
    """
    passthrough_columns = [
        name for name in responses.columns if name not in ("ticket_id", "body")
    ]
    with variant_parsing_context(responses.sparkSession):
        id_exprs = "ticket_id AS id", f"({PAYLOAD_ID}) <=> ticket_id AS usable"
        documents = to_documents(with_payload(responses).selectExpr("*", *id_exprs))
        return materialize(
            to_ticket_rows(documents, keep=[*passthrough_columns, "usable"])
        )
