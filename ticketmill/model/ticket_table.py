"""The 51 ticket table columns and the mapping from documents to table rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticketmill.functions import lists, missing, money, times
from ticketmill.functions.quoting import Sql
from ticketmill.model.custom_fields import Field, field_text
from ticketmill.model.schemas import DOCUMENT_FIELDS
from ticketmill.operators.cleanse import keep_identified, project
from ticketmill.operators.nested import snake_case

TICKET_KEY = ("id",)
TAG_COLUMNS = ("tag1", "tag2", "tag3", "tag4", "tag5")
TAG_SLOTS = lists.tag_slots("tags")


@dataclass(frozen=True)
class ConversionRule:
    """A conversion from a raw value to a cleaned column value.

    Rules that can fail define a ``reject_reason``. A value is rejected if it converts to null even
    though the raw text has content, as determined by ``says_something``.
    """

    convert: Callable[[Sql], Sql]
    reject_reason: str | None = None
    says_something: Callable[[Sql], Sql] = lambda raw: f"{raw} <> ''"


PASSTHROUGH = ConversionRule(lambda raw: raw)
TEXT = ConversionRule(missing.or_blank)
OPTIONAL_TEXT = ConversionRule(missing.blank_to_null)
MINUTES = ConversionRule(missing.or_zero)
ROLE = ConversionRule(lists.hierarchy_role)
TIME = ConversionRule(times.local_seconds, "bad_time")
DATE = ConversionRule(times.local_date, "bad_date")
AMOUNT = ConversionRule(money.decimal_number, "bad_amount", money.has_content)
CURRENCY_AMOUNT = ConversionRule(
    lambda raw: money.decimal_number(money.strip_currency(raw)),
    "bad_amount",
    lambda raw: money.has_content(money.strip_currency(raw)),
)


@dataclass(frozen=True)
class TicketColumn:
    """A ticket table column. ``raw`` is the SQL expression that reads it from a document."""

    name: str
    raw: Sql
    rule: ConversionRule

    @property
    def value(self) -> Sql:
        """SQL expression for the cleaned value."""
        return self.rule.convert(self.raw)

    @property
    def is_rejected(self) -> Sql:
        """SQL predicate that is true when the raw value has content but converts to null."""
        return f"({self.rule.says_something(self.raw)} AND ({self.value}) IS NULL)"


def _build_standard_columns(rule: ConversionRule, *fields: str) -> list[TicketColumn]:
    return [TicketColumn(snake_case(field), field, rule) for field in fields]


def _build_custom_columns(rule: ConversionRule, *fields: Field) -> list[TicketColumn]:
    return [
        TicketColumn(f.name.lower(), field_text(f, one_of_many=True), rule)
        for f in fields
    ]


# Columns in table order. Consumers rely on the inconsistent handling of monetary fields: the
# estimated cost stays a string, and four of the six amounts accept a currency symbol.
COLUMNS = (
    *_build_standard_columns(PASSTHROUGH, "id"),
    *_build_standard_columns(
        TEXT, "subject", "serviceFirstLevel", "category", "urgency"
    ),
    *_build_standard_columns(TEXT, "status", "justification"),
    *_build_standard_columns(PASSTHROUGH, "isDeleted"),
    *_build_standard_columns(
        TIME, "createdDate", "lastUpdate", "resolvedIn", "canceledIn", "closedIn"
    ),
    *_build_standard_columns(TEXT, "ownerTeam"),
    TicketColumn("owner_business_name", "owner.businessName", PASSTHROUGH),
    *_build_standard_columns(
        MINUTES, "lifeTimeWorkingTime", "stoppedTime", "stoppedTimeWorkingTime"
    ),
    *_build_standard_columns(MINUTES, "slaSolutionTime", "slaResponseTime"),
    *_build_standard_columns(TIME, "slaSolutionDate", "lastActionDate"),
    TicketColumn("relative_tickets", "parentTickets", ROLE),
    *(
        TicketColumn(tag, f"get({TAG_SLOTS}, {n})", PASSTHROUGH)
        for n, tag in enumerate(TAG_COLUMNS)
    ),
    *_build_custom_columns(TEXT, Field.AUTHORIZED_BY),
    *_build_custom_columns(OPTIONAL_TEXT, Field.ESTIMATED_SERVICE_COST),
    *_build_custom_columns(CURRENCY_AMOUNT, Field.SERVICE_COST),
    *_build_custom_columns(DATE, Field.PLANT_DOWNTIME_START_DATE),
    *_build_custom_columns(DATE, Field.PAYMENT_ENTRY_DATE, Field.FINAL_PAYMENT_DATE),
    *_build_custom_columns(
        DATE, Field.PLANT_DOWNTIME_SOLUTION_DATE, Field.NEXT_CONTACT_DATE
    ),
    *_build_custom_columns(
        TEXT, Field.RESPONSIBLE_TEAM, Field.WARRANTY, Field.PLANT_DOWNTIME_JUSTIFICATION
    ),
    *_build_custom_columns(TEXT, Field.SLA_DELAY_REASON, Field.SLA_DELAY_COMPLEMENT),
    *_build_custom_columns(TEXT, Field.ZERO_OUT_OF_MARGIN_BUDGET_REASON),
    *_build_custom_columns(TEXT, Field.ZERO_OUT_OF_MARGIN_BUDGET_COMPLEMENT),
    *_build_custom_columns(TEXT, Field.FILE_NUMBER, Field.CALL_FOLDER),
    *_build_custom_columns(AMOUNT, Field.ESTIMATED_CLIENT_CHARGE),
    *_build_custom_columns(CURRENCY_AMOUNT, Field.REAL_CLIENT_CHARGE),
    *_build_custom_columns(
        CURRENCY_AMOUNT, Field.ENTRY_VALUE, Field.FINAL_PAYMENT_VALUE
    ),
    *_build_custom_columns(AMOUNT, Field.SV_COST),
    *_build_custom_columns(TEXT, Field.SERVICE_DETAIL),
)
COLUMN_BY_NAME = {column.name: column for column in COLUMNS}
COLUMN_NAMES = tuple(COLUMN_BY_NAME)

# The table's source fields, apart from ``id``. Loads shuffle only these document fields.
_EXCLUDED_FIELDS = (
    "id",
    "createdBy",
    "clients",
    "satisfactionSurveyResponses",
    "childrenTickets",
)
SOURCE_FIELDS = tuple(name for name in DOCUMENT_FIELDS if name not in _EXCLUDED_FIELDS)


def to_ticket_rows(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each document with a valid id to a table row, with the ``keep`` columns first.

    This is a projection, with no shuffle or Python UDFs. It fails if a source field is missing.
    """
    columns = {name: name for name in keep} | {
        column.name: column.value for column in COLUMNS
    }
    return project(keep_identified(documents, "id"), columns)
