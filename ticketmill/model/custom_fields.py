"""Help desk custom field definitions and SQL expressions to extract their values."""

from enum import IntEnum

from pyspark.sql import DataFrame

from ticketmill.functions.missing import blank_not_applicable, or_blank
from ticketmill.functions.quoting import Sql
from ticketmill.operators.latest import get_latest_per_key


class Field(IntEnum):
    """Custom field ids, in the order of the help desk's field dictionary."""

    AUTHORIZED_BY = 93892
    ESTIMATED_SERVICE_COST = 153473
    SERVICE_COST = 93889
    PLANT_DOWNTIME_START_DATE = 140568
    PAYMENT_ENTRY_DATE = 153480
    FINAL_PAYMENT_DATE = 153593
    PLANT_DOWNTIME_SOLUTION_DATE = 140569
    NEXT_CONTACT_DATE = 106738
    RESPONSIBLE_TEAM = 95239
    WARRANTY = 93890
    PLANT_DOWNTIME_JUSTIFICATION = 146754
    SLA_DELAY_REASON = 146010
    SLA_DELAY_COMPLEMENT = 146011
    ZERO_OUT_OF_MARGIN_BUDGET_REASON = 146013
    ZERO_OUT_OF_MARGIN_BUDGET_COMPLEMENT = 146014
    FILE_NUMBER = 74474
    CALL_FOLDER = 158945
    PERCENT_DEACTIVATED = 140570
    SATISFACTION_SURVEY_SENT = 114747
    INTERNAL_STAGE = 158591
    PICKUP_METHOD = 146029
    ESTIMATED_CLIENT_CHARGE = 153475
    REAL_CLIENT_CHARGE = 93891
    ENTRY_VALUE = 153478
    FINAL_PAYMENT_VALUE = 153594
    SV_COST = 178948
    SERVICE_DETAIL = 92564


def entry_text(entry: Sql) -> Sql:
    """Return an entry's free-text value, falling back to its first selected item. Never null."""
    free_text = f"{entry}.value"
    first_item = f"get({entry}.items, 0).customFieldItem"
    return f"if({free_text} <> '', {blank_not_applicable(free_text)}, {blank_not_applicable(first_item)})"


def field_text(field_id: int, *, one_of_many: bool = False) -> Sql:
    """Return the text of a document's first entry for a field, even if it is blank.

    Set ``one_of_many`` in a projection that reads more than a few fields, so they share one pass
    over the entries. The lambda also excludes the projection from whole-stage code generation, which
    would produce a single method too large for the JVM to compile and run several times slower.
    """
    position = (
        f"int(array_position(customFieldValues.customFieldId, {field_id:d}L)) - 1"
    )
    if one_of_many:
        return or_blank(
            f"get(transform(customFieldValues, e -> {entry_text('e')}), {position})"
        )
    return entry_text(f"get(customFieldValues, {position})")


def get_field_labels(field_dictionary: DataFrame) -> DataFrame:
    """Return ``(field_id, field_label)``, keeping the latest label for each field."""
    entries = field_dictionary.select("field_id", "entry_no", "field_label")
    return get_latest_per_key(entries, ["field_id"], ["entry_no"]).drop("entry_no")
