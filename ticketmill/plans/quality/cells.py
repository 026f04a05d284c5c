"""Column profiling and checks for values rejected during flattening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.model.custom_fields import entry_text, get_field_labels
from ticketmill.model.ticket_table import COLUMN_NAMES, COLUMNS, TAG_COLUMNS
from ticketmill.model.versions import get_latest_versions
from ticketmill.operators.cleanse import fill_by_type, keep_identified
from ticketmill.operators.statistics import profile_columns
from ticketmill.sources.datasets import read_table


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable timestamps, dates and amounts, and tag lists that overflow their columns."""
    checks = [
        (column.is_rejected, column.name, column.raw, column.rule.reject_reason)
        for column in COLUMNS
        if column.rule.reject_reason
    ]
    tags_expr = "concat_ws(',', tags)"
    has_extra_tags = f"size(split({tags_expr}, ',', -1)) > {len(TAG_COLUMNS)}"
    checks.append((has_extra_tags, "tags", tags_expr, "extra_tags"))
    cell_exprs = ", ".join(
        f"if({is_rejected}, struct('{name}' AS name, {raw} AS raw_value, '{reason}' AS reason), NULL)"
        for is_rejected, name, raw, reason in checks
    )
    return (
        keep_identified(read_table(spark, data_dir, "ticket_docs"), "id")
        .selectExpr("fetch_id", "id", f"array({cell_exprs}) AS cells")
        .selectExpr("fetch_id", "id", "inline(array_compact(cells))")
        .selectExpr("fetch_id", "name AS column_name", "id", "raw_value", "reason")
        .distinct()
    )


def custom_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report custom field usage in the latest ticket versions, including unused and unknown fields."""
    entries_expr = f"""transform(customFieldValues,
        entry -> struct(entry.customFieldId AS field_id, {entry_text("entry")} AS text))"""
    count_columns = ["tickets", "filled", "repeated", "distinct_values"]
    usage = (
        get_latest_versions(
            read_table(spark, data_dir, "ticket_docs"), f"{entries_expr} AS entries"
        )
        .selectExpr("id", "posexplode(entries) AS (position, entry)")
        .filter("entry.field_id IS NOT NULL")
        .groupBy("id", "entry.field_id")
        .agg(
            F.expr("min_by(entry.text, position) AS text"),
            F.expr("count(*) AS entries"),
        )
        .groupBy("field_id", "text")
        .agg(F.expr("count(*) AS tickets"), F.expr("count_if(entries > 1) AS repeated"))
        .groupBy("field_id")
        .agg(
            F.expr("sum(tickets) AS tickets"),
            F.expr("sum(tickets) FILTER (WHERE text <> '') AS filled"),
            F.expr("sum(repeated) AS repeated"),
            F.expr("count_if(text <> '') AS distinct_values"),
        )
    )
    labels = get_field_labels(read_table(spark, data_dir, "custom_fields"))
    return fill_by_type(labels.join(usage, "field_id", "full"), count_columns)


def target_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and string length for each ticket column.

    Used to validate loads and size a database.
    """
    return profile_columns(
        read_table(spark, data_dir, "stored_tickets").selectExpr(*COLUMN_NAMES)
    )
