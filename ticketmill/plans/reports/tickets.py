"""Shared ticket input for reports and models."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.missing import or_blank
from ticketmill.operators.cleanse import convert
from ticketmill.sources.datasets import read_table


def undeleted_tickets(
    spark: SparkSession, data_dir: str, *label_columns: str
) -> DataFrame:
    """Read the stored tickets, excluding soft-deleted rows.

    Nulls in ``label_columns`` become empty strings, so that missing labels form a single group.
    """
    tickets = read_table(spark, data_dir, "stored_tickets")
    return convert(tickets.filter("is_deleted IS NOT TRUE"), label_columns, or_blank)
