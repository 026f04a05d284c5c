"""Payload flattening with schema inference and schema evolution."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.discovery import (
    FlatColumn,
    discover_columns,
    flatten,
    unpivot_cells,
)
from ticketmill.operators.joins import look_up_keys
from ticketmill.operators.payloads import parse_once
from ticketmill.scratch import materialize, new_scratch_path
from ticketmill.sources.datasets import read_table
from ticketmill.sources.files import write_report
from ticketmill.sources.tables import Table

PEOPLE = ("owner", "createdBy")


def flatten_evolving_payloads(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = "service_versions",
    key: str = "version_id",
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten payloads into typed columns inferred from the data.

    ``source`` is any table with a ``body`` and an integer ``key``, such as ``detail_responses``
    with ``request_id``. Writes ``flat_payloads``, with one column per top-level key and per owner
    or author field, and quarantines unparseable bodies unchanged in ``unreadable_payloads``.
    Values are not cleaned.

    Later runs are incremental: they append only new payloads and add new keys as columns that are
    null in existing rows. The table is rebuilt only if a column's type changes. The run report
    lists both added columns and type changes.

    Because the schema varies, the result is unpivoted to one row per non-null cell.
    """
    output_dir = output_dir or new_scratch_path(spark, "flat-payloads")
    raw_df = read_table(spark, data_dir, source).select(key, "body")
    target = Table(spark, output_dir, "flat_payloads")
    quarantine = Table(spark, output_dir, "unreadable_payloads")
    previous_columns = _get_stored_columns(target)
    if not (target.exists and _append_new_payloads(raw_df, key, target, quarantine)):
        with parse_once(raw_df.dropDuplicates([key])) as (parsed_df, malformed_df):
            columns = discover_columns(parsed_df, PEOPLE, reserved=[key])
            quarantine.replace(malformed_df)
            target.replace(
                flatten(parsed_df, [key], columns), _columns_to_progress(columns)
            )

    columns = _get_stored_columns(target)
    write_report(
        spark,
        output_dir,
        "flat-payloads",
        new_columns=sorted(
            {c.name for c in columns} - {c.name for c in previous_columns}
        ),
        retyped_columns=_find_type_changes(previous_columns, columns),
        stored_as={c.name: c.stored_as for c in columns if c.stored_as != c.name},
    )
    return unpivot_cells(target.read(), [key], columns)


def _append_new_payloads(
    raw_df: DataFrame, key: str, target: Table, quarantine: Table
) -> bool:
    """Append payloads not yet in either table. On a type change, write nothing and return False."""
    processed_keys_df = target.read().select(key).union(quarantine.read().select(key))
    new_df = look_up_keys(
        raw_df, materialize(raw_df.select(key).subtract(processed_keys_df)), key
    )
    with parse_once(new_df.dropDuplicates([key])) as (parsed_df, malformed_df):
        existing_columns = _get_stored_columns(target)
        columns = discover_columns(
            parsed_df, PEOPLE, reserved=[key], known=existing_columns
        )
        if _find_type_changes(existing_columns, columns):
            return False
        quarantine.append(malformed_df)
        target.append(flatten(parsed_df, [key], columns), _columns_to_progress(columns))
        return True


def _columns_to_progress(columns: list[FlatColumn]) -> dict:
    return {"columns": [asdict(column) | {"paths": ()} for column in columns]}


def _get_stored_columns(table: Table) -> list[FlatColumn]:
    return [FlatColumn(**column) for column in table.progress.get("columns", ())]


def _find_type_changes(before: list[FlatColumn], after: list[FlatColumn]) -> list[str]:
    types = {column.name: column.type for column in before}
    return [
        column.name
        for column in after
        if types.get(column.name, column.type) != column.type
    ]
