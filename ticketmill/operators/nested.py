"""Flatten structs and arrays into columns. None of these operators shuffles rows."""

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from ticketmill.functions import json_text
from ticketmill.functions.missing import or_blank
from ticketmill.functions.quoting import Sql, quoted
from ticketmill.operators.cleanse import convert, project


def serialize_columns(df: DataFrame) -> DataFrame:
    """Serialize every struct, array and map column to a JSON string, preserving nulls."""
    nested_types = (StructType, ArrayType, MapType)
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]
    return convert(df, nested_cols, lambda value: f"to_json({value})")


def parse_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse JSON string columns as the given types.

    Malformed JSON becomes null. Non-string columns are left unchanged.
    """
    return df.withColumns(
        {
            name: F.expr(json_text.parse_or_null(quoted(name), data_type))
            for name, data_type in column_types.items()
            if isinstance(df.schema[name].dataType, StringType)
        }
    )


def flatten_structs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each given struct with one snake_case ``<struct>_<field>`` column per leaf field."""
    replacements = {
        name: dict(
            _iter_leaf_fields(snake_case(name), quoted(name), df.schema[name].dataType)
        )
        for name in columns
    }
    return _expand_columns(df, replacements)


def get_max_array_lengths(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the maximum length of each given array column. Triggers a table scan."""
    length_exprs = [f"coalesce(max(array_size({quoted(name)})), 0)" for name in columns]
    return dict(zip(columns, df.selectExpr(*length_exprs).first()))


def flatten_arrays(
    df: DataFrame, columns: Sequence[str], width: int | None = None
) -> DataFrame:
    """Replace each given array with ``<array>_<index>_<field>`` string columns, empty if missing.

    If ``width`` is omitted, each array is expanded to its maximum length, so nothing is truncated.
    """
    widths = (
        get_max_array_lengths(df, columns)
        if width is None
        else dict.fromkeys(columns, width)
    )
    replacements = {name: {} for name in columns}
    for name in columns:
        element_type = df.schema[name].dataType.elementType
        for index in range(widths[name]):
            element = f"get({quoted(name)}, {index})"
            for column, expr in _iter_leaf_fields(
                f"{snake_case(name)}_{index}", element, element_type
            ):
                replacements[name][column] = or_blank(f"string({expr})")
    return _expand_columns(df, replacements)


def snake_case(name: str) -> str:
    """Convert a name to a snake_case identifier that needs no quoting.

    For example, ``businessName`` and ``Business (name)`` both become ``business_name``.
    """
    unaccented = re.sub(r"[\u0300-\u036f]", "", unicodedata.normalize("NFKD", name))
    return (
        re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+", "_", unaccented)
        .strip("_")
        .lower()
    )


def _iter_leaf_fields(
    name: str, expr: Sql, data_type: DataType
) -> Iterator[tuple[str, Sql]]:
    if not isinstance(data_type, StructType):
        yield name, expr
        return
    for field in data_type:
        flattened_name = f"{name}_{snake_case(field.name)}"
        yield from _iter_leaf_fields(
            flattened_name, f"{expr}.{quoted(field.name)}", field.dataType
        )


def _expand_columns(
    df: DataFrame, replacements: Mapping[str, Mapping[str, Sql]]
) -> DataFrame:
    projection = {}
    for name in df.columns:
        for column, expr in replacements.get(name, {name: quoted(name)}).items():
            if column in projection:
                raise ValueError(f"Flattening would give two columns named {column}.")
            projection[column] = expr
    return project(df, projection)
