"""Expressions for inspecting and casting parsed JSON stored as Spark ``VARIANT`` values."""

from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StructType

from ticketmill.functions.quoting import Sql, literal, quoted

# A cast would coerce strings and fractional numbers to these types, so check the source type first.
_STRICT_TYPES = (LongType, BooleanType)


def kind(value: Sql) -> Sql:
    """Return the type name of a variant.

    The result is ``object``, ``array``, ``string``, ``boolean``, ``bigint``, ``double`` or
    ``void``. A number is a ``bigint`` if it has no decimal point or exponent and fits in 64 bits.
    JSON null is ``void``, and a missing value returns SQL null.
    """
    # Detect objects and arrays first so Spark does not infer their full nested schema.
    type_name = f"lower(substring_index(schema_of_variant({value}), '(', 1))"
    return f"""CASE WHEN try_cast({value} AS struct<_: boolean>) IS NOT NULL THEN 'object'
        WHEN try_variant_get({value}, '$[0]') IS NOT NULL THEN 'array'
        ELSE replace(replace({type_name}, 'decimal', 'double'), '<void>') END"""


def object_to_map(value: Sql) -> Sql:
    """Cast a variant object to a map, preserving its exact keys; return null for non-objects."""
    return f"try_cast({value} AS map<string, variant>)"


def cast_to_intermediate(value: Sql, data_type: DataType) -> Sql:
    """Convert to the intermediate schema for ``data_type`` in one cast. See ``cast_validated``."""
    return f"try_cast({value} AS {_intermediate_type(data_type)})"


def cast_validated(intermediate: Sql, data_type: DataType) -> Sql:
    """Type-check the result of ``cast_to_intermediate`` and cast it to ``data_type``.

    A number, boolean, array or struct field with a mismatched source type becomes null without
    affecting its parent or siblings. A string field accepts any value, rendered as digits or JSON.
    """
    type_name = data_type.simpleString()
    if isinstance(data_type, _STRICT_TYPES):
        type_matches = f"schema_of_variant({intermediate}) = '{type_name.upper()}'"
        return (
            f"CASE WHEN {type_matches} THEN try_cast({intermediate} AS {type_name}) END"
        )
    if not _needs_type_check(data_type):
        return intermediate
    if isinstance(data_type, ArrayType):
        return f"transform({intermediate}, element -> {cast_validated('element', data_type.elementType)})"
    fields = ", ".join(
        f"{literal(field.name)}, {cast_validated(f'{intermediate}.{quoted(field.name)}', field.dataType)}"
        for field in data_type
    )
    return f"if({intermediate} IS NULL, NULL, named_struct({fields}))"


def _needs_type_check(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _needs_type_check(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_needs_type_check(field.dataType) for field in data_type)
    return isinstance(data_type, _STRICT_TYPES)


def _intermediate_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array<{_intermediate_type(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{quoted(field.name)}: {_intermediate_type(field.dataType)}"
            for field in data_type
        )
        return f"struct<{', '.join(fields)}>"
    return (
        "variant" if isinstance(data_type, _STRICT_TYPES) else data_type.simpleString()
    )
