"""Parse JSON bodies once into ``VARIANT`` payloads that preserve every key."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.functions import variants
from ticketmill.functions.quoting import literal, quoted
from ticketmill.scratch import materialize, short_lived
from ticketmill.session import temporary_settings

_VARIANT_SETTINGS = {
    # Without this, objects with duplicate keys fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Payloads are written and read whole, so shredding them into columns would only add overhead.
    "spark.sql.variant.writeShredding.enabled": "false",
    "spark.sql.variant.pushVariantIntoScan": "false",
}
_OBJECT_START_PATTERN = literal(r"^\s*+\{")


def variant_parsing_context(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that temporarily applies the ``VARIANT`` settings.

    Call ``with_payload`` and write anything derived from its result inside this context.
    """
    return temporary_settings(spark, _VARIANT_SETTINGS)


def with_payload(rows: DataFrame) -> DataFrame:
    """Add a ``payload`` column parsed from ``body``. See ``variant_parsing_context``.

    The payload is null unless the body is exactly one complete JSON object, so truncated JSON and
    trailing content both yield null. For duplicate keys, the last value is used.
    """
    # The parser ignores trailing content. To detect it, wrap the body in an array with its hash as
    # a sentinel, which is the second element only if the body is exactly one value. A generator
    # prevents Spark from inlining the parse into every expression that uses it.
    wrapped_expr = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    parse_expr = f"explode(array(if(body RLIKE {_OBJECT_START_PATTERN}, {wrapped_expr}, NULL))) AS _sealed"
    is_single_value = "try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(body)"
    payload_expr = (
        f"if({is_single_value}, try_variant_get(_sealed, '$[0]'), NULL) AS payload"
    )
    return rows.selectExpr("*", parse_expr).selectExpr(
        "* EXCEPT (_sealed)", payload_expr
    )


@contextmanager
def parse_once(rows: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the parsed rows, with ``payload`` replacing ``body``, and the corrupt rows unchanged.

    Both are backed by temporary files that exist until the context exits, so reusing them does not
    repeat the parse.
    """
    with short_lived(), variant_parsing_context(rows.sparkSession):
        corrupt_body_expr = "if(payload IS NULL, body, NULL) AS body"
        result_df = with_payload(rows).selectExpr("* EXCEPT (body)", corrupt_body_expr)
        result_df = materialize(
            result_df.selectExpr("*", "payload IS NOT NULL AS _parsed")
        )
        yield (
            result_df.filter("_parsed").drop("_parsed", "body"),
            result_df.filter("NOT _parsed").selectExpr(*map(quoted, rows.columns)),
        )


def with_declared_fields(rows: DataFrame, schema: str) -> DataFrame:
    """Extract a typed column from ``payload`` for each field of ``schema``, without reparsing.

    Keys are matched exactly. A field is null if it is missing or has a value of the wrong type.
    """
    struct_type = StructType.fromDDL(schema)
    field_exprs = [
        f"{variants.cast_validated(f'_outline.{quoted(field.name)}', field.dataType)} {quoted(field.name)}"
        for field in struct_type
    ]
    intermediate_expr = f"explode(array({variants.cast_to_intermediate('payload', struct_type)})) AS _outline"
    return rows.selectExpr("*", intermediate_expr).selectExpr(
        "* EXCEPT (_outline)", *field_exprs
    )
