"""Checks on service traffic: failed fetches and payload schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions import json_text
from ticketmill.functions.quoting import literal
from ticketmill.functions.times import seconds_between
from ticketmill.model.responses import IS_DOCUMENT
from ticketmill.model.schemas import DOCUMENT_FIELDS
from ticketmill.operators.sequences import collapse_runs
from ticketmill.scratch import materialize
from ticketmill.sources.datasets import read_table


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each streak of failed requests for a ticket, whether it recovered, and how quickly."""
    keys = ["scan_id", "ticket_id"]
    requests = read_table(spark, data_dir, "detail_responses").selectExpr(
        *keys,
        "request_id",
        "requested_at",
        "http_status",
        f"{IS_DOCUMENT} AS succeeded",
    )
    return (
        collapse_runs(requests.distinct(), keys, ["request_id"], ["succeeded"])
        .filter("NOT head.succeeded")
        .selectExpr(
            "head.request_id AS first_request_id",
            *keys,
            "length AS failures",
            "tail.http_status AS last_status",
            "following IS NOT NULL AS recovered",
            f"{seconds_between('head.requested_at', 'following.requested_at')} AS wait_seconds",
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed top-level keys and JSON types, and whether the schema declares each key.

    If a document has duplicate keys, the last value is used.
    """
    # There are few distinct document shapes, so aggregate by shape before exploding into fields.
    shapes = materialize(
        read_table(spark, data_dir, "detail_responses")
        .filter(IS_DOCUMENT)
        .selectExpr("request_id", "requested_at", f"{json_text.shape('body')} AS shape")
        .distinct()
        .groupBy("shape")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("min(requested_at) AS first_seen"),
            F.expr("max(requested_at) AS last_seen"),
        )
    )
    deduplicated_members = """filter(members, (member, position) ->
        NOT array_contains(slice(members.name, position + 2, size(members)), member.name))"""
    total_documents = shapes.select(F.sum("documents")).scalar()
    return (
        shapes.selectExpr("*", f"{json_text.member_types('shape')} AS members")
        .selectExpr("*", f"inline({deduplicated_members}) AS (field_name, json_type)")
        .groupBy("field_name", "json_type")
        .agg(
            F.expr(
                f"field_name IN ({', '.join(map(literal, DOCUMENT_FIELDS))}) AS declared"
            ),
            F.expr("sum(documents) AS documents"),
            (F.sum("documents") / total_documents).alias("share"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
