"""Streaming jobs over ticket service API requests."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions import json_text
from ticketmill.functions.missing import is_valid_id
from ticketmill.functions.quoting import Sql
from ticketmill.functions.times import seconds_between
from ticketmill.model import schemas
from ticketmill.model.responses import IS_DOCUMENT, PAGE_ENTRIES, extract_ticket_ids
from ticketmill.model.versions import UPDATED_AT
from ticketmill.operators.cleanse import union_batches
from ticketmill.operators.temporal import with_min_event_within
from ticketmill.scratch import materialize, new_scratch_path
from ticketmill.sources.datasets import open_table_for_write, stream_table
from ticketmill.sources.tables import Table
from ticketmill.streaming.runner import (
    Sink,
    make_aggregate_sink,
    deduplicate_stream,
    run_stream,
)

# Maximum expected delay between listing a ticket and fetching it.
FETCH_DEADLINE = timedelta(minutes=10)

_REQUEST_KEY = ["scan_id", "ticket_id"]


def stream_land_responses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Route each response exactly once to ``ticket_docs``, ``quarantine`` or ``failures``.

    Valid documents are stored in full with typed columns, for downstream jobs that read
    ``ticket_docs``. Quarantined responses retain their raw body and a rejection reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "land-responses")
    document_expr = f"if(http_status = 200, {json_text.parse_or_null('body', schemas.DOCUMENT_SCHEMA)}, NULL)"
    route_expr = f"""CASE WHEN NOT http_status <=> 200 THEN 'failed'
        WHEN {is_valid_id("document.id")} THEN 'landed' ELSE 'quarantine' END"""
    routed_df = (
        _read_response_stream(spark, data_dir)
        .withColumn("document", F.expr(document_expr))
        .withColumn("route", F.expr(route_expr))
        .withColumn("body", F.expr("if(route = 'quarantine', body, NULL)"))
    )
    docs_table = open_table_for_write(spark, output_dir, "ticket_docs")
    quarantine_table = Table(spark, output_dir, "quarantine")
    failures_table = Table(spark, output_dir, "failures")
    reason_expr = "if(document IS NULL, 'corrupt', 'no_id') AS reason"
    sinks = {
        docs_table: _make_route_sink("landed", "document.*"),
        quarantine_table: _make_route_sink("quarantine", reason_expr, "body"),
        failures_table: _make_route_sink("failed", "http_status"),
    }
    run_stream(routed_df, sinks)

    dfs_by_route = {
        "landed": docs_table.read(),
        "quarantine": quarantine_table.read(),
        "failed": failures_table.read(),
    }
    document_columns = ["id", "status", f"{UPDATED_AT} AS updated_at"]
    # Exclude documents ingested from other sources, which have no requested ticket_id.
    responses_df = union_batches(dfs_by_route, "route").filter("ticket_id IS NOT NULL")
    return responses_df.selectExpr(
        "fetch_id AS request_id", "ticket_id", "route", "reason", *document_columns
    )


def stream_api_error_rate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the request failure rate over ten-minute windows sliding every five minutes."""
    windows_table = Table(
        spark, output_dir or new_scratch_path(spark, "error-rate"), "request_windows"
    )
    responses_df = _read_response_stream(spark, data_dir).select(
        "request_id", "requested_at", "http_status"
    )
    windowed_requests_df = deduplicate_stream(responses_df, ["request_id"]).selectExpr(
        "window(requested_at, '10 minutes', '5 minutes').start AS window_start",
        "1L AS requests",
        "bigint(NOT http_status <=> 200) AS failures",
        "bigint(http_status <=> 429) AS throttled",
    )
    aggregations = {
        name: f"sum({name})" for name in ("requests", "failures", "throttled")
    }
    run_stream(
        windowed_requests_df,
        {windows_table: make_aggregate_sink(["window_start"], **aggregations)},
    )
    return windows_table.read().selectExpr("*", "failures / requests AS failure_rate")


def stream_listed_to_fetched(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Match each listed ticket ID to its first successful fetch within ten minutes, if any.

    A stream-stream outer join requires a watermark and would pair every listing of a ticket with
    every fetch. Instead, both streams are appended to a single event log, and each micro-batch
    recomputes matches for the listings it may affect.
    """
    output_dir = output_dir or new_scratch_path(spark, "listed-to-fetched")
    events_table = Table(spark, output_dir, "fetch_events")
    matches_table = Table(spark, output_dir, "listed_to_fetched")
    ticket_id_expr = (
        f"explode(array_distinct({extract_ticket_ids(PAGE_ENTRIES)})) AS ticket_id"
    )
    pages_df = stream_table(
        spark, data_dir, "listing_pages", schemas.LISTING_PAGES_SCHEMA
    )
    successful_fetches_df = _read_response_stream(spark, data_dir).filter(IS_DOCUMENT)
    events_df = pages_df.selectExpr(
        "scan_id", ticket_id_expr, "requested_at", "page_id"
    ).unionByName(
        successful_fetches_df.select(*_REQUEST_KEY, "requested_at", "request_id"),
        allowMissingColumns=True,
    )

    def upsert_matches(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        listings_df, fetches_df = (
            _find_affected_events(events_table.read(), batch_df)
            if table.exists
            else (batch_df, batch_df)
        )
        table.upsert(
            _match_first_fetches(listings_df, fetches_df),
            ["page_id", "ticket_id"],
            progress=progress,
        )

    run_stream(events_df, {events_table: Table.append, matches_table: upsert_matches})
    return matches_table.read()


def _make_route_sink(route: str, *columns: Sql) -> Sink:
    def sink(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        route_df = batch_df.filter(f"route = '{route}'").selectExpr(
            "request_id AS fetch_id",
            "requested_at AS fetched_at",
            *columns,
            *_REQUEST_KEY,
        )
        table.append_new(route_df.dropDuplicates(["fetch_id"]), "fetch_id", progress)

    return sink


def _find_affected_events(
    events_df: DataFrame, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate listing and fetch events needed to recompute matches for a batch."""
    min_time, max_time = (
        batch_df.select(agg_func("requested_at")).scalar()
        for agg_func in (F.min, F.max)
    )
    event_time = F.col("requested_at")
    in_range_df = events_df.filter(
        event_time.between(min_time - FETCH_DEADLINE, max_time + FETCH_DEADLINE)
    )
    batch_keys_df = materialize(batch_df.select(*_REQUEST_KEY).distinct())
    candidates_df = in_range_df.join(batch_keys_df, _REQUEST_KEY, "left_semi")
    return candidates_df.filter(event_time <= max_time), candidates_df


def _match_first_fetches(listings_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    matched_df = with_min_event_within(
        listings_df.filter("page_id IS NOT NULL").select(
            *_REQUEST_KEY, "page_id", "requested_at"
        ),
        fetches_df.filter("request_id IS NOT NULL").select(
            *_REQUEST_KEY, "request_id", "requested_at"
        ),
        _REQUEST_KEY,
        "requested_at",
        FETCH_DEADLINE,
    )
    delay_expr = (
        f"{seconds_between('requested_at', 'match.requested_at')} AS delay_seconds"
    )
    return matched_df.selectExpr(
        "page_id", "ticket_id", "scan_id", "match.request_id", delay_expr
    )


def _read_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(
        spark, data_dir, "detail_responses", schemas.DETAIL_RESPONSES_SCHEMA
    )
