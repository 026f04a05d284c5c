"""Incrementally sync the ticket table by polling the service from a saved offset."""

import posixpath
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.quoting import struct_of
from ticketmill.functions.times import utc_to_local_date
from ticketmill.model.answers import parse_ticket_responses
from ticketmill.model.days import LOOKBACK_DAYS, TimestampLike, parse_moment
from ticketmill.model.ticket_table import COLUMN_NAMES, TICKET_KEY
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.merge import ACTIONS
from ticketmill.plans.load.sync import missing_documents, update_retry_table
from ticketmill.plans.load.target import (
    DATABASE_TABLE,
    Store,
    Target,
    held_rows,
    open_target,
)
from ticketmill.scratch import (
    observe_counts,
    materialize,
    observe_metrics,
    new_scratch_path,
    short_lived,
)
from ticketmill.sources.datasets import read_table
from ticketmill.sources.files import write_report
from ticketmill.sources.published import OfflineTicketService
from ticketmill.sources.service import Poll, TicketService
from ticketmill.sources.tables import Table

_SAMPLE_POLLS = tuple(datetime(2024, 7, day, 11) for day in (1, 2, 11, 12))


def stream_sync_from_service(
    spark: SparkSession,
    data_dir: str,
    *,
    service: TicketService | None = None,
    polls: Sequence[TimestampLike] = _SAMPLE_POLLS,
    lookback_days: int = LOOKBACK_DAYS,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Poll the service and load changes since the saved offset, including a lookback window.

    ``polls`` contains UTC timestamps or ``now``; those at or before the saved offset are skipped.
    Each poll covers local dates from ``lookback_days`` before the previous poll's date through its
    own, so no changes are lost after downtime of any length. Without a ``service``, responses come
    from the ``service_versions`` table as of each poll's timestamp.

    Each poll is first written to ``poll_log``. New and changed rows are then upserted from the log
    in a commit that also saves the offset. A poll with an incomplete listing fails and is retried.
    Tickets without a document go to the ``missing_documents`` retry table for ``sync_tickets`` to
    process, so they are still retried after they leave the lookback window.

    Returns the log, with one row per poll and listed ticket: the action (inserted, updated,
    unchanged, or failed if the document is missing) and the stored status and update time after
    that poll.
    """
    if not polls or lookback_days < 0:
        raise ValueError("Expected at least one poll and a lookback of 0 days or more.")
    output_dir = output_dir or new_scratch_path(spark, "polling")
    service = service or OfflineTicketService(
        read_table(spark, data_dir, "service_versions")
    )
    target = open_target(spark, data_dir, output_dir, database, table_name)
    log = Table(spark, output_dir, "poll_log")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with short_lived():
            batch_df, poll = _materialize_poll_batch(batch_df)
            if poll and _get_last_poll_time(log) < poll.at:
                _record_poll(
                    log,
                    poll,
                    _classify_responses(service.answer_poll(poll, batch_df), target),
                    output_dir,
                )
            if poll and _get_last_poll_time(target) < poll.at:
                entries = log.read().filter(f"polled_at = TIMESTAMP_NTZ '{poll.at}'")
                changes = entries.filter("change IS NOT NULL").select("change.*")
                target.upsert(
                    changes, TICKET_KEY, progress={"polled_at": poll.at.isoformat()}
                )

    options = {
        "polls": ",".join(parse_moment(poll).isoformat() for poll in polls),
        "after": target.progress.get("polled_at", ""),
        "lookback_days": lookback_days,
    }
    writer = service.stream_polls(spark, options).writeStream.foreachBatch(
        process_batch
    )
    query = writer.option(
        "checkpointLocation", posixpath.join(log.path, "_checkpoint")
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _update_retry_list(log, missing_documents(spark, output_dir))
    return log.read().drop("polled_at", "change")


def _get_last_poll_time(table: Target) -> datetime:
    return parse_moment(table.progress.get("polled_at", datetime.min))


def _materialize_poll_batch(batch_df: DataFrame) -> tuple[DataFrame, Poll | None]:
    """Materialize the micro-batch so its requests are sent once, and return it with its poll."""
    batch_df, metrics = observe_metrics(
        batch_df, at="max(polled_at)", since="min(slice_start)", until="max(slice_end)"
    )
    batch_df = materialize(batch_df)
    return batch_df, Poll(**metrics.get) if metrics.get["at"] else None


def _classify_responses(responses: DataFrame, target: Target) -> DataFrame:
    """Classify each response against the target, with new or updated rows in ``change``."""
    parsed = parse_ticket_responses(responses)
    row_expr = struct_of(COLUMN_NAMES)
    incoming = parsed.selectExpr(
        "id", "version_id", f"if(usable, {row_expr}, NULL) AS given"
    )
    existing = held_rows(target, parsed).selectExpr("id", f"{row_expr} AS held")
    return incoming.join(existing, "id", "left").selectExpr(
        "id AS ticket_id",
        "version_id",
        """CASE WHEN given IS NULL THEN 'failed' WHEN held IS NULL THEN 'inserted'
            WHEN given = held THEN 'unchanged' ELSE 'updated' END AS action""",
        "coalesce(given, held).status AS status",
        "coalesce(given, held).last_update AS last_update",
        "if(given = held, NULL, given) AS change",
    )


def _record_poll(log: Table, poll: Poll, outcomes: DataFrame, output_dir: str) -> None:
    at = f"TIMESTAMP_NTZ '{poll.at}'"
    entries = outcomes.selectExpr(
        f"{at} AS polled_at", f"{utc_to_local_date(at)} AS poll_day", "*"
    )
    predicates = {action: f"action = '{action}'" for action in (*ACTIONS, "failed")}
    entries, counts = observe_counts(entries, **predicates)
    log.append(entries, {"polled_at": poll.at.isoformat()})
    write_report(log.spark, output_dir, "poll", **poll._asdict(), **counts.get)


def _update_retry_list(log: Table, retry_table: Table) -> None:
    """Update the retry table with the polls logged since its last update."""
    pending = log.read().filter(
        f"polled_at > TIMESTAMP_NTZ '{_get_last_poll_time(retry_table)}'"
    )
    actions = pending.selectExpr(
        "ticket_id AS id", "polled_at", "action = 'failed' AS failed"
    )
    latest = get_latest_per_key(actions, TICKET_KEY, ["polled_at"])
    update_retry_table(
        retry_table, latest.select("id"), latest.filter("NOT failed"), log.progress
    )
