"""Streaming jobs over ingested ticket documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.missing import or_blank
from ticketmill.functions.times import local_seconds, local_time
from ticketmill.model import schemas, versions
from ticketmill.model.ticket_table import SOURCE_FIELDS, TICKET_KEY, to_ticket_rows
from ticketmill.model.versions import IS_OPEN, OWNER_TEAM, VERSION_ORDER
from ticketmill.operators.joins import look_up_keys, salted_join
from ticketmill.operators.latest import get_earliest_per_key
from ticketmill.operators.temporal import merge_periods
from ticketmill.plans.load.target import (
    DATABASE_TABLE,
    Store,
    Target,
    held_rows,
    open_target,
    read_tickets,
)
from ticketmill.scratch import materialize, materialize_counting, new_scratch_path
from ticketmill.sources.datasets import stream_table
from ticketmill.sources.tables import Table
from ticketmill.streaming.runner import (
    make_aggregate_sink,
    deduplicate_stream,
    run_stream,
)

_CHANGE_KEY = ("id", "updated_at")
_BACKLOG_GROUP = ["owner_team", "urgency"]


def stream_sync_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert into the ticket table without letting late-arriving versions overwrite newer ones.

    The table is the only state. Two extra columns store each row's exact version, because
    ``last_update`` only has second precision. Rows from other loads have no version and lose ties.

    If ``database`` is set, each batch's merged rows are also upserted into its ``table_name``
    table, unless the existing row has a later ``last_update``. The result is then read from there.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream-sync")
    target = open_target(spark, data_dir, output_dir)

    def upsert_tickets(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        latest = versions.get_latest_versions(batch_df, *SOURCE_FIELDS)
        tickets = to_ticket_rows(latest, keep=VERSION_ORDER)
        table.upsert(tickets, TICKET_KEY, ["last_update", *VERSION_ORDER], progress)

    def sync_to_database(table: Target, batch_df: DataFrame, progress: Mapping) -> None:
        existing = held_rows(table, batch_df).selectExpr(
            "id AS held_id", "last_update AS held_update"
        )
        is_stale = F.expr("id = held_id AND struct(last_update) < struct(held_update)")
        current = held_rows(target, batch_df).join(existing, is_stale, "left_anti")
        table.upsert(current, TICKET_KEY, progress=progress)

    sinks = {target: upsert_tickets}
    if database:
        sinks[open_target(spark, data_dir, output_dir, database, table_name)] = (
            sync_to_database
        )
    run_stream(
        _read_document_stream(spark, data_dir).selectExpr(
            "id", "fetch_id", *SOURCE_FIELDS
        ),
        sinks,
    )
    return read_tickets([*sinks][-1])


def stream_distinct_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append each ticket change to ``ticket_changes`` once, ignoring duplicate deliveries."""
    target = Table(
        spark, output_dir or new_scratch_path(spark, "changes"), "ticket_changes"
    )
    changes = deduplicate_stream(
        versions.select_timestamped_fetches(_read_document_stream(spark, data_dir)),
        _CHANGE_KEY,
    )
    run_stream(changes, {target: Table.append})
    return target.read()


def stream_daily_updates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count changes by update date and team. Late changes count toward their original date."""
    target = Table(
        spark, output_dir or new_scratch_path(spark, "daily-updates"), "daily_updates"
    )
    fetches = versions.select_timestamped_fetches(
        _read_document_stream(spark, data_dir), OWNER_TEAM
    ).drop("fetch_id")
    changes = deduplicate_stream(fetches, fetches.columns).selectExpr(
        "date(updated_at) AS update_day",
        "owner_team",
        "1L AS changes",
        "updated_at AS last_change",
    )
    count_sink = make_aggregate_sink(
        ["update_day", "owner_team"],
        changes="sum(changes)",
        last_change="max(last_change)",
    )
    run_stream(changes, {target: count_sink})
    return target.read()


def stream_open_backlog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count open tickets by team and urgency as tickets open, change group, close and reopen.

    Counts are updated incrementally from the previous and current states of each batch's tickets.
    States are stored in ``ticket_states``, where a batch upserts only its own tickets. Other
    tickets are read only to recompute a group's oldest ticket after the previous one has left.
    """
    output_dir = output_dir or new_scratch_path(spark, "open-backlog")
    states = Table(spark, output_dir, "ticket_states")
    backlog = Table(spark, output_dir, "open_backlog")
    latest = versions.get_latest_versions(
        _read_document_stream(spark, data_dir),
        OWNER_TEAM,
        f"{or_blank('urgency')} AS urgency",
        f"{or_blank('owner.businessName')} = '' AS is_unassigned",
        f"{local_seconds('createdDate')} AS created_at",
        f"{IS_OPEN} AS is_open",
    )

    def update_backlog(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        deltas = _compute_backlog_deltas(batch_df)
        if states.exists:
            deltas = deltas.unionByName(
                _retract_previous_states(table.read(), states.read(), batch_df)
            )
        counts = deltas.groupBy(*_BACKLOG_GROUP).agg(
            F.expr("sum(open_tickets) AS open_tickets"),
            F.expr("sum(unassigned) AS unassigned"),
            F.expr("min(oldest_created) AS oldest_created"),
        )
        table.replace(counts.filter("open_tickets > 0"), progress)

    def upsert_states(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        table.upsert(batch_df, TICKET_KEY, progress=progress)

    # Update the backlog first, because it needs the ticket states from before the batch.
    run_stream(latest, {backlog: update_backlog, states: upsert_states})
    return backlog.read()


def stream_sla_breaches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per ticket, for its earliest version still open past the SLA deadline."""
    alerts = Table(
        spark, output_dir or new_scratch_path(spark, "sla-breaches"), "sla_alerts"
    )
    open_docs = _read_document_stream(spark, data_dir).filter(IS_OPEN)
    breaches = (
        versions.select_fetches(
            open_docs, OWNER_TEAM, f"{local_time('slaSolutionDate')} AS due_at"
        )
        .selectExpr("id", "fetch_id", "owner_team", "due_at", "updated_at AS seen_at")
        .filter("seen_at > due_at")
    )

    def upsert_alerts(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        table.upsert(batch_df, TICKET_KEY, progress=progress)

    run_stream(
        get_earliest_per_key(breaches, TICKET_KEY, ["seen_at", "fetch_id"]),
        {alerts: upsert_alerts},
    )
    return alerts.read()


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group each ticket's changes into sessions separated by more than one day of inactivity.

    Spark finalizes session windows at the watermark. This job instead merges new changes with each
    ticket's stored sessions, so a late change can still join two sessions. Sessions are sorted by
    ticket, so a batch reads only the key ranges that contain its tickets.
    """
    sessions = Table(
        spark, output_dir or new_scratch_path(spark, "sessions"), "activity_sessions"
    )
    fetches = versions.select_timestamped_fetches(
        _read_document_stream(spark, data_dir)
    ).drop("fetch_id")
    changes = deduplicate_stream(fetches, _CHANGE_KEY).selectExpr(
        "id",
        "updated_at AS session_start",
        "updated_at AS session_end",
        "1L AS changes",
    )

    def merge_sessions(table: Table, batch_df: DataFrame, progress: Mapping) -> None:
        if table.exists:
            batch_df = look_up_keys(table.read(), batch_df, "id").unionByName(batch_df)
        merged = merge_periods(
            batch_df, TICKET_KEY, "session_start", "session_end", "changes"
        )
        table.upsert(merged, TICKET_KEY, progress=progress)

    run_stream(changes, {sessions: merge_sessions}, read_repeatedly=True)
    return sessions.read()


def _compute_backlog_deltas(tickets: DataFrame, weight: int = 1) -> DataFrame:
    """Return each open ticket's backlog delta. Retractions have a null ``oldest_created``."""
    return tickets.filter("is_open").selectExpr(
        *_BACKLOG_GROUP,
        f"{weight}L AS open_tickets",
        f"{weight} * bigint(is_unassigned) AS unassigned",
        f"if({weight} < 0, NULL, created_at) AS oldest_created",
    )


def _retract_previous_states(
    backlog: DataFrame, states: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Return the backlog plus retractions. Adding the batch's deltas yields the new backlog."""
    previous = materialize(look_up_keys(states, batch_df, "id").filter("is_open"))
    removed = previous.join(
        batch_df.filter("is_open"), ["id", *_BACKLOG_GROUP, "created_at"], "left_anti"
    )
    join_keys = [*_BACKLOG_GROUP, "oldest_created"]
    removed = (
        removed.withColumnRenamed("created_at", "oldest_created")
        .select(*join_keys)
        .distinct()
    )
    stale_groups, num_stale = materialize_counting(
        backlog.join(removed, join_keys).select(*_BACKLOG_GROUP)
    )
    deltas = _compute_backlog_deltas(previous, weight=-1)
    if num_stale:
        group_tickets = salted_join(
            states.filter("is_open"), stale_groups, _BACKLOG_GROUP, "id"
        )
        deltas = deltas.unionByName(
            _compute_backlog_deltas(group_tickets.join(batch_df, "id", "left_anti"), 0)
        )
        backlog = backlog.join(
            stale_groups.selectExpr("*", "true AS stale"), _BACKLOG_GROUP, "left"
        )
        backlog = backlog.withColumn(
            "oldest_created", F.expr("if(stale, NULL, oldest_created)")
        )
    return deltas.unionByName(backlog.drop("stale"))


def _read_document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ticket_docs", schemas.TICKET_DOCS_SCHEMA)
