"""Ticket state over time. Versions are ordered by update time, not ingestion time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.missing import or_blank
from ticketmill.functions.quoting import Sql
from ticketmill.functions.times import hours_between
from ticketmill.model import versions
from ticketmill.model.days import Day, parse_day
from ticketmill.model.versions import OWNER_TEAM, STATUS, VERSION_ORDER
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.sequences import collapse_runs
from ticketmill.scratch import new_scratch_path
from ticketmill.sources.datasets import read_table
from ticketmill.sources.tables import Table


def latest_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each ticket.

    ``overtaken`` flags tickets for which loading in fetch order would keep a stale version.
    """
    documents = read_table(spark, data_dir, "ticket_docs")
    latest = get_latest_per_key(
        versions.select_fetches(
            documents, "status", "ownerTeam AS owner_team"
        ).distinct(),
        ["id"],
        VERSION_ORDER,
        fetches="count(*)",
        last_fetch_id="max(fetch_id)",
    )
    return latest.selectExpr("*", "last_fetch_id > fetch_id AS overtaken").drop(
        "last_fetch_id"
    )


def ticket_status_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each ticket's status, team and owner."""
    owner_expr = f"{or_blank('owner.businessName')} AS owner_business_name"
    runs = _build_state_runs(
        read_table(spark, data_dir, "ticket_docs"), STATUS, OWNER_TEAM, owner_expr
    )
    history_table = Table(
        spark, output_dir or new_scratch_path(spark, "history"), "status_history"
    )
    history_table.replace(
        runs.selectExpr(
            "id",
            "int(run_no) AS period_no",
            "head.status",
            "head.owner_team",
            "head.owner_business_name",
            "head.updated_at AS valid_from",
            "following.updated_at AS valid_to",
            "length AS versions",
        )
    )
    return history_table.read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between statuses and summarize the time spent in the previous status."""
    return _aggregate_transitions(
        read_table(spark, data_dir, "ticket_docs"), STATUS, "status"
    )


def team_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handoffs between teams and summarize the time spent with the previous team."""
    return _aggregate_transitions(
        read_table(spark, data_dir, "ticket_docs"), OWNER_TEAM, "owner_team"
    )


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_days: Sequence[Day] = (
        "2024-03-31",
        "2024-04-30",
        "2024-05-31",
        "2024-06-30",
    ),
) -> DataFrame:
    """Return the state of every ticket as of the end of each snapshot day."""
    days = sorted({parse_day(day) for day in snapshot_days})
    cases = " ".join(
        f"WHEN update_day <= DATE '{day}' THEN {i}" for i, day in enumerate(days)
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    documents = read_table(spark, data_dir, "ticket_docs")
    binned_versions = (
        versions.select_fetches(
            documents, STATUS, OWNER_TEAM, "isDeleted AS is_deleted"
        )
        .selectExpr("*", "date(updated_at) AS update_day")
        .selectExpr(
            "* EXCEPT (update_day)", f"CASE {cases} ELSE {len(days)} END AS since"
        )
    )
    # Keep one version per ticket and snapshot, then forward-fill it until the ticket's next one.
    until_expr = (
        f"lead(since, 1, {len(days)}) OVER (PARTITION BY id ORDER BY since) AS until"
    )
    return (
        get_latest_per_key(binned_versions, ["id", "since"], VERSION_ORDER)
        .selectExpr("*", until_expr)
        .selectExpr(
            f"explode(slice(array({date_literals}), since + 1, until - since)) AS snapshot_day",
            "* EXCEPT (since, until)",
        )
    )


def _build_state_runs(documents: DataFrame, *state_exprs: Sql) -> DataFrame:
    changes = versions.deduplicate_versions(documents, *state_exprs).drop("fetch_id")
    state_columns = changes.drop("id", "updated_at").columns
    return collapse_runs(changes, ["id"], ["updated_at"], state_columns)


def _aggregate_transitions(
    documents: DataFrame, state_expr: Sql, state_col: str
) -> DataFrame:
    transitions = (
        _build_state_runs(documents, state_expr)
        .filter("following IS NOT NULL")
        .selectExpr(
            "id",
            f"head.{state_col} AS from_{state_col}",
            f"following.{state_col} AS to_{state_col}",
            f"{hours_between('head.updated_at', 'following.updated_at')} AS hours",
        )
    )
    return transitions.groupBy(f"from_{state_col}", f"to_{state_col}").agg(
        F.expr("count(*) AS transitions"),
        F.expr("count(DISTINCT id) AS tickets"),
        F.expr("avg(hours) AS mean_hours"),
        F.expr("max(hours) AS max_hours"),
    )
