"""Daily loads that carry tickets with failed fetches over to the next run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmill.model.answers import to_documents
from ticketmill.model.responses import PAGE_SIZE
from ticketmill.model.ticket_table import COLUMN_NAMES, TICKET_KEY, to_ticket_rows
from ticketmill.operators.joins import salted_join
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.payloads import variant_parsing_context
from ticketmill.plans.extract.listing import Listing
from ticketmill.plans.extract.payloads import get_latest_payloads_by_request
from ticketmill.plans.load.target import (
    DATABASE_TABLE,
    Store,
    Target,
    held_rows,
    open_target,
)
from ticketmill.scratch import materialize, new_scratch_path, short_lived
from ticketmill.sources.datasets import read_table
from ticketmill.sources.tables import Table

_OUTCOME_FIELDS = {
    "run_day": "date",
    "ticket_id": "bigint",
    "listed": "boolean",
    "carried": "boolean",
    "request_id": "bigint",
    "missed_runs": "int",
    "status": "string",
    "last_update": "timestamp_ntz",
}


def carry_over_failed_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = PAGE_SIZE,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the recorded runs in order, carrying unfetched tickets over until they are loaded.

    A ticket is due in a run if one of the run's scans lists it or the previous run left it pending.
    Returns one row per run and due ticket, with its number of consecutive missed runs.

    Each run upserts into the target, appends to ``run_outcomes``, then overwrites
    ``pending_tickets``, which checkpoints the run. A restart repeats any run not yet checkpointed.
    """
    output_dir = output_dir or new_scratch_path(spark, "carry-over")
    target = open_target(spark, data_dir, output_dir, database, table_name)
    empty_df = spark.range(0).selectExpr(
        *[f"CAST(NULL AS {t}) AS {n}" for n, t in _OUTCOME_FIELDS.items()]
    )
    outcomes_table = Table(spark, output_dir, "run_outcomes", initial=empty_df)
    pending_table = Table(
        spark, output_dir, "pending_tickets", initial=_get_pending_tickets(empty_df)
    )

    scans = read_table(spark, data_dir, "listing_scans").select("scan_id", "run_day")
    completed_days = list(pending_table.progress.get("days_done", ()))
    # Safe to collect: there is only one row per day.
    days = sorted(
        {str(day) for (day,) in scans.select("run_day").distinct().collect()}
        - {*completed_days}
    )
    if not days:
        return outcomes_table.read()
    if completed_days and days[0] < completed_days[-1]:
        raise ValueError(
            f"The run of {days[0]} was recorded after that of {completed_days[-1]} was loaded."
        )

    scans = scans.filter(f"run_day >= DATE '{days[0]}'")
    listed_ids = _get_listed_ids(spark, data_dir, scans, page_size)
    fetched_rows = _get_fetched_rows(spark, data_dir, scans)
    for day in days:
        with short_lived():
            outcomes = _load_daily_run(
                target,
                date.fromisoformat(day),
                listed_ids,
                fetched_rows,
                pending_table.read(),
            )
            completed_days.append(day)
            if day not in outcomes_table.progress.get("days_done", ()):
                outcomes_table.append(outcomes, {"days_done": [*completed_days]})
            pending_table.replace(
                _get_pending_tickets(outcomes), {"days_done": [*completed_days]}
            )
    return outcomes_table.read()


def _get_listed_ids(
    spark: SparkSession, data_dir: str, scans: DataFrame, page_size: int
) -> DataFrame:
    """Return the distinct ``(run_day, id)`` pairs listed by the scans."""
    entries = Listing(read_table(spark, data_dir, "listing_pages"), page_size).entries()
    with_run_day = salted_join(entries, scans, ["scan_id"], "page_skip")
    return materialize(with_run_day.selectExpr("run_day", "ticket_id AS id").distinct())


def _get_fetched_rows(
    spark: SparkSession, data_dir: str, scans: DataFrame
) -> DataFrame:
    """Return one ticket row per run and ticket, from the latest document with the requested id."""
    with variant_parsing_context(spark):
        payloads = get_latest_payloads_by_request(
            read_table(spark, data_dir, "detail_responses")
        )
        with_run_day = salted_join(
            materialize(payloads.filter("id = ticket_id")), scans, ["scan_id"], "id"
        )
        latest_documents = to_documents(
            get_latest_per_key(with_run_day, ["run_day", "id"], ["request_id"])
        )
        return materialize(
            to_ticket_rows(latest_documents, keep=["run_day", "request_id"])
        )


def _load_daily_run(
    target: Target,
    day: date,
    listed_ids: DataFrame,
    fetched_rows: DataFrame,
    pending_tickets: DataFrame,
) -> DataFrame:
    """Upsert the tickets due on ``day`` and return the outcome for each."""
    day_filter = f"run_day = DATE '{day}'"
    due_tickets = materialize(
        listed_ids.filter(day_filter)
        .selectExpr("id", "true AS listed")
        .join(
            pending_tickets.selectExpr("ticket_id AS id", "missed_runs"), "id", "full"
        )
        .join(fetched_rows.filter(day_filter), "id", "left")
    )
    target.upsert(
        due_tickets.filter("request_id IS NOT NULL").selectExpr(*COLUMN_NAMES),
        TICKET_KEY,
    )
    stored_rows = held_rows(target, due_tickets).select("id", "status", "last_update")
    return materialize(
        due_tickets.select("id", "listed", "missed_runs", "request_id")
        .join(stored_rows, "id", "left")
        .selectExpr(
            f"DATE '{day}' AS run_day",
            "id AS ticket_id",
            "listed IS NOT NULL AS listed",
            "missed_runs IS NOT NULL AS carried",
            "request_id",
            "if(request_id IS NULL, coalesce(missed_runs, 0) + 1, 0) AS missed_runs",
            "status",
            "last_update",
        )
    )


def _get_pending_tickets(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("missed_runs > 0").select("ticket_id", "missed_runs")
