"""End-to-end loads from service responses or landed documents into the ticket table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.times import utc_to_local_date
from ticketmill.model.days import (
    LOOKBACK_DAYS,
    Day,
    DayRange,
    group_consecutive_days,
    parse_day,
)
from ticketmill.model.responses import PAGE_SIZE
from ticketmill.model.ticket_table import (
    COLUMN_NAMES,
    SOURCE_FIELDS,
    TICKET_KEY,
    to_ticket_rows,
)
from ticketmill.model.versions import (
    VERSION_ORDER,
    select_fetches,
    get_latest_versions,
    prefilter_updated_since,
)
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.operators.payloads import variant_parsing_context
from ticketmill.plans.extract.landing import compact_landed_documents, read_landed_since
from ticketmill.plans.extract.payloads import Extraction
from ticketmill.plans.load.target import (
    DATABASE_TABLE,
    Store,
    load_tickets,
    open_target,
    read_tickets,
)
from ticketmill.scratch import observe_counts, materialize, new_scratch_path
from ticketmill.sources.datasets import table_exists, read_table
from ticketmill.sources.files import write_report
from ticketmill.sources.service import TicketService
from ticketmill.sources.tables import Table


def sync_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    service: TicketService | None = None,
    as_of: Day = "today",
    lookback_days: int = LOOKBACK_DAYS,
    page_size: int = PAGE_SIZE,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    fail_on_gaps: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """List, fetch, flatten and upsert changed tickets, then return the ticket table.

    With a ``service``, query it for changes in the lookback window ending on ``as_of``; otherwise
    replay the traffic recorded in ``data_dir``, in pages of ``page_size``. The target is
    ``table_name`` in ``database`` if one is given, or else the ticket table in ``output_dir``.

    The last document received overwrites the stored row, even if that row is newer. The
    ``broken_scans`` and ``missing_documents`` tables record where the run may have missed changes.
    A ticket stays in ``missing_documents`` and is requested again on every run until it is loaded.
    With ``fail_on_gaps``, a run with gaps still loads what it fetched, then raises an error.
    """
    output_dir = output_dir or new_scratch_path(spark, "sync")
    retry_table = missing_documents(spark, output_dir)
    if service:
        days = DayRange.trailing(as_of, lookback_days)
        extraction = Extraction.from_service(
            spark, service, days, output_dir, retry_table.read()
        )
    else:
        extraction = Extraction.from_recording(spark, data_dir, output_dir, page_size)
    with variant_parsing_context(spark):
        tickets = materialize(to_ticket_rows(extraction.documents()))
    target = open_target(spark, data_dir, output_dir, database, table_name)
    load_counts = load_tickets(target, tickets)

    retry_counts = update_retry_table(
        retry_table, extraction.listed.select("ticket_id"), tickets
    )
    gap_counts = {"broken_scans": extraction.broken_scans, **retry_counts}
    write_report(spark, output_dir, "sync", **gap_counts, **load_counts)
    if fail_on_gaps and any(gap_counts.values()):
        raise RuntimeError(
            f"The run may have missed changes: {gap_counts}. See {output_dir}."
        )
    return read_tickets(target)


def sync_trailing_window(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Day = "2024-06-30",
    lookback_days: int = LOOKBACK_DAYS,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily load for tickets last updated in the lookback window ending on ``as_of``.

    Older partitions are pruned if either directory holds ``compact_landed_documents`` output.
    """
    days = DayRange.trailing(as_of, lookback_days)
    output_dir = output_dir or new_scratch_path(spark, "daily-sync")
    documents = read_table(spark, data_dir, "ticket_docs")
    tickets = materialize(
        get_tickets_last_updated_in(documents, days, output_dir, data_dir)
    )
    target = open_target(spark, data_dir, output_dir, database, table_name)
    counts = load_tickets(target, tickets)
    write_report(
        spark, output_dir, "daily-sync", first=days.first, last=days.last, **counts
    )
    return read_tickets(target)


def catch_up_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Day = "2024-06-24",
    last_day: Day = "2024-06-30",
    lookback_days: int = LOOKBACK_DAYS,
    database: Store | None = None,
    table_name: str = DATABASE_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Execute missed daily runs in order, each using only the documents fetched by its run day.

    Each run commits its rows together with a checkpoint of completed days, so a restart resumes at
    the first incomplete day. Filling a gap can restore stale state, so later completed days are
    rerun even if they were not requested. Documents are read once per range of consecutive runs.
    """
    requested_days = set(DayRange.of(first_day, last_day))
    output_dir = output_dir or new_scratch_path(spark, "catch-up")
    target = open_target(spark, data_dir, output_dir, database, table_name)
    completed_days = set(map(parse_day, target.progress.get("days_done", ())))
    rerun_days = set(map(parse_day, target.progress.get("days_to_repeat", ())))
    pending_days = (requested_days - completed_days) | rerun_days
    rerun_days |= {
        day for day in completed_days if day > min(pending_days, default=date.max)
    }
    pending_days, completed_days = (
        sorted(pending_days | rerun_days),
        completed_days - rerun_days,
    )
    for run_days in group_consecutive_days(pending_days):
        versions = _assign_versions_to_runs(
            read_table(spark, data_dir, "ticket_docs"), run_days, lookback_days
        )
        tickets = materialize(
            to_ticket_rows(versions, keep=["run_day"]).sortWithinPartitions("run_day")
        )
        for day in run_days:
            completed_days, rerun_days = completed_days | {day}, rerun_days - {day}
            progress = {
                "days_done": sorted(completed_days),
                "days_to_repeat": sorted(rerun_days),
            }
            changes = tickets.filter(f"run_day = DATE '{day}'").drop("run_day")
            target.upsert(changes, TICKET_KEY, progress=progress)
    write_report(spark, output_dir, "catch-up", run_days=pending_days)
    return read_tickets(target)


def backfill_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Day = "2024-03-01",
    last_day: Day = "2024-05-31",
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the rows of tickets last updated in an interval, partitioned by update day.

    Each interval is committed atomically to its own table, ``backfill_<first day>_<last day>``.
    Older partitions are pruned if either directory holds ``compact_landed_documents`` output.
    """
    days = DayRange.of(first_day, last_day)
    output_dir = output_dir or new_scratch_path(spark, "backfill")
    documents = read_table(spark, data_dir, "ticket_docs")
    tickets = get_tickets_last_updated_in(documents, days, output_dir, data_dir)
    table = Table(spark, output_dir, f"backfill_{days.first}_{days.last}")
    with_update_day = tickets.selectExpr("*", "date(last_update) AS update_day")
    table.replace(with_update_day, partition_by="update_day")
    return table.read().selectExpr(*COLUMN_NAMES)


def window_from_day_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Day = "2024-06-23",
    last_day: Day = "2024-06-30",
    output_dir: str | None = None,
) -> DataFrame:
    """Return the tickets last updated in a window, reading only the relevant day partitions.

    The landed documents are compacted first if neither directory holds compacted data. Later calls
    reuse that data, together with any files that have landed since.
    """
    days = DayRange.of(first_day, last_day)
    search_dirs = output_dir or new_scratch_path(spark, "day-folders"), data_dir
    if not any(
        table_exists(spark, directory, "compacted_files") for directory in search_dirs
    ):
        compact_landed_documents(spark, data_dir, output_dir=search_dirs[0])
    return get_tickets_last_updated_in(
        read_table(spark, data_dir, "ticket_docs"), days, *search_dirs
    )


def get_tickets_last_updated_in(
    documents: DataFrame, days: DayRange, *search_dirs: str
) -> DataFrame:
    """Return a table row for each ticket whose latest version falls within ``days``.

    Earlier versions are filtered at the scan, or pruned by partition if one of ``search_dirs`` has
    day partitions. Later versions must be read because they exclude their ticket; otherwise loading
    past days would restore stale state.
    """
    latest_versions = get_latest_versions(
        read_landed_since(documents, days.first, *search_dirs), *SOURCE_FIELDS
    )
    return to_ticket_rows(latest_versions.filter(days.contains("updated_at")))


def missing_documents(spark: SparkSession, output_dir: str) -> Table:
    """Return the retry table, which holds the ``id`` of each ticket listed but not loaded since."""
    return Table(spark, output_dir, "missing_documents", initial=spark.range(0))


def update_retry_table(
    retry_table: Table,
    listed_ids: DataFrame,
    loaded_rows: DataFrame,
    progress: Mapping | None = None,
) -> dict:
    """Add ``listed_ids`` to the retry table, remove the loaded ids, and count those remaining."""
    candidate_ids = retry_table.read().union(listed_ids).distinct()
    missing_ids, counts = observe_counts(
        candidate_ids.join(loaded_rows, "id", "left_anti"), missing_documents="true"
    )
    retry_table.replace(missing_ids, progress)
    return counts.get


def _assign_versions_to_runs(
    documents: DataFrame, run_days: DayRange, lookback_days: int
) -> DataFrame:
    """Return the versions that the daily runs load, each with the first ``run_day`` to load it.

    Reloading the same version in a later run would be a no-op.
    """
    earliest_day = DayRange.trailing(run_days.first, lookback_days).first
    seen_day = f"greatest({utc_to_local_date('fetched_at')}, DATE '{run_days.first}') AS seen_day"
    fetches = select_fetches(
        prefilter_updated_since(documents, earliest_day), seen_day, *SOURCE_FIELDS
    )
    # Deduplicate to at most one row per ticket and run, however often the ticket changed.
    daily_versions = get_latest_per_key(
        fetches.filter(f"seen_day <= DATE '{run_days.last}'"),
        ["id", "seen_day"],
        VERSION_ORDER,
    )
    newer_versions_window = """PARTITION BY id ORDER BY updated_at DESC, fetch_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return (
        daily_versions.selectExpr(
            "*",
            "greatest(seen_day, date(updated_at)) AS run_day",
            f"min(seen_day) OVER ({newer_versions_window}) AS superseded_day",
        )
        .filter(run_days.contains("run_day"))
        .filter(f"datediff(run_day, date(updated_at)) <= {lookback_days}")
        .filter("superseded_day IS NULL OR run_day < superseded_day")
    )
