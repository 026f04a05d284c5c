"""Tests for batch job outputs, run reports, idempotency and recovery after an interruption."""

from datetime import date
from pathlib import Path

import pytest

from tests.building import document, make_page_row, make_response_row
from tests.comparing import (
    assert_matches_definition,
    read_latest_report,
    get_physical_plan,
    collect_sorted_rows,
)
from ticketmill.model.days import DayRange, parse_day
from ticketmill.plans.extract import landing, payloads
from ticketmill.plans.load import sync
from ticketmill.scratch import materialize
from ticketmill.sources.datasets import read_table
from ticketmill.sources.tables import Table

# Synthetic response body that simulates truncation in transit.
TRUNCATED_JSON = '{"id": 3,\n"status": "No'


@pytest.fixture
def traffic(folder):
    """Write API traffic: scan 1 lists tickets 1 to 4; scan 2 fails before ticket 9's page."""
    return folder.add(
        listing_pages=[
            make_page_row(1, 1, 0, [1, 2]),
            make_page_row(2, 1, 20, [3, 4, 0]),
            make_page_row(3, 1, 40, []),
            make_page_row(4, 2, 0, [1]),
            make_page_row(5, 2, 20, None, http_status=503),
            make_page_row(6, 2, 40, [9]),
        ],
        detail_responses=[
            make_response_row(10, 1, 1, {"id": 1, "status": "first"}),
            make_response_row(11, 2, 1, {"id": 1, "status": "last"}),
            make_response_row(12, 1, 2, None, http_status=429),
            make_response_row(13, 1, 2, {"id": 2, "status": "retried"}),
            make_response_row(14, 1, 3, TRUNCATED_JSON),
            make_response_row(15, 2, 9, {"id": 9, "status": "never listed"}),
        ],
        stored_tickets=[{"id": 1, "status": "stored"}, {"id": 5, "status": "stored"}],
    )


def test_sync_reports_gaps_and_recovers_from_interruption(
    spark, traffic, output_dir, stop_before_commit
):
    stop_before_commit("stored_tickets", 1)
    with pytest.raises(InterruptedError):
        sync.sync_tickets(spark, traffic, output_dir=output_dir)
    assert not Table(spark, output_dir, "stored_tickets").exists

    gaps = {"broken_scans": 1, "missing_documents": 2}
    for counts in ((1, 1, 0), (0, 0, 2)):
        tickets_df = sync.sync_tickets(spark, traffic, output_dir=output_dir)
        assert collect_sorted_rows(tickets_df, "id", "status") == [
            (1, "last"),
            (2, "retried"),
            (5, "stored"),
        ]
        expected = gaps | dict(zip(("inserted", "updated", "unchanged"), counts))
        assert read_latest_report(output_dir) == expected
    assert collect_sorted_rows(read_table(spark, output_dir, "broken_scans")) == [
        (2, 20)
    ]
    assert collect_sorted_rows(read_table(spark, output_dir, "missing_documents")) == [
        (3,),
        (4,),
    ]


def test_fail_on_gaps_loads_fetched_tickets_before_raising(spark, traffic, output_dir):
    with pytest.raises(RuntimeError, match="'broken_scans': 1"):
        sync.sync_tickets(spark, traffic, fail_on_gaps=True, output_dir=output_dir)
    assert read_table(spark, output_dir, "stored_tickets").count() == 3


def test_extract_is_idempotent_and_writes_retry_list(spark, traffic, output_dir):
    for _ in range(2):
        payloads.extract_changed_tickets(spark, traffic, output_dir=output_dir)
    assert collect_sorted_rows(
        read_table(spark, output_dir, "payloads"), "request_id"
    ) == [(11,), (13,)]
    retry_df = read_table(spark, output_dir, "retry_list")
    assert collect_sorted_rows(retry_df) == [(3, "failed", 1), (4, "unanswered", 0)]


def test_corrupt_bodies_are_quarantined_unchanged(spark, traffic, output_dir):
    for _ in range(2):
        landing.read_ticket_json(spark, traffic, output_dir=output_dir)
    assert collect_sorted_rows(read_table(spark, output_dir, "corrupt_bodies")) == [
        (14, TRUNCATED_JSON)
    ]
    assert collect_sorted_rows(read_table(spark, output_dir, "documents"), "id") == [
        (1,),
        (1,),
        (2,),
        (9,),
    ]


def test_compaction_is_idempotent(spark, folder, output_dir, tmp_path):
    data_dir = folder.add(
        ticket_docs=[
            document(1, 7, "2024-03-02T02:00:00Z"),
            document(2, 7, "2024-03-01T23:00:00-03:00"),
            document(3, 0, "2024-03-02"),
            document(4, 8, "ontem"),
        ]
    )
    first_run_df = landing.compact_landed_documents(
        spark, data_dir, output_dir=output_dir
    )
    assert collect_sorted_rows(first_run_df) == [(date(2024, 3, 1), 1, 1, 2, 1)]
    assert collect_sorted_rows(
        read_table(spark, output_dir, "unusable_docs"), "fetch_id"
    ) == [(3,), (4,)]

    compacted_df = read_table(spark, output_dir, "compacted_docs")
    Table(spark, str(tmp_path), "ticket_docs").replace(compacted_df)
    second_run_df = landing.compact_landed_documents(spark, str(tmp_path))
    assert collect_sorted_rows(second_run_df) == [(date(2024, 3, 1), 1, 1, 2, 0)]


def test_trailing_window_covers_whole_local_days(spark, folder, output_dir):
    data_dir = folder.add(
        ticket_docs=[
            document(1, 1, "2024-03-01T02:59:59.999999"),
            document(2, 2, "2024-02-29T09:00:00-18:00"),
            document(3, 3, "2024-03-03T02:59:59.5"),
            document(4, 4, "2024-03-03T03:00:00"),
            document(5, 4, "2024-03-02T12:00:00"),
        ]
    )
    window = {"as_of": "2024-03-02", "lookback_days": 1}
    tickets_df = sync.sync_trailing_window(
        spark, data_dir, output_dir=output_dir, **window
    )
    assert collect_sorted_rows(tickets_df, "id") == [(2,), (3,)]
    assert read_latest_report(output_dir)["inserted"] == 2

    tickets_df = sync.sync_trailing_window(
        spark, data_dir, as_of="2020-01-01", output_dir=output_dir
    )
    assert collect_sorted_rows(tickets_df, "id") == [(2,), (3,)]
    assert read_latest_report(output_dir)["inserted"] == 0


def test_initial_load_starts_from_empty_table(spark, small_sample, output_dir):
    Table(spark, output_dir, "ticket_docs").replace(
        read_table(spark, small_sample, "ticket_docs")
    )
    sync.sync_trailing_window(spark, output_dir, output_dir=output_dir)
    loaded_count = read_table(spark, output_dir, "stored_tickets").count()
    assert read_latest_report(output_dir)["inserted"] == loaded_count > 0


def test_window_start_filter_is_pushed_down(spark, small_sample, capsys):
    landed_df = read_table(spark, small_sample, "ticket_docs")
    plan = get_physical_plan(
        sync.get_tickets_last_updated_in(landed_df, DayRange.trailing("2024-06-30")),
        capsys,
    )
    assert "GreaterThanOrEqual(lastUpdate,2024-06-22)" in plan


def test_catch_up_resumes_after_last_completed_day(
    spark, small_sample, output_dir, stop_before_commit
):
    stop_before_commit("stored_tickets", 4)
    with pytest.raises(InterruptedError):
        sync.catch_up_daily_runs(spark, small_sample, output_dir=output_dir)
    completed_days = Table(spark, output_dir, "stored_tickets").progress["days_done"]
    assert completed_days == ["2024-06-24", "2024-06-25", "2024-06-26"]

    for _ in range(2):
        tickets_df = sync.catch_up_daily_runs(
            spark, small_sample, output_dir=output_dir
        )
    assert_matches_definition(tickets_df, "catch_up_daily_runs", small_sample)
    assert len(list(Path(output_dir, "stored_tickets", "_commits").glob("*.json"))) == 7


def test_restarted_backfill_does_not_duplicate_days(
    spark, folder, output_dir, stop_before_commit
):
    landed_docs = [document(day, day, f"2024-03-0{day}T12:00:00") for day in (1, 2, 3)]
    data_dir = folder.add(ticket_docs=landed_docs)

    def run_backfill(first_day, last_day):
        date_range = {"first_day": first_day, "last_day": last_day}
        return sync.backfill_interval(
            spark, data_dir, output_dir=output_dir, **date_range
        )

    stop_before_commit("backfill_2024-03-01_2024-03-02", 1)
    with pytest.raises(InterruptedError):
        run_backfill("2024-03-01", "2024-03-02")
    earlier_df = run_backfill("2024-03-01", "2024-03-02")
    later_df = run_backfill("2024-03-03", "2024-03-09")
    assert (
        collect_sorted_rows(earlier_df, "id"),
        collect_sorted_rows(later_df, "id"),
    ) == ([(1,), (2,)], [(3,)])
    partition_dirs = sorted(Path(file).parent.name for file in earlier_df.inputFiles())
    assert partition_dirs == ["update_day=2024-03-01", "update_day=2024-03-02"]


@pytest.mark.parametrize(
    "day", ["2024-3-1", "20240301", "2024-02-30", "01/03/2024", "2024-06-01"]
)
def test_backfill_rejects_malformed_dates_and_reversed_ranges(spark, day):
    with pytest.raises(ValueError):
        sync.backfill_interval(spark, "unread", first_day=day, last_day="2024-05-31")


def test_parse_day_accepts_today():
    assert abs((parse_day("today") - date.today()).days) <= 1
