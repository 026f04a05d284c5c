"""Test that streams match batch results for any arrival order, batch boundaries and restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tests.building import document, make_response_row
from tests.comparing import collect_sorted_rows
from ticketmill.plans.history.timeline import status_transitions
from ticketmill.sources.datasets import BATCH_BYTES_SETTING, read_table, stream_table
from ticketmill.sources.tables import Table
from ticketmill.streaming import tickets
from ticketmill.streaming.runner import run_stream
from ticketmill.streaming.traffic import stream_land_responses

# The table that each stream writes last in a micro-batch.
FINAL_TABLE_BY_JOB = {
    "stream_sync_tickets": "stored_tickets",
    "stream_daily_updates": "daily_updates",
    "stream_open_backlog": "ticket_states",
    "stream_sla_breaches": "sla_alerts",
    "stream_activity_sessions": "activity_sessions",
    "stream_land_responses": "failures",
    "stream_api_error_rate": "request_windows",
    "stream_listed_to_fetched": "listed_to_fetched",
}


def test_change_is_emitted_exactly_once_when_batch_is_replayed(
    spark, folder, output_dir, monkeypatch
):
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError("stopped by the test")

    folder.add(ticket_docs=[document(5, 1, "2024-03-01T12:00:00Z")] * 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_fail)
        tickets.stream_distinct_versions(spark, folder.path, output_dir=output_dir)

    duplicate = document(2, 1, "2024-03-01T09:00:00-03:00")
    late_arrival = document(9, 1, "2017-01-01")
    folder.add(ticket_docs=[duplicate, late_arrival])
    changes_df = tickets.stream_distinct_versions(
        spark, folder.path, output_dir=output_dir
    )
    assert collect_sorted_rows(changes_df, "fetch_id") == [(5,), (9,)]


def test_large_input_is_split_into_micro_batches(spark, folder, output_dir):
    for hour in (10, 11, 11):
        folder.add(ticket_docs=[document(hour, 1, f"2024-03-01T{hour}:00:00")])
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    try:
        daily_df = tickets.stream_daily_updates(
            spark, folder.path, output_dir=output_dir
        )
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert collect_sorted_rows(daily_df, "changes") == [(2,)]
    assert Table(spark, output_dir, "daily_updates").progress == {"batch_id": 3}


def test_jobs_chain_through_shared_directory(spark, folder):
    folder.add(ticket_docs=[document(1, 1, "2024-03-01", status="landed earlier")])
    for request_id, status in ((2, "opened"), (3, "closed")):
        body = {"id": 2, "status": status, "lastUpdate": f"2024-03-0{request_id}"}
        folder.add(detail_responses=[make_response_row(request_id, 1, 2, body)])
        landed_df = stream_land_responses(spark, folder.path, output_dir=folder.path)
        tickets.stream_sync_tickets(spark, folder.path, output_dir=folder.path)
    assert collect_sorted_rows(landed_df, "request_id") == [(2,), (3,)]
    stored_df = read_table(spark, folder.path, "stored_tickets")
    assert collect_sorted_rows(stored_df, "id", "status") == [
        (1, "landed earlier"),
        (2, "closed"),
    ]
    transitions_df = status_transitions(spark, folder.path)
    assert collect_sorted_rows(
        transitions_df, "from_status", "to_status", "max_hours"
    ) == [("opened", "closed", 24)]


def test_stream_ignores_uncommitted_writes_and_compactions(
    spark, folder, output_dir, stop_before_commit
):
    folder.add(ticket_docs=[document(n, n, "2024-03-01") for n in (1, 2, 3)])
    df = read_table(spark, folder.path, "ticket_docs")
    source = Table(spark, output_dir, "docs")
    sink = Table(spark, output_dir, "delivered")
    source.append(df.filter("id = 1"))
    stop_before_commit("docs", 2)
    with pytest.raises(InterruptedError):
        source.append(df.filter("id = 2"))
    run_stream(
        stream_table(spark, output_dir, "docs", "id bigint"), {sink: Table.append}
    )
    source.append(df.filter("id = 3"))
    source.compact()
    run_stream(
        stream_table(spark, output_dir, "docs", "id bigint"), {sink: Table.append}
    )
    assert collect_sorted_rows(sink.read()) == [(1,), (3,)]


def test_backlog_micro_batch_writes_only_changed_tickets(spark, folder, output_dir):
    def make_ticket(fetch_id, day, **fields):
        return document(
            fetch_id, day, None, createdDate=f"2024-03-0{day}T03:00:00", **fields
        )

    folder.add(ticket_docs=[make_ticket(day, day) for day in range(1, 10)])
    tickets.stream_open_backlog(spark, folder.path, output_dir=output_dir)
    folder.add(
        ticket_docs=[
            make_ticket(10, 1, ownerTeam="B"),
            make_ticket(11, 2, isDeleted=True),
        ]
    )
    assert collect_sorted_rows(
        tickets.stream_open_backlog(spark, folder.path, output_dir=output_dir)
    ) == [
        ("", "", 7, 7, datetime(2024, 3, 3)),
        ("B", "", 1, 1, datetime(2024, 3, 1)),
    ]
    assert spark.read.parquet(f"{output_dir}/ticket_states/0000000002-*").count() == 2


def test_empty_source_returns_empty_table_with_schema(spark, tmp_path):
    Path(tmp_path, "ticket_docs.parquet").mkdir()
    backlog_df = tickets.stream_open_backlog(spark, str(tmp_path))
    assert backlog_df.isEmpty()
    assert "oldest_created" in backlog_df.columns


def test_stream_preserves_session_config(spark, small_sample):
    original_conf = spark.conf.getAll
    tickets.stream_sla_breaches(spark, small_sample)
    assert spark.conf.getAll == original_conf
