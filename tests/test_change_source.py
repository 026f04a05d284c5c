"""Tests for the ticket listing data source and time-windowed loads. No network calls are made."""

from datetime import date, datetime, timedelta

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from tests import fake_desk
from tests.building import make_page_row, version
from tests.comparing import (
    assert_matches_definition,
    read_latest_report,
    get_physical_plan,
    collect_sorted_rows,
)
from ticketmill.plans.extract.listing import list_changed_tickets, listing_coverage_gaps
from ticketmill.plans.load.rescan import rescan_coverage_gaps
from ticketmill.sources.change_source import PollReader, TicketChanges
from ticketmill.sources.datasets import read_table
from ticketmill.sources.published import OfflineTicketService
from ticketmill.sources.service import Poll, TicketService
from ticketmill.sources.tables import Table
from ticketmill.streaming.polling import stream_sync_from_service

cloudpickle.register_pickle_by_value(fake_desk)

TICK = timedelta(microseconds=1)
JULY_8_TICKET_IDS = {*range(1, 206), 300}


def july_datetime(day, hour=11):
    return datetime(2024, 7, day, hour)


def desk(**retry_options):
    # The URL and token are dummy values.
    return fake_desk.FakeDesk(
        "https://desk.example", "sesame", retry_seconds=0, **retry_options
    )


def make_scan_row(scan_id, start, end):
    return {
        "scan_id": scan_id,
        "run_day": end.date(),
        "slice_start": start,
        "slice_end": end,
    }


def test_source_paginates_each_slice_in_its_own_partition(spark, capsys):
    spark.dataSource.register(TicketChanges.at(desk()))
    window = {
        "since": july_datetime(8, 3),
        "until": july_datetime(9, 3) - TICK,
        "slice_minutes": 360,
    }
    pages_df = (
        spark.read.format("ticket_changes").options(page_size=20, **window).load()
    )
    rows = pages_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert {(row.task, row.scan_id) for row in rows} == {(0, 1), (1, 2), (2, 3), (3, 4)}
    assert {
        ticket_id for row in rows for ticket_id in row.ticket_ids
    } == JULY_8_TICKET_IDS
    largest_scan_pages = [
        (row.entries, row.attempts) for row in rows if row.scan_id == 2
    ]
    assert largest_scan_pages == [(20, 1), (20, 2), *[(20, 1)] * 8, (6, 1), (0, 1)]
    assert "sesame" not in get_physical_plan(pages_df, capsys)


@pytest.mark.parametrize(
    "attempts, listed, broken", [(2, 206, []), (1, 20, [(1, 20), (2, 20)])]
)
def test_parallel_listing_returns_each_entry_once_and_stops_at_failed_page(
    spark, output_dir, attempts, listed, broken
):
    service = TicketService(desk(max_attempts=attempts), connections=3)
    options = {
        "as_of": "2024-07-08",
        "lookback_days": 0,
        "lanes": 3,
        "output_dir": output_dir,
    }
    ids_df = list_changed_tickets(spark, output_dir, service=service, **options)
    assert collect_sorted_rows(ids_df, "scan_id", "times_listed") == [
        (1, 1),
        *[(2, 1)] * listed,
    ]
    assert collect_sorted_rows(read_table(spark, output_dir, "broken_scans")) == broken


def test_parallelism_does_not_affect_recorded_listing(spark, awkward):
    listed_df = list_changed_tickets(spark, awkward, lanes=3)
    assert_matches_definition(listed_df, "paged_key_scan", awkward)


def test_restarted_reader_plans_from_saved_offset_with_lookback():
    polls = ",".join(
        str(poll_time)
        for poll_time in (
            july_datetime(1),
            july_datetime(2),
            july_datetime(11, 2),
            july_datetime(12),
        )
    )
    options = {"polls": polls, "lookback_days": "1", "utc_offset_hours": "-3"}
    reader = PollReader(
        options | {"after": str(july_datetime(2)), "slice_minutes": "1440"}
    )
    start, windows = reader.initialOffset(), []
    while (end := reader.latestOffset()) != start:
        partitions = reader.partitions(start, end)
        start = end
        windows.append(
            (partitions[0].start, partitions[-1].end + TICK, len(partitions))
        )
    # At 02:00 UTC on the 11th it is still the 10th in local time.
    assert windows == [
        (july_datetime(1, 3), july_datetime(11, 3), 10),
        (july_datetime(9, 3), july_datetime(13, 3), 4),
    ]


def test_restarted_stream_resumes_using_only_its_checkpoint(spark, output_dir):
    def collect_poll_windows(*polls):
        def record_window(batch_df, _):
            windows.append(
                batch_df.selectExpr("min(slice_start)", "max(slice_end)").first()
            )

        windows = []
        options = {"polls": ",".join(map(str, polls)), "lookback_days": 1}
        pages_df = TicketService(desk(), scans_per_day=1).stream_polls(spark, options)
        query = pages_df.writeStream.foreachBatch(record_window).start(
            checkpointLocation=output_dir
        )
        query.processAllAvailable()
        query.stop()
        return [(since, until + TICK) for since, until in windows if since]

    assert collect_poll_windows(july_datetime(2)) == [
        (july_datetime(1, 3), july_datetime(3, 3))
    ]
    assert collect_poll_windows(july_datetime(2), july_datetime(5)) == [
        (july_datetime(1, 3), july_datetime(6, 3))
    ]
    assert collect_poll_windows(july_datetime(6)) == [
        (july_datetime(4, 3), july_datetime(7, 3))
    ]


def test_stream_sync_matches_definition_on_edge_cases(spark, awkward):
    log_df = stream_sync_from_service(spark, awkward)
    assert_matches_definition(log_df, "stream_sync_from_service", awkward)


def test_poll_window_filter_is_pushed_down_to_body_scan(spark, sample, capsys):
    service = OfflineTicketService(read_table(spark, sample, "service_versions"))
    plan = get_physical_plan(
        service.answer_poll(
            Poll(july_datetime(2), july_datetime(1, 3), july_datetime(3, 3)), None
        ),
        capsys,
    )
    [body_scan] = [
        section for section in plan.split("\n\n") if "body:string" in section
    ]
    assert "GreaterThanOrEqual(changed_at,2024-07-01T03:00)" in body_scan


def test_interrupted_poll_is_applied_exactly_once(
    spark, folder, output_dir, stop_before_commit
):
    late = version(
        4, 3, july_datetime(2, 5), {"status": "late"}, published_at=july_datetime(9)
    )
    first, second = (
        version(n, 1, july_datetime(day, 5), {"status": n})
        for n, day in ((1, 1), (3, 4))
    )
    folder.add(
        service_versions=[first, version(2, 2, july_datetime(1, 6), "{"), second, late]
    )

    def run_sync():
        options = {
            "polls": [july_datetime(1), july_datetime(20)],
            "lookback_days": 0,
            "output_dir": output_dir,
        }
        log_df = stream_sync_from_service(spark, folder.path, **options)
        return sorted(
            (day.day, *rest) for day, *rest in log_df.drop("last_update").collect()
        )

    stop_before_commit("stored_tickets", 2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_sync()
    target = Table(spark, output_dir, "stored_tickets")
    assert target.progress == {"polled_at": "2024-07-01T11:00:00"}
    assert collect_sorted_rows(target.read(), "id", "status") == [(1, "1")]

    expected = [
        (1, 1, 1, "inserted", "1"),
        (1, 2, 2, "failed", None),
        (20, 1, 3, "updated", "3"),
        (20, 2, 2, "failed", None),
        (20, 3, 4, "inserted", "late"),
    ]
    assert run_sync() == expected == run_sync()
    tickets_df = read_table(spark, output_dir, "stored_tickets")
    assert collect_sorted_rows(tickets_df, "id", "status") == [(1, "3"), (3, "late")]
    assert collect_sorted_rows(read_table(spark, output_dir, "missing_documents")) == [
        (2,)
    ]


def test_offset_advances_only_after_complete_listing(spark, output_dir):
    def run_sync(poll, attempts):
        service = TicketService(
            desk(max_attempts=attempts), connections=2, scans_per_day=1
        )
        options = {"polls": [poll], "lookback_days": 1, "output_dir": output_dir}
        return stream_sync_from_service(spark, output_dir, service=service, **options)

    assert run_sync(july_datetime(6), attempts=1).count() == 0
    with pytest.raises(StreamingQueryException, match="3 scans of the poll"):
        run_sync(july_datetime(12), attempts=1)
    actions = dict(
        collect_sorted_rows(
            run_sync(july_datetime(12), attempts=3), "ticket_id", "action"
        )
    )
    assert actions == dict.fromkeys(fake_desk.TICKET_UPDATE_TIMES, "inserted") | {
        8: "failed"
    }
    report = read_latest_report(output_dir)
    assert (report["since"], report["until"]) == (
        str(july_datetime(5, 3)),
        str(july_datetime(13, 3) - TICK),
    )


def test_rescan_loads_tickets_in_coverage_gaps(
    spark, folder, output_dir, stop_before_commit
):
    gap_start = july_datetime(2, 0) + TICK
    gap_end = july_datetime(3, 0)
    folder.add(
        listing_scans=[
            make_scan_row(1, july_datetime(1), gap_start),
            make_scan_row(2, gap_end, july_datetime(4)),
        ],
        listing_pages=[make_page_row(1, 1, 0, []), make_page_row(2, 2, 0, [])],
        stored_tickets=[
            {"id": 1, "last_update": july_datetime(30)},
            {"id": 6, "status": "kept"},
        ],
        service_versions=[
            *[version(1, 1, gap_start, {"status": "older"})] * 2,
            version(2, 2, gap_end),
            version(3, 3, gap_start - TICK),
            version(4, 4, july_datetime(2)),
            version(5, 4, gap_end + TICK),
            version(6, 5, None),
            version(7, 6, july_datetime(2), {"id": 7}),
            version(8, 0, july_datetime(2)),
        ],
    )
    stop_before_commit("missing_documents", 1)
    with pytest.raises(InterruptedError):
        rescan_coverage_gaps(spark, folder.path, output_dir=output_dir)
    tickets_df = rescan_coverage_gaps(spark, folder.path, output_dir=output_dir)
    assert collect_sorted_rows(
        tickets_df, "id", "status", "version_id", "gap_start"
    ) == [
        (1, "older", 1, gap_start),
        (2, "", 2, gap_start),
        (6, "kept", None, None),
    ]
    assert collect_sorted_rows(read_table(spark, output_dir, "missing_documents")) == [
        (6,)
    ]
    counts = {"inserted": 0, "updated": 0, "unchanged": 2, "missing_documents": 1}
    assert read_latest_report(output_dir) == counts


def test_service_rescan_requests_only_the_gap_and_closes_it(spark, folder):
    gap_start = july_datetime(8, 8) + TICK
    gap_end = july_datetime(8, 9)
    folder.add(
        listing_scans=[
            make_scan_row(1, july_datetime(8, 0), gap_start),
            make_scan_row(2, gap_end, july_datetime(8, 10)),
        ],
        listing_pages=[make_page_row(1, 1, 0, []), make_page_row(2, 2, 0, [])],
    )
    service = TicketService(desk(), connections=2)
    tickets_df = rescan_coverage_gaps(
        spark, folder.path, service=service, output_dir=folder.path
    )
    assert collect_sorted_rows(tickets_df, "id", "gap_start") == [(300, gap_start)]
    assert collect_sorted_rows(listing_coverage_gaps(spark, folder.path)) == [
        (july_datetime(8, 0), july_datetime(8, 10), 1)
    ]
    rescan_pages_df = read_table(spark, folder.path, "listing_pages").filter(
        "scan_id = 3"
    )
    assert {row.start_date for row in rescan_pages_df.collect()} == {date(2024, 7, 8)}
