"""Test jobs that recover data missed by earlier runs."""

from datetime import date, timedelta

import pytest

from tests.building import NOON, document, make_page_row
from tests.comparing import collect_sorted_rows
from ticketmill.plans.extract.listing import listing_coverage_gaps
from ticketmill.plans.load.carry_over import carry_over_failed_tickets
from ticketmill.plans.load.sheet_import import import_ticket_sheets
from ticketmill.plans.load.sync import catch_up_daily_runs
from ticketmill.sources.datasets import read_table

DAYS = [date(2024, 7, day) for day in (8, 9, 20)]


def test_coverage_counts_only_complete_scans_up_to_first_request(
    spark, folder, output_dir
):
    def to_time(hours):
        return NOON + timedelta(hours=hours)

    slices = [
        (-9, -7),
        (-7, -5),
        (-6, -5),
        (-2, 3),
        (1, 2),
        (-20, -20),
        (-4, -3),
        (-10, -8),
    ]
    folder.add(
        listing_scans=[
            {"scan_id": n, "slice_start": to_time(start), "slice_end": to_time(end)}
            for n, (start, end) in enumerate(slices)
        ],
        listing_pages=[
            *(make_page_row(n, n, 0, []) for n in range(6)),
            make_page_row(6, 6, 0, [1]),
        ],
    )
    coverage_df = listing_coverage_gaps(spark, folder.path, output_dir=output_dir)
    expected = [
        (-10, -9, 0),
        (-9, -6, 1),
        (-6, -5, 2),
        (-5, -2, 0),
        (-2, 0, 1),
        (0, 3, 0),
    ]
    assert sorted(collect_sorted_rows(coverage_df)) == [
        (to_time(start), to_time(end), n) for start, end, n in expected
    ]
    gaps = sorted(collect_sorted_rows(read_table(spark, output_dir, "slices_to_scan")))
    assert gaps == [
        (to_time(start), to_time(end)) for start, end, n in expected if not n
    ]
