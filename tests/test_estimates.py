"""Tests that sketch-based reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.building import document
from tests.comparing import connect, collect_sorted_rows
from ticketmill.plans.reports.activity import (
    approx_active_clients,
    approx_busiest_clients,
)
from ticketmill.plans.reports.service_level import approx_resolution_percentiles
from ticketmill.sources.tables import Table
from ticketmill.statements import load_statement


@pytest.mark.parametrize("data_dir", ["awkward", "large_sample"], indirect=True)
def test_percentile_ranks(spark, data_dir):
    groups = connect(data_dir).sql(
        f"""SELECT category, urgency,
            list_sort(list(date_diff('second', created_date, resolved_in)))
        FROM ({load_statement("undeleted_tickets")}) WHERE resolved_in >= created_date GROUP BY ALL"""
    )
    durations = {
        (category, urgency): seconds for category, urgency, seconds in groups.fetchall()
    }
    for row in approx_resolution_percentiles(spark, data_dir).collect():
        exact = durations.pop(row[:2])
        assert row.tickets == len(exact)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert bisect_right(exact, estimate) >= (quantile - 0.005) * len(exact) - 1
            assert bisect_left(exact, estimate) <= (quantile + 0.005) * len(exact) + 1
    assert not durations


@pytest.mark.parametrize("data_dir", ["awkward", "large_sample"], indirect=True)
def test_distinct_counts_per_window(spark, data_dir):
    windows = connect(data_dir).sql(f"""WITH changes AS MATERIALIZED (
            SELECT id, updated_at::DATE AS update_day,
                [c.id FOR c IN clients IF c.id <> ''] AS named
            FROM ({load_statement("timed_documents")}))
        SELECT window_end, count(DISTINCT id), len(list_distinct(flatten(list(named))))
        FROM (SELECT DISTINCT update_day AS window_end FROM changes)
        JOIN changes ON update_day BETWEEN window_end - 7 AND window_end
        GROUP BY window_end""")
    exact = {day: counts for day, *counts in windows.fetchall()}
    for day, *estimates in approx_active_clients(spark, data_dir).collect():
        for estimate, count in zip(estimates, exact.pop(day)):
            assert abs(estimate - count) <= max(0.05 * count, 2)
    assert not exact


def test_documents_without_clients(spark, folder):
    clients_without_ids = [None, {"id": None}, {"id": ""}]
    data_dir = folder.add(
        ticket_docs=[
            document(1, 1, "2024-03-02"),
            document(2, 2, "2024-03-02", clients=clients_without_ids),
        ]
    )
    assert collect_sorted_rows(
        approx_active_clients(spark, data_dir), "tickets", "active_clients"
    ) == [(2, 0)]
    assert approx_busiest_clients(spark, data_dir).isEmpty()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    client_id_expr = """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 450 = 1 THEN 'notable'
        WHEN id % 1200 = 2 THEN 'minor' ELSE string(id) END"""
    mentions_df = spark.range(360_000).selectExpr(
        f"array(struct({client_id_expr} AS id)) AS clients"
    )
    Table(spark, str(tmp_path), "ticket_docs").replace(mentions_df)
    top_clients = approx_busiest_clients(spark, str(tmp_path)).collect()
    exact = {"a third": 120_000, "notable": 800}
    assert {row.client_id for row in top_clients} == set(exact)
    assert all(abs(row.mentions - exact[row.client_id]) <= 360 for row in top_clients)
    assert {row.total_mentions for row in top_clients} == {360_000}
