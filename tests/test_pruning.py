"""Test that partition pruning and Bloom filters skip irrelevant rows without changing results."""

from pathlib import Path

import pytest

from tests.building import DataFolder, document
from tests.comparing import (
    assert_matches_definition,
    get_physical_plan,
    collect_sorted_rows,
)
from ticketmill.operators import bloom, joins
from ticketmill.operators.bloom import apply_bloom_filter
from ticketmill.plans.extract.landing import compact_landed_documents
from ticketmill.plans.load.sync import (
    backfill_interval,
    sync_trailing_window,
    window_from_day_folders,
)
from ticketmill.session import temporary_settings


def test_window_reads_only_matching_partitions_and_newly_landed_files(
    spark, tmp_path, output_dir, capsys
):
    def read_window():
        options = {
            "first_day": "2024-06-10",
            "last_day": "2024-06-11",
            "output_dir": output_dir,
        }
        return window_from_day_folders(spark, folder.path, **options)

    folder = DataFolder(spark, tmp_path / "landed 100%")
    times = ["10T02:59:59", "10T03:00:00", "11T12:00:00", "11T13:00:00", "12T03:00:00"]
    folder.add(
        ticket_docs=[
            document(n, n, f"2024-06-{time}") for n, time in enumerate(times, 1)
        ]
    )
    assert collect_sorted_rows(read_window(), "id") == [(2,), (3,), (4,)]
    assert not any("ticket_docs" in file for file in read_window().inputFiles())
    [filters] = [
        line
        for line in get_physical_plan(read_window(), capsys).splitlines()
        if "PartitionF" in line
    ]
    assert "update_day" in filters and ">= 2024-06-10" in filters

    # Corrupt the partition for the day before the window to verify that it is never read.
    [pruned_file] = Path(output_dir).glob(
        "compacted_docs/*/update_day=2024-06-09/*.parquet"
    )
    pruned_file.write_bytes(b"not Parquet")
    updated_after_window = document(6, 3, "2024-06-20")
    late_arrival = document(0, 9, "2024-06-11")
    folder.add(
        ticket_docs=[
            updated_after_window,
            late_arrival,
            document(7, 4, "2024-06-10T12:00:00"),
        ]
    )
    assert collect_sorted_rows(read_window(), "id") == [(2,), (4,), (9,)]
    assert sum("ticket_docs" in file for file in read_window().inputFiles()) == 1


def test_window_loads_match_reference_after_compaction(spark, awkward, output_dir):
    compact_landed_documents(spark, awkward, output_dir=output_dir)
    for job in backfill_interval, sync_trailing_window:
        assert_matches_definition(
            job(spark, awkward, output_dir=output_dir), job.__name__, awkward
        )


@pytest.mark.parametrize(
    "max_blocks, most_others", [(bloom.MAX_BLOCKS, 0.01), (200, 0.5)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    keys_df = spark.range(0, 1_000_000, 50).selectExpr("int(id) AS id")
    result = apply_bloom_filter(spark.range(1_000_000), keys_df, "id", count=20_000)
    true_positives, false_positives = result.selectExpr(
        "count_if(id % 50 = 0)", "count_if(id % 50 > 0)"
    ).first()
    assert true_positives == 20_000
    assert 0 < false_positives < most_others * 980_000


def test_lookup_above_broadcast_limit_filters_before_shuffle(spark, capsys):
    df = spark.range(11_000_000)
    keys_df = spark.range(0, 11_000_000, 10)
    assert keys_df.count() > joins.MAX_BROADCAST_KEYS
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = joins.look_up_keys(df, keys_df, "id")
        matched_df.explain()
        assert matched_df.selectExpr("count(*)", "max(id % 10)").first() == (
            1_100_000,
            0,
        )
    plan = capsys.readouterr().out.splitlines()
    shuffle_idx = next(
        n for n, line in enumerate(plan) if "Exchange hashpartitioning(id" in line
    )
    assert any(
        "BroadcastHashJoin [_block" in line
        for line in plan[shuffle_idx : shuffle_idx + 3]
    )
