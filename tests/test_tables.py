"""Tests for table commits and the shared scratch directory."""

import subprocess
import sys
from pathlib import Path
from textwrap import dedent
from types import SimpleNamespace

import pytest

from tests.comparing import collect_sorted_rows
from ticketmill import scratch
from ticketmill.sources import tables
from ticketmill.sources.datasets import read_table
from ticketmill.sources.files import Location
from ticketmill.sources.tables import Table


@pytest.fixture
def rows(spark):
    def make_df(*values):
        values_sql = ", ".join(map(repr, values)).replace("None", "NULL")
        return spark.sql(
            f"SELECT k, int(version), string(v) FROM VALUES {values_sql} t(k, version, v)"
        )

    return make_df


@pytest.fixture
def reopen(spark, output_dir):
    return lambda **options: Table(spark, output_dir, "things", **options)


def test_interrupted_write_leaves_rows_and_progress_unchanged(
    reopen, rows, stop_before_commit
):
    reopen().replace(rows((1, 1, "old")), {"day": 1})
    stop_before_commit("things", 2)
    with pytest.raises(InterruptedError):
        reopen().append(rows((2, 1, "new")), {"day": 2})
    assert (collect_sorted_rows(reopen().read()), reopen().progress) == (
        [(1, 1, "old")],
        {"day": 1},
    )

    reopen().append(rows((2, 1, "new")), {"day": 2})
    assert collect_sorted_rows(reopen().read()) == [(1, 1, "old"), (2, 1, "new")]


def test_reader_is_isolated_from_later_writes(reopen, rows):
    reopen().replace(rows((1, 1, "old")))
    snapshot_df = reopen().read()
    reopen().replace(rows((1, 2, "new")))
    assert collect_sorted_rows(snapshot_df) == [(1, 1, "old")]


def test_concurrent_writer_is_rejected(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace(rows((1, 1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows((1, 1, "second")))
    assert collect_sorted_rows(reopen().read()) == [(1, 1, "first")]


def test_arrivals_pattern_stays_bounded(spark, reopen, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    monkeypatch.setattr(tables, "MAX_ARRIVALS", 3)
    path_counts = []
    for key in range(6):
        reopen().upsert(rows((key, 1, "a")), ["k"])
        path_counts.append(reopen().arrivals_pattern.count(",") + 1)
    assert path_counts == [1, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(
        spark.read.parquet(reopen().arrivals_pattern)
    ) == collect_sorted_rows(reopen().read())


def test_last_upsert_wins_before_and_after_compaction(reopen, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    reopen(initial=rows((1, 5, "a"), (2, 5, "b"))).upsert(rows((3, 1, "c")), ["k"])
    reopen().upsert(rows((1, 9, "d"), (3, 2, "e"), (3, 3, "f")), ["k"])
    reopen().upsert(rows((1, 4, None)), ["k"])
    expected = [(1, 4, None), (2, 5, "b"), (3, 2, "e"), (3, 3, "f")]
    assert collect_sorted_rows(reopen().read()) == expected

    reopen().upsert(rows((1, 4, None)), ["k"])
    compacted_df = reopen().read()
    assert collect_sorted_rows(compacted_df) == expected
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1


def test_versioned_upsert_keeps_newer_rows(reopen, rows):
    reopen().replace(
        rows((1, 5, "held"), (2, 5, "held"), (3, None, "held"), (4, 1, "held"))
    )
    reopen().upsert(
        rows((1, 4, "older"), (2, 5, "tie"), (3, 7, "newer")), ["k"], ["version"]
    )
    reopen().upsert(rows((3, 6, "late"), (4, None, "undated")), ["k"], ["version"])
    expected = [(1, "held"), (2, "tie"), (3, "newer"), (4, "held")]
    assert collect_sorted_rows(reopen().read(), "k", "v") == expected

    reopen().upsert(rows((3, 0, "forced")), ["k"])
    expected[2] = (3, "forced")
    assert collect_sorted_rows(reopen().read(), "k", "v") == expected


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(reopen, rows):
    reopen().replace(rows((1, 1, "a")))
    reopen().append(rows((2, 1, "b")).selectExpr("*", "true AS extra"))
    assert collect_sorted_rows(reopen().read(), "k", "extra") == [(1, None), (2, True)]
    with pytest.raises(ValueError, match="k:int"):
        reopen().append(rows(("3", 1, "c")))


def test_upsert_with_missing_columns_replaces_entire_row(reopen, rows):
    initial_df = rows((1, 1, "a"), (2, 1, "b"), (3, 1, "c"))
    reopen(initial=initial_df).upsert(rows((1, 2, "d")).drop("version"), ["k"])
    reopen().upsert(rows((2, 2, "e")).drop("version"), ["k"])
    assert collect_sorted_rows(reopen().read()) == [
        (1, None, "d"),
        (2, None, "e"),
        (3, 1, "c"),
    ]


def test_append_new_skips_existing_keys(reopen, rows):
    reopen().append_new(rows((1, 1, "a"), (5, 1, "b")), "k")
    reopen().append_new(rows((5, 2, "again"), (3, 1, "c")), "k")
    reopen().append_new(rows((9, 9, "none")).limit(0), "k")
    assert collect_sorted_rows(reopen().read(), "v") == [("a",), ("b",), ("c",)]


def test_committed_table_is_readable_as_job_input(spark, output_dir, reopen, rows):
    reopen().replace(rows((1, 1, "a")))
    assert collect_sorted_rows(read_table(spark, output_dir, "things")) == [(1, 1, "a")]


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_short_lived_results_are_removed_early(spark):
    long_lived_df = scratch.materialize(spark.range(3))
    with scratch.short_lived():
        [file] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not Location(spark, file).exists()
    assert long_lived_df.count() == 3


def test_intermediate_results_are_removed_on_application_exit(tmp_path):
    script = f"""
        from ticketmill.scratch import materialize
        from ticketmill.session import build_session
        spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
        print(*materialize(spark.range(1)).inputFiles())
    """
    package_root = Path(scratch.__file__).parent.parent
    command = [sys.executable, "-c", dedent(script)]
    result = subprocess.run(
        command, cwd=package_root, capture_output=True, text=True, timeout=300
    )
    assert f"{tmp_path}/step-" in result.stdout
    assert not list(tmp_path.glob("step-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
